"""Reciprocal join and participant roll-up on a hand-built table, plus the odd-data table."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from duet import schema
from duet.operators import pairs, rollup
from duet.plans import participant_jobs


def _scorecards(spark, rows):
    base = spark.createDataFrame(rows, "iid bigint, pid bigint, age double, decision boolean, attractive double")
    others = [F.lit(None).cast(schema.typed_type(c)).alias(c) for c in schema.TYPED_COLUMNS
              if c not in ("iid", "pid", "age", "decision", "attractive")]
    return base.select("*", *others)


def test_golden_roll_up(spark):
    rows = [(1, 11, None, True, 8.0), (1, 12, 25.0, False, 4.0), (2, 11, 30.0, True, 6.0),
            (2, None, 31.0, True, 5.0), (3, 12, 22.0, True, 7.0), (11, 1, 27.0, True, 9.0),
            (11, 2, 27.0, False, 3.0), (12, 1, None, False, None)]
    out = {r["iid"]: r for r in rollup.entity_summary(_scorecards(spark, rows)).collect()}
    expected = {1: (0.5, 25.0, 9.0), 2: (0.0, 30.0, 3.0), 3: (None, 22.0, None), 11: (1.0, 27.0, 7.0),
                12: (0.0, None, 4.0)}
    assert set(out) == set(expected)
    for iid, (rate, age, attr) in expected.items():
        assert (out[iid]["match_rate"], out[iid]["age"], out[iid]["attractive_partner"]) == (rate, age, attr)


def test_repeated_rows_multiply_and_null_partner_never_matches(spark):
    rows = [(1, 2, 20.0, True, 5.0), (1, 2, 20.0, True, 5.0), (2, 1, 30.0, False, 7.0), (3, None, 40.0, True, 1.0)]
    df = _scorecards(spark, rows)
    paired = pairs.reciprocal_join(df, ["decision"], ["iid", "pid"], flag="found").collect()
    assert sorted((r["iid"], r["found"]) for r in paired) == [(1, True), (1, True), (2, True), (2, True), (3, False)]


def test_first_value_follows_partner_order_with_null_partner_last(spark):
    rows = [(5, 30, 33.0, True, 1.0), (5, 10, None, True, 1.0), (5, None, 11.0, True, 1.0), (5, 20, 22.0, True, 1.0)]
    out = rollup.first_non_null(_scorecards(spark, rows), ["age"]).first()
    assert out["age"] == 22.0


def test_disagreeing_repeats_count_with_their_smallest_value(spark):
    rows = [(5, 30, 20.0, True, 1.0), (5, 10, 44.0, True, 1.0), (5, 10, 41.0, True, 1.0), (5, 10, None, True, 1.0), (6, None, 52.0, True, 1.0), (6, None, 51.0, True, 1.0)]
    for order in (rows, rows[::-1]):
        assert {r.iid: r.age for r in rollup.first_non_null(_scorecards(spark, order), ["age"]).collect()} == {5: 41.0, 6: 51.0}


def test_odd_tables_match_reference_sql(spark, odd):
    """Odd rows: NULLs, repeats, and repeated keys with different answers."""
    from compare import assert_same_rows, duck
    con = duck(odd)
    assert_same_rows(participant_jobs.entity_summary(spark, odd), con, participant_jobs.ENTITY_SUMMARY_SQL)
    assert_same_rows(participant_jobs.received_means(spark, odd), con, participant_jobs.RECEIVED_MEANS_SQL)


def test_entity_summary_survives_repartitioning(spark, sf001):
    a = participant_jobs.entity_summary(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = participant_jobs.entity_summary(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert os.path.isdir(sf001)


@pytest.mark.parametrize("own, expected", [(None, str(8 * 1024 * 1024)), ("3m", "3m")])
def test_a_task_reads_few_scorecards_at_once(spark, sf001, own, expected):
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(key)
    if own:
        spark.conf.set(key, own)
    try:
        assert participant_jobs.first_non_null(spark, sf001).count() > 0
        assert spark.conf.get(key) == expected
    finally:
        spark.conf.unset(key)
