"""Streams over a folder of scorecard files, stopped and restarted, equal the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from duet import schema
from duet.operators import rollup
from duet.plans import ingest_jobs, model_jobs, participant_jobs, stream_jobs
from duet.sources import ingest
from duet.streaming import ingest as stream_ingest
from duet.streaming import rollup as stream_rollup


def _split_export(spark, sf001, parts):
    """Write the scorecards as ``parts`` export files in a fresh folder; return (folder, raw)."""
    raw = spark.read.parquet(f"{sf001}/speed_dates.parquet")
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    bucket = F.pmod(F.xxhash64("iid", "pid", "submitted_at"), F.lit(parts))
    for p in range(parts):
        raw.filter(bucket == p).coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return folder, raw


def _stage(folder, names, landing):
    for name in names:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(landing, f"{name}-{f}"))


def test_ingest_and_rollup_streams_survive_restart(spark, sf001):
    folder, raw = _split_export(spark, sf001, 3)
    landing = tempfile.mkdtemp(prefix="stream-landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    source = os.path.join(landing, "*.parquet")

    def run():
        stream_ingest.start_typed_ingest(spark, source, raw.schema, os.path.join(work, "typed"),
                                         os.path.join(work, "typed_ckpt"), max_files_per_trigger=1).awaitTermination()
        stream_rollup.start_entity_rollup(spark, source, raw.schema, os.path.join(work, "roll"),
                                          os.path.join(work, "roll_ckpt"), buckets=8,
                                          max_files_per_trigger=1).awaitTermination()

    _stage(folder, ["part0", "part1"], landing)
    run()
    run()  # a restart with nothing new changes nothing
    _stage(folder, ["part2"], landing)
    run()

    expected = ingest.type_scorecards(raw)
    got = stream_ingest.read_batches(spark, os.path.join(work, "typed", "typed"), expected.schema)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    summary = stream_rollup.read_summary(spark, os.path.join(work, "roll"))
    batch = rollup.entity_summary(expected)
    assert summary.count() == batch.count()
    assert summary.exceptAll(batch).count() == 0 and batch.exceptAll(summary).count() == 0


def _same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_jobs_notice_a_replaced_source_file(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-replaced-", dir="/tmp")
    shutil.copy(os.path.join(sf001, "dating_policy.parquet"), folder)
    raw = spark.read.parquet(os.path.join(sf001, "speed_dates.parquet"))
    for kept in (raw.where("pmod(wave, 3) > 0"), raw):
        pq.write_table(kept.toArrow(), os.path.join(folder, "speed_dates.parquet"))
        assert _same_rows(stream_jobs.stream_typed_interactions(spark, folder), ingest_jobs.typed_interactions(spark, folder))
        assert stream_jobs.stream_entity_summary(spark, folder).count() == participant_jobs.entity_summary(spark, folder).count()
        assert stream_jobs.stream_predict(spark, folder).count() == model_jobs.predict(spark, folder).count()


def test_unrepairable_rows_are_set_aside(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "speed_dates.parquet")).limit(20)
    # Deliberately corrupted for the test: a number that no repair can read.
    bad = raw.limit(1).withColumn("income", F.lit("12x"))
    source, work = tempfile.mkdtemp(prefix="stream-bad-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-bad-out-", dir="/tmp")
    raw.union(bad.select(*raw.columns)).coalesce(1).write.mode("append").parquet(source)
    stream_ingest.start_typed_ingest(spark, source, raw.schema, os.path.join(work, "out"), os.path.join(work, "ckpt")).awaitTermination()
    aside = spark.read.parquet(os.path.join(work, "out", "quarantine")).collect()
    assert len(aside) == 1 and "12x" in aside[0]["raw"] and aside[0]["reason"]
    assert spark.read.parquet(os.path.join(work, "out", "typed")).count() == 20


def test_rollup_stream_keeps_no_rows_in_memory(spark, tmp_path, monkeypatch):
    rows = [(1, 2, 7.0), (2, 1, 5.0)]
    raw = spark.createDataFrame(rows, "iid long, pid long, attr double")
    names = [schema.raw_name_of(c) for c in schema.TYPED_COLUMNS]
    flags = {"gender": "1", "decision": "1", "match_flag": "1", "samerace": "0"}
    raw = raw.select(*[c if c in raw.columns else F.expr(f"{flags.get(c, 'null')}").cast("int" if c in flags else "string" if c in ingest.TYPED_FORMATTED else "double").alias(c) for c in names])
    raw.write.parquet(str(tmp_path / "in"))
    cached = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: cached.append(df) or df)
    stream_rollup.start_entity_rollup(spark, str(tmp_path / "in"), raw.schema, str(tmp_path / "out"), str(tmp_path / "ckpt"), buckets=2).awaitTermination()
    got = stream_rollup.read_summary(spark, str(tmp_path / "out")).select("iid", "match_rate", "attractive_partner").collect()
    assert not cached and sorted(map(tuple, got)) == [(1, 1.0, 5.0), (2, 1.0, 7.0)]
