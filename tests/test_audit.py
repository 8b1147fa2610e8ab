"""The scorecard audit and the models of other responses."""

from __future__ import annotations

import os

import duckdb
import pytest

from duet.plans import audit_jobs, model_jobs


def test_each_issue_on_hand_made_scorecards(spark):
    # Made-up scorecards: iid, pid, decision, dec_o, match_flag, attr.
    rows = [(1, 2, 1, 1, 1, 5.0), (2, 1, 1, 1, 1, 11.0), (3, 4, 1, 0, 1, 5.0), (3, 5, 1, 1, 1, None), (5, 3, 0, 1, 0, float("nan")),
            (6, None, 0, 0, 0, 0.5), (7, 8, 1, 1, 1, 5.0), (7, 8, 0, 1, 0, 5.0), (8, 7, 1, 1, 1, 5.0)]
    raw = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], "iid long, pid long, decision int, dec_o int, match_flag int, "
                                "attr double, amb double, fun double, intel double, shar double, sinc double")
    got = sorted((r.iid, r.pid or 0, r.decision, r.issues) for r in audit_jobs.find_issues(raw).collect())
    assert got == [(1, 2, 1, []), (2, 1, 1, ["rating_out_of_range"]), (3, 4, 1, ["match_mismatch", "one_sided"]), (3, 5, 1, ["decision_mismatch"]), (5, 3, 0, []),
                   (6, 0, 0, ["no_partner", "rating_out_of_range"]), (7, 8, 0, ["contradictory", "repeated"]), (7, 8, 1, ["contradictory", "repeated"]),
                   (8, 7, 1, ["decision_mismatch"])]


def test_only_questionable_scorecards_are_joined_to_their_pairs(spark):
    # Made-up scorecards: people 2n and 2n + 1 rate each other, and person 7 also rates someone who doesn't answer.
    raw = spark.range(20_000).selectExpr("id as iid", "id ^ 1 as pid", "1 as decision", "1 as dec_o").union(spark.sql("select 7L, 100000L, 1, 1"))
    pairs = audit_jobs.questionable_pairs(raw)
    joined, others = audit_jobs.split_by_pairs(raw, pairs)
    assert [(r.iid, r.pid) for r in pairs.collect()] == [(7, 100_000)]
    assert [(r.iid, r.pid) for r in joined.collect()] == [(7, 100_000)]
    assert others.count() == 20_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_its_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW speed_dates AS SELECT * FROM '{path}/speed_dates.parquet'")
    want = {r[0]: r[1:] for r in con.execute(audit_jobs.SCORECARD_AUDIT_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in audit_jobs.scorecard_audit(spark, path).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_match_rate_model_agrees_with_the_final_one(spark, sf001):
    got = {(r.response, r.metric): r for r in model_jobs.response_models(spark, sf001).collect()}
    best = model_jobs.best_feature_count(spark, sf001).first()
    row = got["match_rate", "R2"]
    assert (row.n_features, row.mean_score) == (best.n_features, pytest.approx(best.mean_score))
    assert all(not any(f.endswith(f"__{response}") for f in r.features) for (response, _), r in got.items())
    assert any("numeric__match_rate" in r.features for (response, _), r in got.items() if response != "match_rate")
