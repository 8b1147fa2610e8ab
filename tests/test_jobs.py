"""Jobs over the smallest data folder compared with their reference SQL, and end-to-end checks."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from duet.plans import cleaning_jobs, explore_jobs, ingest_jobs, model_jobs, participant_jobs, stream_jobs

CASES = [
    (ingest_jobs.typed_interactions, ingest_jobs.TYPED_INTERACTIONS_SQL),
    (ingest_jobs.strip_number_format, ingest_jobs.STRIP_NUMBER_FORMAT_SQL),
    (ingest_jobs.coerce_numeric, ingest_jobs.COERCE_NUMERIC_SQL),
    (ingest_jobs.sql_extract, ingest_jobs.SQL_EXTRACT_SQL),
    (ingest_jobs.interactions_csv_roundtrip, ingest_jobs.INTERACTIONS_CSV_ROUNDTRIP_SQL),
    (participant_jobs.paired_dates, participant_jobs.PAIRED_DATES_SQL),
    (participant_jobs.entity_summary, participant_jobs.ENTITY_SUMMARY_SQL),
    (explore_jobs.numeric_stats, explore_jobs.NUMERIC_STATS_SQL),
    (explore_jobs.table_profile, explore_jobs.TABLE_PROFILE_SQL),
    (explore_jobs.segment_means, explore_jobs.SEGMENT_MEANS_SQL),
    (explore_jobs.correlation_matrix, explore_jobs.CORRELATION_MATRIX_SQL),
    (explore_jobs.trend_line, explore_jobs.TREND_LINE_SQL),
    (explore_jobs.gender_comparison_report, explore_jobs.GENDER_COMPARISON_REPORT_SQL),
    (cleaning_jobs.apply_policy, cleaning_jobs.APPLY_POLICY_SQL),
    (cleaning_jobs.drop_attribution, cleaning_jobs.DROP_ATTRIBUTION_SQL),
    (cleaning_jobs.cleaning_summary, cleaning_jobs.CLEANING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_ordered_extract_positions(spark, sf001):
    rows = ingest_jobs.ordered_extract(spark, sf001).select("iid", "pid", "position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["iid"], r["pid"] is None, r["pid"] or 0) for r in rows]
    assert keys == sorted(keys)


def test_stream_predict_equals_batch_predict(spark, sf001):
    batch = model_jobs.predict(spark, sf001)
    streamed = stream_jobs.stream_predict(spark, sf001)
    assert streamed.count() == batch.count()
    joined = batch.join(streamed.withColumnRenamed("prediction", "p2"), "iid")
    assert joined.filter("abs(prediction - p2) > 1e-9").count() == 0


def test_drop_table_twice(spark, sf001):
    rows = [tuple(r) for r in ingest_jobs.drop_interaction_table(spark, sf001).orderBy("call").collect()]
    assert rows == [(1, True, False), (2, False, False)]


def test_kept_model_roundtrip_matches_formula(spark, sf001):
    loaded = {r["iid"]: r["prediction"] for r in model_jobs.model_roundtrip(spark, sf001).collect()}
    td = model_jobs.training_data(spark, sf001)
    model, _ = model_jobs.train_linear(td)
    fresh = {r["iid"]: r["prediction"] for r in model.predict(td.rows, ["iid"]).collect()}
    assert loaded.keys() == fresh.keys()
    assert all(abs(loaded[k] - fresh[k]) < 1e-12 for k in loaded)
