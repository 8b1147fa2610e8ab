"""Feature preparation, perspectives and setup jobs on small hand-computed cases."""

from __future__ import annotations

import os
import uuid

import pytest

from compare import duck
from duet import schema
from duet.operators import explore, features
from duet.plans import cleaning_jobs, explore_jobs, model_jobs, participant_jobs


def test_prepared_features_by_hand(spark):
    rows = spark.createDataFrame([(1, 1.0, 7.0, True, "b"), (2, None, 7.0, None, "a"), (3, 3.0, None, True, None), (4, 8.0, 7.0, False, "b")],
                                 "iid long, x double, same double, flag boolean, c string")
    prep = features.fit_preparation(rows, ["x", "same"], ["flag"], ["c"])
    got = {(r.iid, r.name): r.value for r in features.to_long(features.prepare(rows, prep, ["iid"]), "iid", prep.names).collect()}
    # x is filled with its median 3; mean 3.75 and variance 6.6875 follow.
    want = {"numeric__x": [(x - 3.75) / 6.6875 ** 0.5 for x in (1, 3, 3, 8)], "numeric__same": [0, 0, 0, 0],
            "binary__flag": [1, 1, 1, 0], "categorical__c_a": [0, 1, 0, 0], "categorical__c_b": [1, 0, 1, 1]}
    assert got == {(i, name): pytest.approx(v) for name, values in want.items() for i, v in enumerate(values, start=1)}


def test_goal_codes_are_filled_and_encoded(spark, sf001):
    goals = duck(sf001).execute("SELECT goal, count(*) FROM speed_dates WHERE goal IS NOT NULL AND NOT isnan(goal) GROUP BY goal ORDER BY 2 DESC, 1").fetchall()
    missing = duck(sf001).execute("SELECT count(*) FROM speed_dates WHERE goal IS NULL OR isnan(goal)").fetchone()[0]
    rows = model_jobs.one_hot(spark, sf001).collect()
    codes = sorted(int(g) for g, _ in goals)
    assert all(r.categories == codes and r.indicators == [float(c == r.goal) for c in codes] for r in rows)
    assert sum(r.goal == goals[0][0] for r in rows) == goals[0][1] + missing


def test_perspectives_by_hand(spark):
    people = spark.createDataFrame([(True, 10.0, 1.0), (True, 20.0, None), (False, 5.0, 3.0), (None, 99.0, 99.0)], "gender boolean, fun_looking double, shared_interests_same double")
    got = explore.perspective_profile(people, {"looking": ["fun"], "same": ["shared_interests"]}).collect()
    assert sorted(map(tuple, got)) == [("looking", "Fun", 15.0, 5.0), ("same", "Shared interests", 1.0, 3.0)]
    means = explore.segment_means(people, ["fun_looking", "shared_interests_same"])
    got = explore.attribute_labels(means, ["looking"], ["fun", "shared_interests"]).collect()
    assert sorted(map(tuple, got)) == [("All", "looking", "Fun", 33.5), ("Female", "looking", "Fun", 5.0), ("Male", "looking", "Fun", 15.0)]


def test_grouped_histogram_shares_edges_and_counts_everyone(spark, sf001):
    bins = explore_jobs.grouped_histogram(spark, sf001).collect()
    edges = {s: {(r.feature, r.bin, r.lo, r.hi) for r in bins if r[explore.SEGMENT] == s} for s in ("Male", "Female")}
    assert edges["Male"] == edges["Female"]
    people = participant_jobs.entity_summary(spark, sf001).collect()
    for segment, flag in (("Male", True), ("Female", False)):
        for feature in ("age", "match_rate", "fun_partner"):
            counted = sum(r["count"] for r in bins if r[explore.SEGMENT] == segment and r.feature == feature)
            assert counted == sum(p.gender is flag and p[feature] is not None for p in people)


def test_startup_rows_are_complete(spark, sf001):
    people = participant_jobs.entity_summary(spark, sf001).collect()
    limit = schema.DEFAULT_DROP_THRESHOLD_PCT / 100 * len(people)
    kept = [c for c in schema.ENTITY_COLUMNS if c == "iid" or sum(p[c] is None for p in people) < limit and not c.endswith(tuple(schema.DEFAULT_EXCLUDED_ENDINGS))]
    got = cleaning_jobs.startup_training_data(spark, sf001)
    assert got.columns == kept
    assert {r.iid for r in got.collect()} == {p.iid for p in people if all(p[c] is not None for c in kept if c != "gender")}


def test_training_set_rejects_a_dropped_or_unknown_response(spark, sf001):
    for response in ("income_zip_code", "no_such_column"):
        with pytest.raises(KeyError):
            cleaning_jobs.training_set(spark, sf001, response=response)
