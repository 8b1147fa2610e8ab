"""Policy application and drop attribution on a small hand-built table."""

from __future__ import annotations

import pytest

from duet import schema
from duet.operators import cleaning

RULES = [cleaning.Rule("a", schema.NUMERIC, schema.IMPUTE, 0.0, 10.0), cleaning.Rule("b", schema.BINARY, schema.DROP),
         cleaning.Rule("c", schema.CATEGORICAL, schema.IMPUTE), cleaning.Rule("d", schema.DROP_FEATURE, schema.IMPUTE)]


def _table(spark):
    return spark.createDataFrame([(1, 0.0, True, "x", 1), (2, None, True, "x", 1), (3, 11.0, None, "y", 1),
                                  (4, 10.0, None, "y", None), (5, 10.0, False, None, None)],
                                 "id int, a double, b boolean, c string, d int")


def test_default_mode_drops_missing_numeric(spark):
    df = _table(spark)
    kept = cleaning.apply_policy(df, RULES)
    assert sorted(r["id"] for r in kept.collect()) == [1, 5]
    assert kept.columns == ["id", "a", "b", "c"]
    charged = {r["feature"]: r["dropped"] for r in cleaning.drop_attribution(df, RULES).collect()}
    assert charged == {"a": 2, "b": 1, "c": 0, "d": 0}


def test_keep_imputable_nulls(spark):
    df = _table(spark)
    kept = cleaning.apply_policy(df, RULES, keep_imputable_nulls=True)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 5]
    charged = {r["feature"]: r["dropped"] for r in cleaning.drop_attribution(df, RULES, True).collect()}
    assert charged == {"a": 1, "b": 1, "c": 0, "d": 0}
    assert sum(charged.values()) == df.count() - kept.count()


def test_empty_result_is_an_error(spark):
    df = _table(spark)
    with pytest.raises(cleaning.EmptyResultError):
        cleaning.require_rows(cleaning.apply_policy(df, [cleaning.Rule("a", schema.NUMERIC, schema.IMPUTE, 50.0, 60.0)]))


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "iid int, x double")
    row = cleaning.infer_policy(df).first()
    assert row["missing_pct"] == 25.0 and row["data_type"] == schema.DROP_FEATURE
