"""Number repair, strict casts and ingest validation on made-up raw rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duet.functions import numbers
from duet.session import LONG_METHOD_BYTES
from duet.sources import ingest, tables


def test_strip_number_format(spark):
    df = spark.createDataFrame([("1,310.00",), ("60,521",), ("1.005",), (None,), ("1310",), (" 1310",)], "t string")
    got = [r[0] for r in df.select(numbers.repaired_integer(F.col("t"))).collect()]
    assert got == [1310, 60521, None, None, 1310, None]
    text = [r[0] for r in df.select(numbers.strip_number_format(F.col("t"))).collect()]
    assert text[2] == "1.005"


def test_plain_decimal_rejects_separators(spark):
    df = spark.createDataFrame([("1,310.00",), ("-2.5",), ("12",), ("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(numbers.plain_decimal(F.col("t"))).collect()] == [None, -2.5, 12.0, None, None]


def test_strict_cast_fails_on_lossy_values(spark):
    ok = spark.createDataFrame([(1.0,), (None,)], "g double").select(numbers.strict_cast(F.col("g"), "smallint", "g"))
    assert [r[0] for r in ok.collect()] == [1, None]
    with pytest.raises(Exception, match="lossy cast"):
        spark.createDataFrame([(2.5,)], "g double").select(numbers.strict_cast(F.col("g"), "smallint", "g")).collect()
    with pytest.raises(Exception, match="lossy cast"):
        spark.createDataFrame([(2,)], "f int").select(numbers.strict_cast(F.col("f"), "boolean", "f")).collect()


def test_validation_refuses_unrepairable_scorecards(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/speed_dates.parquet")
    ingest.validate_scorecards(raw)
    # A made-up scorecard with an unreadable score and a flag of 2.
    bad = raw.limit(1).withColumn("mn_sat", F.lit("12x0")).withColumn("gender", F.lit(2))
    with pytest.raises(ingest.UnrepairableValuesError):
        ingest.validate_scorecards(raw.unionByName(bad))
    good, quarantined = ingest.type_good_scorecards(raw.unionByName(bad))
    assert quarantined.count() == 1 and good.count() == raw.count()


LONG_METHODS = "spark.sql.codegen.hugeMethodLimit"


def test_scorecards_are_not_read_in_long_generated_methods(spark, sf001):
    spark.conf.unset(LONG_METHODS)
    tables.read_scorecards(spark, sf001)
    assert int(spark.conf.get(LONG_METHODS)) == LONG_METHOD_BYTES
    spark.conf.set(LONG_METHODS, "5000")  # a limit of the session's own stays
    tables.read_scorecards(spark, sf001)
    assert int(spark.conf.get(LONG_METHODS)) == 5000
    spark.conf.unset(LONG_METHODS)
