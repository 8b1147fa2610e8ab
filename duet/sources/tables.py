"""Reading the input tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from duet.session import avoid_long_methods, limit_wide_scans


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; columns are pruned lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def read_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scorecards, one row per rater, partner and date."""
    limit_wide_scans(spark)
    avoid_long_methods(spark)
    return read_table(spark, data_dir, "speed_dates")


def read_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cleaning rules, one per analysis column."""
    return read_table(spark, data_dir, "dating_policy")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if overrides, one row per scenario and feature."""
    return read_table(spark, data_dir, "date_scenarios")
