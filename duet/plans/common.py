"""Shared building blocks of the jobs: typed rows and the participant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import rollup
from duet.session import allow_wide_codegen
from duet.sources import ingest, tables


def typed_interactions(spark: SparkSession, data_dir: str, validate: bool = False) -> DataFrame:
    """Typed scorecards (lazy); ``validate`` first refuses unrepairable input."""
    allow_wide_codegen(spark)
    raw = tables.read_scorecards(spark, data_dir)
    if validate:
        ingest.validate_scorecards(raw)
    return ingest.type_scorecards(raw)


def participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant roll-up (entity summary) of a data folder, lazily."""
    return rollup.entity_summary(typed_interactions(spark, data_dir))
