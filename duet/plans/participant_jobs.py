"""Jobs that pair scorecards and roll them up to one row per participant.

Each job takes ``(spark, data_dir)``, reads the tables of that folder and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet import schema
from duet.operators import pairs, rollup
from duet.plans import reference_sql as rsql
from duet.plans.common import participants, typed_interactions
from duet.session import shared_path


def paired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed scorecard beside the partner's scorecard of the same date."""
    typed = typed_interactions(spark, data_dir)
    partner_cols = ["decision"] + schema.SCORECARD_COLUMNS + ["like_partner"]
    out = pairs.reciprocal_join(typed, partner_cols, left_columns=["iid", "pid", "decision", "attractive"],
                                flag="reciprocated")
    return out.select("iid", "pid", "decision", "attractive", *[c + "_partner" for c in partner_cols],
                      "reciprocated")


PAIRED_DATES_SQL = f"WITH typed AS ({rsql.TYPED_SELECT_SQL}) {rsql.PAIRED_SELECT_SQL}"


def received_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: share of partners who said yes and mean ratings received."""
    return rollup.received_means(typed_interactions(spark, data_dir))


RECEIVED_MEANS_SQL = (f"WITH typed AS ({rsql.TYPED_SELECT_SQL}), paired AS ({rsql.PAIRED_SELECT_SQL}) "
                      f"{rsql.RECEIVED_SELECT_SQL}")


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: the first non-missing survey answer in partner order."""
    return rollup.first_non_null(typed_interactions(spark, data_dir))


FIRST_NON_NULL_SQL = f"WITH typed AS ({rsql.TYPED_SELECT_SQL}) {rsql.FIRSTS_SELECT_SQL}"


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant table: match rate, first survey answers, received means."""
    return participants(spark, data_dir)


ENTITY_SUMMARY_SQL = f"WITH {rsql.ENTITY_CTES_SQL} SELECT * FROM entities"


def entity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the participant table as a Parquet snapshot clustered by key; read it back.

    The roll-up is already hash-partitioned by ``iid``; sorting within those
    partitions gives every file tight ``iid`` min/max statistics, so key
    lookups on the snapshot skip most row groups.
    """
    path = shared_path(spark, "snapshots", "participants")
    (participants(spark, data_dir).sortWithinPartitions("iid")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


ENTITY_SNAPSHOT_SQL = ENTITY_SUMMARY_SQL


def label_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender flag as the labels Male and Female (NULL stays NULL)."""
    from duet.functions.labels import boolean_label
    return participants(spark, data_dir).select("iid", boolean_label(F.col("gender")).alias("gender_label"))


LABEL_BOOLEAN_SQL = (f"WITH {rsql.ENTITY_CTES_SQL} SELECT iid, CASE WHEN gender THEN 'Male' "
                     "WHEN NOT gender THEN 'Female' END AS gender_label FROM entities")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant table with display headers ('college_sat_score' -> 'College Sat Score')."""
    from duet.functions.labels import display_name
    entities = participants(spark, data_dir)
    return entities.toDF(*[display_name(c) for c in entities.columns])


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: scorecards, raters, partners, and the shares of yes decisions and mutual matches.

    One hash aggregate keyed by event. Partial aggregation on the map side
    collapses each task's rows of an event to one row before the shuffle, so a
    single very large event costs no more than its share of the scan.
    """
    from duet.sources import tables
    raw = tables.read_scorecards(spark, data_dir)
    return raw.groupBy("wave").agg(
        F.count(F.lit(1)).alias("scorecards"),
        F.count_distinct("iid").alias("raters"),
        F.count_distinct("pid").alias("partners"),
        F.avg(F.col("decision").cast("double")).alias("yes_share"),
        F.avg(F.col("match_flag").cast("double")).alias("mutual_share"),
        F.avg("like_partner").alias("mean_like"),
    )


EVENT_SUMMARY_SQL = ("SELECT wave, count(*) AS scorecards, count(DISTINCT iid) AS raters, "
                     "count(DISTINCT pid) AS partners, avg(decision) AS yes_share, avg(match_flag) AS mutual_share, "
                     "avg(like_partner) AS mean_like FROM speed_dates GROUP BY wave")

DISPLAY_NAMES_SQL = (f"WITH {rsql.ENTITY_CTES_SQL} SELECT "
                     + ", ".join(f'{c} AS "{" ".join(w[:1].upper() + w[1:] for w in c.split("_"))}"'
                                 for c in schema.ENTITY_COLUMNS) + " FROM entities")
