"""Exploration jobs over the participant table: profiles, histograms, segments, trends.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that need
more than one action first checkpoint the participant table, so the join and
roll-up upstream run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet import schema
from duet.functions.labels import FEMALE_LABEL, MALE_LABEL, boolean_label
from duet.operators import explore, histogram, profile
from duet.operators.quantiles import exact_quantiles
from duet.plans import reference_sql as rsql
from duet.plans.common import participants
from duet.session import materialize

RESPONSE = "match_rate"
FAMILY_TAGS = ["looking", "same", "opposite", "yourself", "others", "partner"]


def _numeric(entities: DataFrame) -> list[str]:
    return profile.numeric_columns(entities)


def _profiled(entities: DataFrame) -> list[str]:
    return profile.profiled_columns(entities)


def _families() -> dict[str, list[str]]:
    fams = {f: [a for a in schema.ATTRIBUTES if f"{a}_{f}" in schema.family_columns(f)]
            for f in schema.SURVEY_FAMILIES}
    fams["partner"] = list(schema.ATTRIBUTES)
    return fams


# --- profiles ----------------------------------------------------------------------------------

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per participant column: type, missing/distinct counts and shares, moments, quartiles."""
    entities = materialize(participants(spark, data_dir))
    return profile.column_profile(entities, _profiled(entities)).drop("count")


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with sketch-based quartiles and distinct counts, for very large tables."""
    entities = participants(spark, data_dir)
    return profile.column_profile(entities, _profiled(entities), approximate=True).drop("count")


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max, missing % and distinct count per numeric column."""
    entities = materialize(participants(spark, data_dir))
    return profile.numeric_stats(profile.column_profile(entities, _numeric(entities)))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight statistics as rows, one column per numeric feature."""
    entities = materialize(participants(spark, data_dir))
    cols = _numeric(entities)
    return profile.describe(profile.column_profile(entities, cols), cols)


def formatted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile rendered for display."""
    return profile.formatted_profile(table_profile(spark, data_dir))


def categorical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and text statistics: participant gender and the raw study field."""
    from duet.sources import tables
    gender = profile.categorical_stats(participants(spark, data_dir), "gender")
    field = profile.categorical_stats(tables.read_scorecards(spark, data_dir), "field")
    return gender.unionByName(field)


# --- histograms --------------------------------------------------------------------------------

def _layout(long: DataFrame) -> DataFrame:
    stats = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    # both sides hold one row per feature
    stats = stats.join(exact_quantiles(long, ["feature"], "value", [0.25, 0.75], "_q"), "feature", "left")
    return histogram.bin_layout(stats.select("feature", "n", "min", "max", F.col("_q")[0].alias("q25"),
                                             F.col("_q")[1].alias("q75")))


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-binned histograms of the match rate and every other numeric participant column."""
    entities = materialize(participants(spark, data_dir))
    long = profile.to_long(entities, _numeric(entities))
    return histogram.histogram(long, _layout(long))


def grouped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, counts of men and of women over bin edges shared by both."""
    entities = materialize(participants(spark, data_dir).filter(F.col("gender").isNotNull()))
    cols = _numeric(entities)
    long = (entities.select(boolean_label(F.col("gender")).alias(explore.SEGMENT),
                            *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([explore.SEGMENT], cols, "feature", "value"))
    out = histogram.histogram(long, _layout(long), explore.SEGMENT, [MALE_LABEL, FEMALE_LABEL])
    return out.select("feature", explore.SEGMENT, "bin", "lo", "hi", "count")


# --- segments ----------------------------------------------------------------------------------

def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric participant feature for men, women and everyone."""
    entities = participants(spark, data_dir)
    return explore.segment_means(entities, _numeric(entities))


def category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean attractiveness rating received, per gender label (bar lengths)."""
    return explore.category_mean(participants(spark, data_dir), "attractive_partner",
                                 boolean_label(F.col("gender")))


def segment_filter(spark: SparkSession, data_dir: str, segment: str = FEMALE_LABEL) -> DataFrame:
    """Participants of one gender segment ('Male', 'Female'), or everyone for 'All'."""
    entities = participants(spark, data_dir)
    if segment == "All":
        return entities
    if segment not in (MALE_LABEL, FEMALE_LABEL):
        raise ValueError(f"unknown segment {segment!r}")
    return entities.filter(F.col("gender") == F.lit(segment == MALE_LABEL))


def attribute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and perspective family, the attribute means with readable labels."""
    means = segment_means(spark, data_dir).filter(F.col(explore.SEGMENT).isin(MALE_LABEL, FEMALE_LABEL))
    return explore.attribute_labels(means, FAMILY_TAGS, schema.ATTRIBUTES)


def perspective_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar data: mean of each attribute per perspective, men and women side by side."""
    return explore.perspective_profile(participants(spark, data_dir), _families())


def gender_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men and women compared on every numeric feature: counts, means, stds, difference."""
    entities = participants(spark, data_dir)
    return explore.gender_comparison(entities, _numeric(entities))


# --- correlations and trends -------------------------------------------------------------------

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-deletion Pearson correlation of every pair of participant columns."""
    entities = materialize(participants(spark, data_dir))
    return explore.correlation_matrix(entities, _profiled(entities))


def segment_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix within men and within women (gender left out)."""
    entities = materialize(participants(spark, data_dir))
    return explore.correlation_matrix(entities, _numeric(entities), boolean_label(F.col("gender")))


def _trend_features(entities: DataFrame, with_flag: bool) -> list[str]:
    cols = _profiled(entities) if with_flag else _numeric(entities)
    return [c for c in cols if c != RESPONSE]


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of the match rate on each participant feature."""
    entities = materialize(participants(spark, data_dir))
    return explore.moment_trend_lines(entities, RESPONSE, _trend_features(entities, True))


def segment_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend lines of the match rate for everyone, men and women, in one pass."""
    entities = materialize(participants(spark, data_dir))
    return explore.moment_trend_lines(entities, RESPONSE, _trend_features(entities, False),
                                      boolean_label(F.col("gender")), [MALE_LABEL, FEMALE_LABEL], "All")


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap band (1,000 replicates, 100 grid points) around each trend line."""
    entities = materialize(participants(spark, data_dir))
    return explore.trend_band(entities, RESPONSE, _trend_features(entities, True))


def feature_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the strength of their linear relation to the match rate."""
    entities = materialize(participants(spark, data_dir))
    feats = _trend_features(entities, True)
    lines = explore.moment_trend_lines(entities, RESPONSE, feats)
    missing = profile.column_profile(entities, feats).select("feature", "missing_pct")
    return explore.feature_response_report(lines, missing)


# --- DuckDB statements -------------------------------------------------------------------------

_E = rsql.ENTITY_CTES_SQL
_NUM = [c for c in schema.ENTITY_COLUMNS if c not in ("iid", "gender")]
_PROF = [c for c in schema.ENTITY_COLUMNS if c != "iid"]


def _long_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM entities" for c in cols)


_PROFILE_SQL = (
    "SELECT feature, count(*) AS rows_, count(value) AS cnt, count(DISTINCT value) AS dist, avg(value) AS mean, "
    "stddev_samp(value) AS std, min(value) AS mn, quantile_cont(value, 0.25) AS q25, "
    "quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS mx FROM long GROUP BY feature")

TABLE_PROFILE_SQL = (
    f"WITH {_E}, long AS ({_long_sql(_PROF)}), p AS ({_PROFILE_SQL}), "
    "t AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', '{schema.entity_type(c)}')" for c in _PROF)
    + ") v(feature, data_type)) "
    "SELECT p.feature, t.data_type, rows_ - cnt AS missing, (rows_ - cnt) * 100.0 / rows_ AS missing_pct, "
    "dist AS \"distinct\", dist * 100.0 / rows_ AS distinct_pct, mean, std, mn AS min, q25, q50, q75, mx AS max "
    "FROM p JOIN t USING (feature)")

NUMERIC_STATS_SQL = (
    f"WITH {_E}, long AS ({_long_sql(_NUM)}), p AS ({_PROFILE_SQL}) "
    "SELECT feature, statistic, value FROM p, LATERAL (VALUES ('count', CAST(cnt AS DOUBLE)), ('mean', mean), "
    "('std', std), ('min', mn), ('25%', q25), ('50%', q50), ('75%', q75), ('max', mx), "
    "('missing_pct', (rows_ - cnt) * 100.0 / rows_), ('distinct', CAST(dist AS DOUBLE))) s(statistic, value)")

SEGMENT_MEANS_SQL = (
    f"WITH {_E}, long AS (" + " UNION ALL ".join(
        f"SELECT gender, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM entities" for c in _NUM) + ") "
    "SELECT CASE WHEN gender THEN 'Male' ELSE 'Female' END AS segment, feature, avg(value) AS mean, "
    "count(value) AS n FROM long WHERE gender IS NOT NULL GROUP BY ALL "
    "UNION ALL SELECT 'All', feature, avg(value), count(value) FROM long GROUP BY feature")

CATEGORY_MEAN_SQL = (
    f"WITH {_E} SELECT CASE WHEN gender THEN 'Male' WHEN NOT gender THEN 'Female' END AS category, "
    "avg(attractive_partner) AS mean, count(*) AS rows FROM entities GROUP BY ALL")

SEGMENT_FILTER_SQL = f"WITH {_E} SELECT * FROM entities WHERE gender = false"

_TREND = [c for c in _PROF if c != RESPONSE]

TREND_LINE_SQL = (
    f"WITH {_E}, long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x, match_rate AS y FROM entities" for c in _TREND) + ") "
    "SELECT feature, regr_count(y, x) AS n, "
    "CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 1e-12 THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 1e-12 THEN regr_intercept(y, x) END AS intercept, "
    "CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 1e-12 AND regr_syy(y, x) > 1e-12 THEN corr(y, x) END "
    "AS corr FROM long GROUP BY feature")

GENDER_COMPARISON_REPORT_SQL = (
    f"WITH {_E}, long AS (" + " UNION ALL ".join(
        f"SELECT gender, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM entities" for c in _NUM) + ") "
    "SELECT feature, count(v) FILTER (WHERE gender) AS n_male, count(v) FILTER (WHERE NOT gender) AS n_female, "
    "avg(v) FILTER (WHERE gender) AS mean_male, avg(v) FILTER (WHERE NOT gender) AS mean_female, "
    "stddev_samp(v) FILTER (WHERE gender) AS std_male, stddev_samp(v) FILTER (WHERE NOT gender) AS std_female, "
    "avg(v) FILTER (WHERE gender) - avg(v) FILTER (WHERE NOT gender) AS diff FROM long GROUP BY feature")

CORRELATION_MATRIX_SQL = (
    f"WITH {_E}, pairs AS (" + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM entities"
        for a in _PROF for b in _PROF) + ") "
    "SELECT col_a, col_b, regr_count(y, x) AS n, CASE WHEN regr_count(y, x) >= 2 "
    "AND min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) "
    "AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) "
    "THEN CASE WHEN col_a = col_b THEN 1.0 ELSE corr(y, x) END END AS corr FROM pairs GROUP BY col_a, col_b")
