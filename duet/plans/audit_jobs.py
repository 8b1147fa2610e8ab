"""Checks of the raw scorecards against each other, before any analysis.

A date leaves two scorecards, one from each side, that must agree. The audit counts
every kind of disagreement, and keeps the faulty scorecards with the names of
their issues for whoever has to repair them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.session import materialize, shared_path
from duet.sources import tables

RATINGS = ("attr", "amb", "fun", "intel", "shar", "sinc")
ISSUES = ("no_partner", "repeated", "contradictory", "one_sided", "decision_mismatch", "match_mismatch", "rating_out_of_range")


MARK_WORDS = 1 << 21
"""Words of 64 marks for questionable pairs; at most so many rows are sent to all tasks."""


def questionable_pairs(raw: DataFrame) -> DataFrame:
    """The pairs of rater and partner with a scorecard that is repeated, lacks its reverse side or disagrees with it."""
    pairs = raw.where("pid is not null").groupBy("iid", "pid").agg(F.count("*").alias("n"), F.min("decision").alias("least"), F.max("decision").alias("most"), F.max("dec_o").alias("told"))
    reverse = pairs.select(F.col("iid").alias("pid"), F.col("pid").alias("iid"), F.struct("least", "most").alias("reverse"))
    doubtful = (F.col("n") > 1) | F.col("reverse").isNull() | (F.col("reverse.least") != F.col("told")) | (F.col("reverse.most") != F.col("told"))
    return pairs.join(reverse, ["iid", "pid"], "left").where(doubtful).select("iid", "pid", F.struct("n", "least", "most", "reverse").alias("_pair"))


def split_by_pairs(raw: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scorecards that may belong to ``pairs``, and those that surely don't, told apart without a shuffle.

    Each pair marks one bit, chosen by its hash, so a few other scorecards are taken for theirs.
    """
    word, mark = f"pmod(xxhash64(iid, pid), {MARK_WORDS}L)", "shiftleft(1L, cast(shiftrightunsigned(xxhash64(iid, pid), 58) as int))"
    marks = F.broadcast(pairs.groupBy(F.expr(word).alias("_word")).agg(F.bit_or(F.expr(mark)).alias("_marks")))
    marked = F.expr(f"_word = {word} and (_marks & {mark}) != 0")
    return raw.join(marks, marked, "left_semi"), raw.join(marks, marked, "left_anti")


def find_issues(raw: DataFrame) -> DataFrame:
    """The scorecards with ``issues``, the sorted names of what is wrong with each.

    Scorecards are compared as narrow pairs of people. Only the few whose pair is
    questionable are then joined to it; all others stay where they are read.
    """
    pairs = materialize(questionable_pairs(raw))
    outside = lambda c: F.coalesce(~F.isnan(c.cast("double")) & ((c < 1) | (c > 10)), F.lit(False))
    wrong = {
        "no_partner": F.col("pid").isNull(),
        "repeated": F.col("_pair.n") > 1,
        "contradictory": F.col("_pair.least") < F.col("_pair.most"),
        "one_sided": F.col("_pair").isNotNull() & F.col("_pair.reverse").isNull(),
        "decision_mismatch": (F.col("_pair.reverse.least") != F.col("dec_o")) | (F.col("_pair.reverse.most") != F.col("dec_o")),
        "match_mismatch": F.col("match_flag") != F.col("decision") * F.col("dec_o"),
        "rating_out_of_range": F.exists(F.array(*[F.col(c).cast("double") for c in RATINGS]), outside),
    }
    named = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in wrong.items()]))
    questionable, others = split_by_pairs(raw, pairs)
    met = questionable.join(pairs, ["iid", "pid"], "left").unionByName(others.withColumn("_pair", F.lit(None).cast(pairs.schema["_pair"].dataType)))
    return met.select(*raw.columns, F.array_sort(named).alias("issues"))


def scorecard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards, raters and share of all rows for each issue and for any; the faulty rows are written below ``audits``."""
    raw = tables.read_scorecards(spark, data_dir)
    path = posixpath.join(shared_path(spark, "audits"), uuid.uuid4().hex)
    find_issues(raw).where("size(issues) > 0").write.parquet(path)
    faulty = spark.read.parquet(path).select("iid", F.explode(F.array_append("issues", F.lit("any"))).alias("issue"))
    found = faulty.groupBy("issue").agg(F.count("*").alias("scorecards"), F.countDistinct("iid").alias("raters"))
    names = spark.createDataFrame([(i,) for i in (*ISSUES, "any")], "issue string")
    rows = raw.count()
    return names.join(found, "issue", "left").select(
        "issue", F.coalesce("scorecards", F.lit(0)).cast("long").alias("scorecards"), F.coalesce("raters", F.lit(0)).cast("long").alias("raters"),
        (F.coalesce("scorecards", F.lit(0)) / F.lit(float(max(rows, 1)))).alias("share"))


SCORECARD_AUDIT_SQL = """
WITH tagged AS (
  SELECT a.iid, a.pid IS NULL AS no_partner,
    (SELECT count(*) FROM speed_dates b WHERE b.iid = a.iid AND b.pid = a.pid) > 1 AS repeated,
    EXISTS (SELECT 1 FROM speed_dates b WHERE b.iid = a.iid AND b.pid = a.pid AND b.decision <> a.decision) AS contradictory,
    a.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM speed_dates b WHERE b.iid = a.pid AND b.pid = a.iid) AS one_sided,
    EXISTS (SELECT 1 FROM speed_dates b WHERE b.iid = a.pid AND b.pid = a.iid AND b.decision <> a.dec_o) AS decision_mismatch,
    a.match_flag <> a.decision * a.dec_o AS match_mismatch,
    list_bool_or([coalesce(NOT isnan(x) AND (x < 1 OR x > 10), false) FOR x IN [attr, amb, fun, intel, shar, sinc]]) AS rating_out_of_range
  FROM speed_dates a),
named AS (
  SELECT iid, unnest([{'issue': 'no_partner', 'hit': no_partner}, {'issue': 'repeated', 'hit': repeated}, {'issue': 'contradictory', 'hit': contradictory},
    {'issue': 'one_sided', 'hit': one_sided}, {'issue': 'decision_mismatch', 'hit': decision_mismatch}, {'issue': 'match_mismatch', 'hit': match_mismatch},
    {'issue': 'rating_out_of_range', 'hit': rating_out_of_range},
    {'issue': 'any', 'hit': no_partner OR repeated OR contradictory OR one_sided OR decision_mismatch OR match_mismatch OR rating_out_of_range}]) AS x
  FROM tagged)
SELECT x.issue AS issue, count(*) FILTER (x.hit) AS scorecards, count(DISTINCT iid) FILTER (x.hit) AS raters,
  count(*) FILTER (x.hit) / count(*)::DOUBLE AS share
FROM named GROUP BY x.issue
"""
