"""Jobs that question the data and the model: does what people say match what they
decide, what does each cleaning rule cost, and does the model hold for new events?
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet import schema
from duet.functions.labels import boolean_label
from duet.operators import cleaning, linear, validation
from duet.operators.rollup import first_in_partner_order
from duet.plans.cleaning_jobs import stored_rules
from duet.plans.common import participants, typed_interactions
from duet.plans.model_jobs import KEY, RESPONSE, training_data, training_moments, with_roles
from duet.session import materialize
from duet.sources import tables

MIDDLE_RATING = 5.5
"""Taken off every rating before products are summed, which keeps the sums small and exact."""


def _ranks(values: dict[str, float | None]) -> dict[str, int]:
    """Places from 1 by descending value, ties by name, missing values last."""
    order = sorted(values, key=lambda a: (values[a] is None, -(values[a] or 0.0), a))
    return {a: i for i, a in enumerate(order, start=1)}


def preference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender and attribute: how much a rating moves the yes decision, beside how much people say it matters.

    ``effect`` is the attribute's least-squares coefficient, with all six ratings in the
    model, times the rating's standard deviation. ``stated_share`` is the attribute's mean
    share of a rater's points. One aggregate brings each rater's answers and sums
    together, so scorecards are moved once and never joined. Scorecards without a
    decision, or without one of the ratings, don't count.
    """
    ratings, looking = schema.ATTRIBUTES, schema.family_columns("looking")
    z = [*(F.col(c) - MIDDLE_RATING for c in ratings), F.col("decision").cast("double")]
    complete = F.lit(True)
    for c in (*ratings, "decision"):
        complete = complete & F.col(c).isNotNull()
    typed = typed_interactions(spark, data_dir).where("iid is not null").select(
        "iid", "pid", "gender", *looking, complete.cast("long").alias("one"), *(F.when(complete, x).alias(f"z{i}") for i, x in enumerate(z)))
    pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
    raters = typed.groupBy("iid").agg(
        *(first_in_partner_order(c) for c in ("gender", *looking)), F.sum("one").alias("n"),
        *(F.sum(f"z{i}").alias(f"s{i}") for i in range(len(z))), *(F.expr(f"sum(z{i} * z{j})").alias(f"p{i}_{j}") for i, j in pairs))
    points = sum((F.col(c) for c in looking[1:]), F.col(looking[0]))
    raters = raters.where("gender is not null").withColumn("points", F.when(points > 0, points))
    sums = raters.groupBy(boolean_label(F.col("gender")).alias("gender")).agg(
        F.sum("n").alias("n"), F.count("points").alias("n_raters"), *(F.avg(F.col(c) / F.col("points")).alias(c) for c in looking),
        *(F.sum(f"s{i}").alias(f"s{i}") for i in range(len(z))), *(F.sum(f"p{i}_{j}").alias(f"p{i}_{j}") for i, j in pairs))
    out = []
    for r in sums.collect():  # two rows
        effects, stated = dict.fromkeys(ratings), dict(zip(ratings, (r[c] for c in looking)))
        if r["n"]:
            mean = np.array([r[f"s{i}"] for i in range(len(z))]) / r["n"]
            spread = np.zeros((len(z), len(z)))
            for i, j in pairs:
                spread[i, j] = spread[j, i] = r[f"p{i}_{j}"] / r["n"] - mean[i] * mean[j]
            coefficients = np.linalg.pinv(spread[:-1, :-1], rcond=linear.RCOND, hermitian=True) @ spread[:-1, -1]
            effects = dict(zip(ratings, map(float, coefficients * np.sqrt(np.maximum(np.diag(spread)[:-1], 0)))))
        by_effect, by_stated = _ranks(effects), _ranks(stated)
        out += [(r["gender"], a, r["n"], effects[a], by_effect[a], r["n_raters"], stated[a], by_stated[a]) for a in ratings]
    return spark.createDataFrame(out, "gender string, attribute string, n_scorecards bigint, effect double, effect_rank int, "
                                      "n_raters bigint, stated_share double, stated_rank int")


def rule_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning rule costs in rows and brings in cross-validated R2: lift it, clean again, retrain.

    A participant comes back when a rule is lifted only if they fail no other one, so one
    pass notes that single rule for every candidate. Rules that remove nobody on
    their own leave the training rows, and with them the score, as they were.
    """
    entities = participants(spark, data_dir)
    rules = stored_rules(spark, data_dir, entities)
    failed = F.array_compact(F.array(*[F.when(~check, F.lit(r.feature)) for r in rules if (check := cleaning.rule_check(r)) is not None]).cast("array<string>"))
    candidates = materialize(cleaning.drop_features(entities.withColumn("_failed", failed), rules)
                             .where(F.size("_failed") <= 1).withColumn("_failed", F.get("_failed", F.lit(0))))
    counts = {r["_failed"]: r["n"] for r in candidates.groupBy("_failed").agg(F.count("*").alias("n")).collect()}
    kept = counts.get(None, 0)
    base = with_roles(candidates.drop("_failed"), rules)

    def score(lifted: str | None) -> float | None:
        rows = candidates.where(F.col("_failed").isNull() | F.coalesce(F.col("_failed") == F.lit(lifted), F.lit(False))).drop("_failed")
        m = training_moments(replace(base, rows=rows), validation.SELECTION)
        return linear.mean_of([s.r2 for s in linear.score_splits(m, None, eliminate=False)])

    lifted = [r.feature for r in rules if r.data_type != schema.DROP_FEATURE and r.feature != RESPONSE]
    changed = [None, *(f for f in lifted if counts.get(f))]
    # The refits are independent small jobs, so a few run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        scores = dict(zip(changed, pool.map(score, changed)))
    rows = [("none", kept, 0, scores[None])] + [(f, kept + counts.get(f, 0), counts.get(f, 0), scores.get(f, scores[None])) for f in lifted]
    return spark.createDataFrame(rows, "feature string, rows_after bigint, rows_gained bigint, score double")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the participants of all earlier years and score those of the next, for each year.

    A participant belongs to the year of their first scorecard. One aggregate sums a moment
    matrix for each year; the matrices of earlier years add up to a training set.
    """
    td = training_data(spark, data_dir)
    years = tables.read_scorecards(spark, data_dir).groupBy(KEY).agg(F.year(F.min("submitted_at")).alias("_year"))
    rows = materialize(td.rows.join(years, KEY).where("_year is not null"))
    found = sorted(r["_year"] for r in rows.select("_year").distinct().collect())
    m = training_moments(replace(td, rows=rows), validation.PeriodScheme("_year", tuple(found)))
    scores = [(s.fold, int(m.train[s.split][0, 0]), s.n, s.r2, s.mse) for s in linear.score_splits(m, None, eliminate=False) if s.n]
    return spark.createDataFrame(scores, "test_year int, n_train bigint, n_test bigint, r2 double, mse double")
