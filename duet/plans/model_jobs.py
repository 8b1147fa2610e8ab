"""Modelling jobs: preparation, folds, least squares, elimination sweeps, kept models.

Training rows are the participant table cleaned by the stored policy (a
checkpointed table), the response is the match rate and the features are
every other column except the key, with roles from the policy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet import schema
from duet.functions.labels import model_feature_label, model_feature_label_text
from duet.operators import cleaning, features, linear, models, validation
from duet.plans.cleaning_jobs import cleaned_participants, stored_rules
from duet.plans.common import participants, typed_interactions
from duet.session import materialize, shared_path
from duet.sources import tables

KEY = "iid"
RESPONSE = "match_rate"


@dataclass
class TrainingData:
    rows: DataFrame
    numeric: list[str]
    binary: list[str]
    categorical: list[str]
    response: str = RESPONSE

    @property
    def raw_features(self) -> list[str]:
        return self.numeric + self.binary + self.categorical


def with_roles(rows: DataFrame, rules: list[cleaning.Rule], response: str = RESPONSE) -> TrainingData:
    """Training rows with each feature's role: its rule's, or by type where it has no rule."""
    if response not in rows.columns:
        raise KeyError(f"response {response!r} is missing or dropped by the policy")
    roles = cleaning.column_roles(rows, rules, response, KEY)
    by_role = {r: [c for c, role, _ in roles if role == r] for r in (schema.NUMERIC, schema.BINARY, schema.CATEGORICAL)}
    return TrainingData(rows, by_role[schema.NUMERIC], by_role[schema.BINARY], by_role[schema.CATEGORICAL], response)


def training_data(spark: SparkSession, data_dir: str, response: str = RESPONSE) -> TrainingData:
    """Cleaned participants with feature roles taken from the stored policy."""
    rules = stored_rules(spark, data_dir, participants(spark, data_dir))
    return with_roles(cleaned_participants(spark, data_dir), rules, response)


def training_moments(td: TrainingData, scheme: validation.FoldScheme | validation.PeriodScheme | None, impute: bool = True) -> linear.Moments:
    """Fill values and moment matrices of the training rows, for all of them and for each split of ``scheme``."""
    design = linear.describe_design(td.rows, KEY, td.response, td.numeric, td.binary, td.categorical)
    return linear.split_moments(td.rows, design, scheme, impute=impute)


# --- preparation ------------------------------------------------------------------------------

def _policy_numeric(spark: SparkSession, data_dir: str, entities: DataFrame) -> list[str]:
    rules = stored_rules(spark, data_dir, entities)
    return [r.feature for r in rules if r.data_type == schema.NUMERIC and r.feature != RESPONSE]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants (Drop Feature columns removed): Numeric features with NULLs filled by the median."""
    entities = participants(spark, data_dir)
    rows = materialize(cleaning.drop_features(entities, stored_rules(spark, data_dir, entities)))
    numeric = [c for c in _policy_numeric(spark, data_dir, entities) if c in rows.columns]
    prep = features.fit_preparation(rows, numeric, [], [], scale_numeric=False)
    return rows.select(KEY, *[F.coalesce(F.col(f.source).cast("double"), F.lit(f.fill)).alias(f.source)
                              for f in prep.features])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median-imputed Numeric features centred and divided by their population std."""
    imputed = materialize(impute_median(spark, data_dir))
    cols = [c for c in imputed.columns if c != KEY]
    prep = features.fit_preparation(imputed, cols, [], [])
    return imputed.select(KEY, *[features.prepared_expression(f).alias(f.source) for f in prep.features])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards' gender flag and goal code with NULLs filled by the most frequent value."""
    typed = typed_interactions(spark, data_dir).select(KEY, "pid", "gender", "goal")
    row = typed.agg(F.mode("gender", True).alias("g"), F.mode("goal", True).alias("o")).first()
    return typed.select(KEY, "pid", F.coalesce("gender", F.lit(row["g"])).alias("gender"),
                        F.coalesce("goal", F.lit(row["o"]).cast("smallint")).alias("goal"))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed goal code as one indicator per sorted category (unseen codes give all zeros)."""
    rows = materialize(impute_mode(spark, data_dir))
    cats = features.distinct_values(rows, "goal")
    cat_arr = F.array(*[F.lit(v).cast("smallint") for v in cats])
    indicators = F.transform(cat_arr, lambda v: F.coalesce((v == F.col("goal")).cast("double"), F.lit(0.0)))
    return rows.select(KEY, "pid", "goal", cat_arr.alias("categories"), indicators.alias("indicators"))


def _preparation(td: TrainingData) -> features.Preparation:
    return features.fit_preparation(td.rows, td.numeric, td.binary, td.categorical)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows prepared (imputed, standardized, encoded) in long form: iid, name, value."""
    td = training_data(spark, data_dir)
    prep = _preparation(td)
    return features.to_long(features.prepare(td.rows, prep, [KEY]), KEY, prep.names)


def model_feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels of the prepared feature names."""
    return prepare_features(spark, data_dir).select("name").distinct() \
        .select("name", model_feature_label(F.col("name")).alias("label"))


# --- folds and metrics ------------------------------------------------------------------------

def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of every training participant in each repeat of both repeated schemes."""
    td = training_data(spark, data_dir)
    out = None
    for scheme in (validation.SELECTION, validation.COMPARISON):
        assigned = validation.assign_folds(td.rows, scheme, KEY)
        validation.check_folds(assigned, scheme)
        out = assigned if out is None else out.unionByName(assigned)
    return out


def grid_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous, unshuffled folds of the training rows in key order."""
    return validation.contiguous_folds(training_data(spark, data_dir).rows, KEY, 3)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the raw features per selection split, scored on held-out rows (n, mse, r2)."""
    m = training_moments(training_data(spark, data_dir), validation.SELECTION, impute=False)
    scores = linear.score_splits(m, None, standardize=False, eliminate=False)
    return spark.createDataFrame([(s.repeat, s.fold, s.n, s.mse, s.r2) for s in scores],
                                 "repeat int, fold int, n bigint, mse double, r2 double")


# --- least squares and elimination --------------------------------------------------------------

def _full_fit(spark: SparkSession, data_dir: str) -> tuple[linear.Moments, linear.Fit]:
    m = training_moments(training_data(spark, data_dir), None)
    st = linear.standardizer(m, m.train[linear.ALL], linear.ALL, True)
    return m, linear.ols(m.train[linear.ALL], st, st.active)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the match rate on all prepared features."""
    m, fit = _full_fit(spark, data_dir)
    rows = [("intercept", fit.intercept)] + [(m.names[i - 1], float(w)) for i, w in zip(fit.features, fit.coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def ranked_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features by descending absolute coefficient, with report labels."""
    m, fit = _full_fit(spark, data_dir)
    rows = [(n, model_feature_label_text(n), w, r) for n, w, r in linear.ranked(fit, m.names)]
    return spark.createDataFrame(rows, "feature string, label string, coefficient double, rank int")


def rfe_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive elimination on all training rows: the kept features for every k."""
    m = training_moments(training_data(spark, data_dir), None)
    g = m.train[linear.ALL]
    path = linear.elimination_path(g, linear.standardizer(m, g, linear.ALL, True))
    rows = [(k, n, w, r) for k, fit in sorted(path.items()) for n, w, r in linear.ranked(fit, m.names)]
    return spark.createDataFrame(rows, "n_features int, feature string, coefficient double, rank int")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R2 of the full prepared model on each selection split, plus their mean."""
    m = training_moments(training_data(spark, data_dir), validation.SELECTION)
    scores = linear.score_splits(m, None, standardize=True, eliminate=False)
    rows = [(s.repeat, s.fold, s.n, s.r2) for s in scores]
    rows.append((None, None, sum(s.n for s in scores), linear.mean_of([s.r2 for s in scores])))
    return spark.createDataFrame(rows, "repeat int, fold int, n bigint, score double")


def _sweep(td: TrainingData) -> linear.SweepResult:
    m = training_moments(td, validation.SELECTION)
    return linear.feature_count_sweep(m, list(range(1, len(td.raw_features) + 1)))


def feature_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature count k: mean held-out R2 of prepare -> eliminate to k -> regress, and the features."""
    res = _sweep(training_data(spark, data_dir))
    rows = [(k, res.mean_scores[k], [n for n, _, _ in res.features[k]]) for k in res.k_values]
    return spark.createDataFrame(rows, "n_features int, mean_score double, features array<string>")


def best_feature_count(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The feature count with the best mean score (smallest on ties), or the one the user fixes."""
    res = _sweep(training_data(spark, data_dir))
    if k is None:
        chosen, by = linear.best_k(res.mean_scores), "best"
    else:
        if k not in res.mean_scores:
            raise ValueError(f"feature count {k} is outside the sweep {res.k_values[0]}..{res.k_values[-1]}")
        chosen, by = k, "user"
    return spark.createDataFrame([(chosen, res.mean_scores[chosen], by)],
                                 "n_features int, mean_score double, chosen_by string")


def response_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every Numeric column can be predicted from the others, by R2 and by MSE.

    Each column is the response once, and the match rate is a feature like any other
    when it isn't the response. The sweep is that of the final model; its best count
    is read for either metric.
    """
    base = training_data(spark, data_dir)
    rows = materialize(base.rows)
    numeric = [c for c in rows.columns if c in (RESPONSE, *base.numeric)]

    def best(response: str) -> list[tuple]:
        td = TrainingData(rows, [c for c in numeric if c != response], base.binary, base.categorical, response)
        m = training_moments(td, validation.SELECTION)
        out = []
        for metric in ("r2", "mse"):
            sweep = linear.feature_count_sweep(m, list(range(1, len(td.raw_features) + 1)), metric)
            k = linear.best_k(sweep.mean_scores, metric=metric)
            out.append((response, metric.upper(), k, sweep.mean_scores[k], [name for name, _, _ in sweep.features[k]]))
        return out

    # The responses are independent small jobs, so a few run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = [row for part in pool.map(best, numeric) for row in part]
    return spark.createDataFrame(found, "response string, metric string, n_features int, mean_score double, features array<string>")


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep for reports: score and the selected features as labels joined by commas."""
    res = _sweep(training_data(spark, data_dir))
    rows = [(k, res.mean_scores[k], ", ".join(model_feature_label_text(n) for n, _, _ in res.features[k]))
            for k in res.k_values]
    return spark.createDataFrame(rows, "n_features int, mean_score double, selected string")


# --- kept models ------------------------------------------------------------------------------

def train_linear(td: TrainingData, k: int | None = None, family: str = models.LINEAR_FAMILY) -> tuple[
        linear.LinearModel, linear.SweepResult]:
    """Sweep, choose k (best unless given), and keep the model fitted on all rows under its family name."""
    models.check_family(family)
    if family != models.LINEAR_FAMILY:
        raise models.UnknownModelFamilyError(f"{family!r} is not a linear family")
    res = _sweep(td)
    chosen = linear.best_k(res.mean_scores) if k is None else k
    model = res.models[chosen]
    model.name = family
    model.extra = {"k": chosen, "mean_score": res.mean_scores[chosen]}
    return model, res


def model_path(spark: SparkSession, name: str) -> str:
    return models.model_folder(shared_path(spark, "models"), name)


def auto_train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and keep the final linear model; its terms and coefficients."""
    model, _ = train_linear(training_data(spark, data_dir))
    models.save_linear_model(spark, model, model_path(spark, model.name))
    return models.coefficient_table(spark, model)


def _compare(spark: SparkSession, td: TrainingData, kept: list[linear.LinearModel]) -> DataFrame:
    m = training_moments(td, validation.COMPARISON)
    rows = []
    for model in kept:
        k = model.extra.get("k", len(model.features))
        scores = linear.score_splits(m, k, standardize=True, eliminate=True)
        rows.append((model.name, "R2", linear.mean_of([s.r2 for s in scores])))
        rows.append((model.name, "MSE", linear.mean_of([s.mse for s in scores])))
    return spark.createDataFrame(rows, "model string, metric string, value double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept models compared by mean repeated cross-validated R2 and MSE on the same folds."""
    td = training_data(spark, data_dir)
    model, _ = train_linear(td)
    return _compare(spark, td, [model])


def importance_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of every kept model, stacked and tagged by model."""
    model, _ = train_linear(training_data(spark, data_dir))
    return models.importance_table(spark, [model])


def importance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each importance as a share of its model's signed total."""
    return models.importance_share(importance_union(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the kept model by name, load it back and score the training rows with the loaded copy."""
    td = training_data(spark, data_dir)
    model, _ = train_linear(td)
    path = model_path(spark, model.name)
    models.save_linear_model(spark, model, path)
    loaded = models.load_linear_model(spark, path)
    return loaded.predict(td.rows, [KEY])


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every participant (Drop Feature columns removed, uncleaned rows included)."""
    entities = materialize(participants(spark, data_dir))
    rules = stored_rules(spark, data_dir, entities)
    cleaned = cleaning.require_rows(materialize(cleaning.apply_policy(entities, rules)))
    model, _ = train_linear(with_roles(cleaned, rules))
    return model.predict(cleaning.drop_features(entities, rules), [KEY])


def what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted match rate of what-if scenarios, out-of-range overrides, and the prediction's percentile."""
    td = training_data(spark, data_dir)
    model, _ = train_linear(td)
    scenarios = tables.read_scenarios(spark, data_dir)
    predicted = materialize(models.what_if(model, td.rows, scenarios))
    pct = models.share_at_or_below(td.rows, RESPONSE, predicted, "prediction", "scenario_id")
    return predicted.join(pct, "scenario_id", "left").select("scenario_id", "prediction", "out_of_range",
                                                             "percentile")


def train_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean, sweep, keep the linear model, compare; sweep and shares as side outputs."""
    td = training_data(spark, data_dir)
    model, res = train_linear(td)
    models.save_linear_model(spark, model, model_path(spark, model.name))
    sweep_rows = [(k, res.mean_scores[k], [n for n, _, _ in res.features[k]]) for k in res.k_values]
    (spark.createDataFrame(sweep_rows, "n_features int, mean_score double, features array<string>")
     .write.mode("overwrite").parquet(shared_path(spark, "reports", "feature_count_sweep")))
    (models.importance_share(models.importance_table(spark, [model]))
     .write.mode("overwrite").parquet(shared_path(spark, "reports", "importance_share")))
    return _compare(spark, td, [model])
