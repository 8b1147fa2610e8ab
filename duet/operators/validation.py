"""Cross-validation folds and held-out scores.

Folds are assigned by hashing, not by shuffling row positions: the fold of
row ``key`` in repeat ``r`` is the first 8 hex digits of
``md5('<seed>:<r>:<key>')`` as an unsigned integer, modulo the fold count.
The assignment is a pure function of the key, so it is identical on every
executor, survives recomputation after a lost executor, and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.operators.ordering import with_global_position


@dataclass(frozen=True)
class FoldScheme:
    name: str
    folds: int
    repeats: int
    seed: int

    @property
    def splits(self) -> list[tuple[int, int]]:
        return [(r, f) for r in range(self.repeats) for f in range(self.folds)]

    def part(self, repeat: int, key: str) -> Column:
        """The fold of each row in one repeat."""
        return fold_of(self, repeat, F.col(key))

    def trains(self, part, held_out: int):
        """Whether rows of fold ``part`` (a number or a column) are trained on while ``held_out`` is scored."""
        return part != held_out


@dataclass(frozen=True)
class PeriodScheme:
    """Each period is scored once by what was learnt from all earlier ones; ``column`` has a row's period."""
    column: str
    periods: tuple[int, ...]
    repeats: int = 1

    @property
    def splits(self) -> list[tuple[int, int]]:
        return [(0, p) for p in sorted(self.periods)]

    def part(self, repeat: int, key: str) -> Column:
        return F.col(self.column).cast("int")

    def trains(self, part, held_out: int):
        return part < held_out


# The two repeated schemes: feature-count selection and model comparison.
SELECTION = FoldScheme("selection", folds=2, repeats=3, seed=42)
COMPARISON = FoldScheme("comparison", folds=5, repeats=3, seed=1)


class EmptyFoldError(ValueError):
    """Raised when a fold of a scheme holds no rows."""


def fold_hash(seed: int, repeat: Column | int, key: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(repeat).cast("string") if isinstance(repeat, int)
                       else repeat.cast("string"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(scheme: FoldScheme, repeat: int, key: Column) -> Column:
    return (fold_hash(scheme.seed, repeat, key) % scheme.folds).cast("int")


def assign_folds(df: DataFrame, scheme: FoldScheme, key: str = "iid") -> DataFrame:
    """``(scheme, repeat, key, fold)``: one row per repeat and input row."""
    structs = [F.struct(F.lit(r).alias("repeat"), fold_of(scheme, r, F.col(key)).alias("fold"))
               for r in range(scheme.repeats)]
    return df.select(F.lit(scheme.name).alias("scheme"), key, F.inline(F.array(*structs))) \
        .select("scheme", "repeat", key, "fold")


def check_folds(assigned: DataFrame, scheme: FoldScheme) -> None:
    """Raise ``EmptyFoldError`` if a (repeat, fold) of the scheme has no row (one small aggregate)."""
    counts = {(r["repeat"], r["fold"]): r["n"] for r in
              assigned.groupBy("repeat", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [s for s in scheme.splits if not counts.get(s)]
    if empty:
        raise EmptyFoldError(f"scheme {scheme.name}: empty folds {empty}")


def contiguous_folds(df: DataFrame, key: str = "iid", folds: int = 3) -> DataFrame:
    """``(key, fold)``: rows in key order cut into ``folds`` contiguous, unshuffled folds.

    With n rows the first ``n % folds`` folds hold ``n // folds + 1`` rows and
    the others ``n // folds``. Positions come from a distributed sort, not a
    single-partition window.
    """
    positioned = with_global_position(df.select(key), [F.col(key).asc()])
    n = positioned.count()
    q, r = divmod(n, folds)
    bounds = []
    start = 0
    for f in range(folds):
        size = q + (1 if f < r else 0)
        bounds.append((start, start + size))
        start += size
    pos = F.col("position") - 1
    fold = F.lit(folds - 1)
    for f in reversed(range(folds - 1)):
        fold = F.when(pos < bounds[f][1], F.lit(f)).otherwise(fold)
    return positioned.select(key, fold.cast("int").alias("fold"))


def r2_score(mse: float | None, var: float | None, n: int) -> float | None:
    """R2 against the held-out labels' own mean; constant labels give 1 if perfect else 0."""
    if n < 2 or mse is None or var is None:
        return None
    if var <= 0.0:
        return 1.0 if mse <= 0.0 else 0.0
    return float(1.0 - mse / var)


def fold_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                 group: tuple[str, ...] = ("repeat", "fold")) -> DataFrame:
    """Per held-out group: n, mse, r2 (population variance of the group's labels)."""
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                                     F.var_pop(F.col(label)).alias("_var"))
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("_var") <= 0, F.when(F.col("mse") <= 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("mse") / F.col("_var")))
    return agg.select(*group, "n", "mse", r2.alias("r2"))
