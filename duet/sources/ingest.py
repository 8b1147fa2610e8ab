"""Raw scorecards -> typed interaction table.

The repair is one projection: formatted numbers are stripped and parsed, 0/1
flags become booleans, codes become small integers, NaN becomes NULL and the
survey columns take their analysis names. ``validate_scorecards`` runs first
as one narrow aggregate (only the repaired columns are read), so a job can
refuse bad input before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet import schema
from duet.functions import numbers

# Raw formatted columns that end up in the typed table and their target types.
TYPED_FORMATTED = {"mn_sat": "smallint", "income": "bigint"}
# Raw flags carried into the typed table (dec_o is not carried).
TYPED_FLAGS = ("gender", "decision", "match_flag", "samerace")
# Raw code columns cast to small integers.
TYPED_CODES = {"goal": "smallint"}


class UnrepairableValuesError(ValueError):
    """Raised when raw scorecards hold values the repair cannot type."""


def rename_map(columns: list[str]) -> dict[str, str]:
    """Raw -> analysis names for the columns present (absent names are ignored)."""
    present = set(columns)
    mapping = {raw: new for raw, new in schema.PLAIN_RENAMES.items() if raw in present}
    for stem in schema.ATTRIBUTE_STEMS:
        for suffix in schema.PERSPECTIVE_SUFFIXES:
            raw = f"{stem}{suffix}"
            if raw in present:
                mapping[raw] = schema.grid_new_name(stem, suffix)
    return mapping


def _bad_value_checks(raw: DataFrame) -> dict[str, Column]:
    checks: dict[str, Column] = {}
    for col, to_type in TYPED_FORMATTED.items():
        checks[col] = numbers.is_unrepairable(F.col(col), to_type)
    for col in TYPED_FLAGS:
        checks[col] = numbers.flag_is_invalid(F.col(col))
    for col, to_type in TYPED_CODES.items():
        checks[col] = numbers.whole_is_invalid(numbers.nan_to_null(F.col(col)), to_type)
    return checks


def repair_failure(raw: DataFrame) -> Column:
    """A reason string for rows the repair cannot type, NULL for good rows."""
    checks = _bad_value_checks(raw)
    return F.concat_ws("; ", *[F.when(cond, F.lit(f"unrepairable {col}")) for col, cond in checks.items()]).alias(
        "reason")


def count_unrepairable(raw: DataFrame) -> dict[str, int]:
    """Per raw column, how many values the repair would reject (one pass)."""
    checks = _bad_value_checks(raw)
    row = raw.agg(*[F.count_if(cond).alias(col) for col, cond in checks.items()]).first()
    return {col: int(row[col]) for col in checks}


def validate_scorecards(raw: DataFrame) -> None:
    """Raise ``UnrepairableValuesError`` if any value cannot be typed."""
    bad = {c: n for c, n in count_unrepairable(raw).items() if n}
    if bad:
        raise UnrepairableValuesError(f"unrepairable raw values: {bad}")


_WHOLE = r"r'^[+-]?[0-9]+\z'"
_SMALL_RANGES = {"smallint": (-32768, 32767), "int": (-2147483648, 2147483647)}


def _repaired_sql(c: str) -> str:
    """Every comma removed, then one trailing '.00' - literal string functions, no regex replace."""
    no_commas = f"replace({c}, ',', '')"
    return (f"CASE WHEN endswith({no_commas}, '.00') THEN substring({no_commas}, 1, length({no_commas}) - 3) "
            f"ELSE {no_commas} END")


def _typed_sql(raw_columns: set[str], new_name: str) -> str:
    """The SQL expression typing one column (one string per column keeps plan building cheap)."""
    raw = schema.raw_name_of(new_name)
    if raw not in raw_columns:
        raise KeyError(f"raw column {raw!r} (for {new_name!r}) is missing")
    to_type = schema.typed_type(new_name)
    fail = f"CAST(raise_error(concat('unrepairable {raw}: ', CAST({raw} AS STRING))) AS {to_type})"
    if raw in TYPED_FORMATTED:
        fixed = _repaired_sql(raw)
        return (f"CASE WHEN {raw} IS NULL THEN NULL WHEN {fixed} RLIKE {_WHOLE} AND try_cast({fixed} AS {to_type}) "
                f"IS NOT NULL THEN try_cast({fixed} AS {to_type}) ELSE {fail} END AS {new_name}")
    if raw in TYPED_FLAGS:
        return (f"CASE WHEN {raw} IS NULL THEN NULL WHEN {raw} = 1 THEN true WHEN {raw} = 0 THEN false "
                f"ELSE {fail} END AS {new_name}")
    if raw in TYPED_CODES:
        lo, hi = _SMALL_RANGES[to_type]
        return (f"CASE WHEN {raw} IS NULL OR isnan({raw}) THEN NULL WHEN {raw} % 1 = 0 AND {raw} BETWEEN {lo} AND "
                f"{hi} THEN CAST({raw} AS {to_type}) ELSE {fail} END AS {new_name}")
    if to_type == "double":
        return f"CASE WHEN isnan(CAST({raw} AS DOUBLE)) THEN NULL ELSE CAST({raw} AS DOUBLE) END AS {new_name}"
    return f"CAST({raw} AS {to_type}) AS {new_name}"


def type_scorecards(raw: DataFrame) -> DataFrame:
    """The 53-column typed interaction table, one row per raw row.

    Lazy and narrow: a single projection. Unrepairable values fail the query
    through ``raise_error``; call ``validate_scorecards`` first to fail before
    any output is written.
    """
    raw_columns = set(raw.columns)
    return raw.selectExpr(*[_typed_sql(raw_columns, c) for c in schema.TYPED_COLUMNS])


def type_good_scorecards(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed good rows, raw bad rows with a reason)."""
    reason = repair_failure(raw)
    tagged = raw.withColumn("_reason", reason)
    good = type_scorecards(tagged.filter(F.col("_reason") == "").drop("_reason"))
    bad = tagged.filter(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return good, bad
