"""Column expressions that repair and strictly cast exported values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as text: optional sign, digits, nothing else (no spaces).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal: optional sign, digits, optional fraction; no separators.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_INTEGER_RANGES = {
    "tinyint": (-(2 ** 7), 2 ** 7 - 1),
    "smallint": (-(2 ** 15), 2 ** 15 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
}


def strip_number_format(text: Column) -> Column:
    """Remove every comma, then one trailing '.00' ('1,310.00' -> '1310')."""
    no_commas = F.replace(text, F.lit(","), F.lit(""))
    return F.when(no_commas.endswith(".00"), no_commas.substr(F.lit(1), F.length(no_commas) - 3)).otherwise(no_commas)


def parse_whole(text: Column, to_type: str = "bigint") -> Column:
    """Text that is exactly a whole number in range, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(to_type))


def repaired_integer(text: Column, to_type: str = "bigint") -> Column:
    """Formatted number text to an integer type; NULL when unrepairable."""
    return parse_whole(strip_number_format(text), to_type)


def is_unrepairable(text: Column, to_type: str = "bigint") -> Column:
    """True when a non-null formatted value cannot be repaired into ``to_type``."""
    return text.isNotNull() & repaired_integer(text, to_type).isNull()


def plain_decimal(text: Column) -> Column:
    """Lenient numeric read: plain decimal text to double, anything else NULL."""
    return F.when(F.trim(text) == text, F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double")))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def flag_is_invalid(c: Column) -> Column:
    """A 0/1 flag holding anything else (NULL is valid)."""
    return c.isNotNull() & ~c.isin(0, 1)


def flag_to_boolean(c: Column) -> Column:
    """Plain 0/1 -> boolean; assumes the value was validated."""
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def whole_is_invalid(c: Column, to_type: str) -> Column:
    """A numeric value that is not whole, not finite, or out of the type's range."""
    lo, hi = _INTEGER_RANGES[to_type]
    d = c.cast("double")
    return c.isNotNull() & (F.isnan(d) | (d % 1 != 0) | (d < float(lo)) | (d > float(hi)))


def strict_cast(c: Column, to_type: str, name: str) -> Column:
    """Cast that fails the query on a lossy value instead of truncating it.

    Supported targets: boolean (from 0/1) and the integer types (from whole
    numbers); anything else is a plain cast.
    """
    if to_type == "boolean":
        return F.when(flag_is_invalid(c),
                      F.raise_error(F.concat(F.lit(f"lossy cast of {name} to boolean: "), c.cast("string")))
                      .cast("boolean")).otherwise(flag_to_boolean(c))
    if to_type in _INTEGER_RANGES:
        return F.when(whole_is_invalid(c, to_type),
                      F.raise_error(F.concat(F.lit(f"lossy cast of {name} to {to_type}: "), c.cast("string")))
                      .cast(to_type)).otherwise(c.cast(to_type))
    return c.cast(to_type)
