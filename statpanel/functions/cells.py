"""Parse numbers from string cells and classify non-numeric values.

A cell is *numeric* if, after trimming spaces, it is an optional sign and ASCII digits with at most
one decimal point. It is *missing* if null, empty, ``N/A`` or ``NaN``, *censored* if exactly
``<.01``, and *malformed* otherwise. A plain cast is too lenient: it accepts ``1e3``, ``NaN`` and
``2d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    equal_null,
    isnan,
    isnull,
    lit,
    rlike,
    substring_index,
    trim,
    when,
)

from statpanel.functions.columns import column

NOT_AVAILABLE = "N/A"
CENSORED = "<.01"
MISSING_MARKERS = ("", NOT_AVAILABLE, "NaN")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FRACTIONAL_TYPES = ("float", "double")

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.0*+)?+ *+\z"
_LEADING_DOT_ZERO_PATTERN = r"\A *+[+-]?+\.0++ *+\z"


def is_decimal(cell: Column | str) -> Column:
    """Check whether the cell is numeric. Returns null for null input."""
    return rlike(column(cell), lit(_DECIMAL_PATTERN))


def plain_decimal(cell: Column | str, dtype: str = "double") -> Column:
    """Parse a decimal number, returning null (never NaN) for non-numeric input."""
    cell = column(cell)
    return when(is_decimal(cell), cell.try_cast(dtype))


def parse_integer(cell: Column | str, dtype: str = "bigint") -> Column:
    """Parse an integer (``1200.0`` is accepted), returning null if invalid or out of range."""
    cell = column(cell)
    # Avoid casting via decimal, which would make Spark skip the range check in comparisons.
    integer_part = when(
        rlike(cell, lit(_INTEGER_PATTERN)), substring_index(cell, ".", 1)
    )
    return integer_part.when(rlike(cell, lit(_LEADING_DOT_ZERO_PATTERN)), "0").try_cast(
        dtype
    )


def percent_as_fraction(cell: Column | str) -> Column:
    """Convert a percentage cell to a fraction, returning null for non-numeric input."""
    return plain_decimal(cell) / 100


def parse_number(cell: Column | str, dtype: str) -> Column:
    """Parse the cell as the given numeric type, returning null if invalid for that type."""
    if dtype in INTEGER_TYPES:
        return parse_integer(cell, dtype)
    if dtype in FRACTIONAL_TYPES:
        return plain_decimal(cell, dtype)
    raise ValueError(f"{dtype!r} is not one of {INTEGER_TYPES + FRACTIONAL_TYPES}")


def convert_number(value: Column | str, dtype: str) -> Column:
    """Cast a numeric value to ``dtype``, returning null if NaN or invalid for that type."""
    value = column(value)
    if dtype in INTEGER_TYPES:
        return when(value % 1 == 0, value.try_cast(dtype))
    if dtype in FRACTIONAL_TYPES:
        return when(~isnan(value), value.cast(dtype))
    raise ValueError(f"{dtype!r} is not one of {INTEGER_TYPES + FRACTIONAL_TYPES}")


def is_missing(cell: Column | str) -> Column:
    """Check whether the cell is null or a missing-value marker. Never returns null."""
    return coalesce(trim(column(cell)), lit("")).isin(*MISSING_MARKERS)


def is_censored(cell: Column | str) -> Column:
    """Check whether the publisher suppressed a very small share. Never returns null."""
    return equal_null(column(cell), lit(CENSORED))


def is_malformed(cell: Column | str, dtype: str = "double") -> Column:
    """Check whether the cell is not missing, censored or a valid ``dtype``. Never returns null."""
    return isnull(parse_number(cell, dtype)) & ~(is_missing(cell) | is_censored(cell))


def round_float_error(value: Column | str, digits: int = 9) -> Column:
    """Round off floating-point error in a sum or difference so equal results compare equal."""
    return F.round(column(value), digits)
