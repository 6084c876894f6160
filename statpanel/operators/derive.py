"""Derive new columns from other columns in the same row."""

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, split, substring, when

from statpanel.functions.columns import column


def rescale(
    df: DataFrame, col: str, divisor: float, out: str | None = None
) -> DataFrame:
    """Divide a column by a constant, in place or into ``out``."""
    if divisor == 0:
        raise ValueError("the divisor must not be 0")
    return df.withColumn(out or col, column(col) / divisor)


def sum_columns(df: DataFrame, cols: Iterable[str], out: str) -> DataFrame:
    """Sum columns row-wise. The sum is null if any input is null, since it is then unknown."""
    return df.withColumn(out, reduce(operator.add, map(column, cols)))


def case_map(
    df: DataFrame, col: str, mapping: Mapping[object, object], default: object, out: str
) -> DataFrame:
    """Map labels to codes. Unmapped labels and nulls get ``default``, a literal or a Column."""
    case_expr = when(lit(False), None)
    for label, code in mapping.items():
        case_expr = case_expr.when(column(col) == label, code)
    return df.withColumn(out, case_expr.otherwise(default))


def string_prefix(df: DataFrame, col: str, length: int, out: str) -> DataFrame:
    """Extract the first ``length`` characters of ``col`` into ``out``."""
    return df.withColumn(out, substring(column(col), 1, length))


def split_to_columns(
    df: DataFrame, col: str, sep: str, names: Sequence[str]
) -> DataFrame:
    """Split a string column on a literal separator into one column per name.

    Missing parts are null. The last column holds the remainder, so no text is lost.
    """
    if not sep:
        raise ValueError("the separator must not be empty")
    parts = split(column(col), re.escape(sep), len(names))
    return df.withColumns({name: get(parts, index) for index, name in enumerate(names)})
