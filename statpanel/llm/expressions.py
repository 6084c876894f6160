"""Expression helpers for operators implemented entirely with Spark's built-in array functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
)

from statpanel.functions.columns import column

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to the result, like a let binding.

    Spark would otherwise re-evaluate the expression at every reference, and for every element
    inside a higher-order array function.
    """
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of a non-negative array bound with ``bind``.

    The stride doubles at each step, so the scan is O(n log n). Appending to an array would be
    O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, element_or_zero(acc, i - stride)))

    last_step = log2(size(values) + 1).cast("int")
    return aggregate(sequence(lit(0), last_step), values, scan_step)


def element_or_zero(values: Column, index: Column) -> Column:
    """Return the element at a zero-based index, or 0 if the index is out of bounds."""
    return coalesce(get(values, index), lit(0))


def with_struct_fields(
    df: DataFrame, names: Sequence[str], struct_col: Column
) -> DataFrame:
    """Expand a struct's fields into columns, overwriting existing columns of the same names.

    Uses a generator expression so that a downstream filter on one field does not re-evaluate the
    whole struct.
    """
    other_columns = df.drop(*names).columns
    return df.select(
        *map(column, other_columns), inline(array(struct_col)).alias(*names)
    )
