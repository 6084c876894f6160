"""Row filters. Negated comparisons are null-safe: they keep nulls that ``!=`` would drop."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from statpanel.functions.columns import column


class TotalsSplit(NamedTuple):
    """A report split into its published totals and its detail rows."""

    rollup: DataFrame
    detail: DataFrame


def filter_equals(
    df: DataFrame, col: str, value: object, negate: bool = False
) -> DataFrame:
    """Keep rows where ``col`` equals ``value``, or all other rows if ``negate`` is set."""
    is_equal = column(col).eqNullSafe(value)
    return df.filter(~is_equal if negate else is_equal)


def filter_any_of(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``col`` is in ``values``."""
    return df.filter(column(col).isin(*values))


def filter_since(
    df: DataFrame,
    period_col: str,
    start: object,
    exclude: Mapping[str, object] | None = None,
) -> DataFrame:
    """Keep rows from period ``start`` onwards that match no column-value pair in ``exclude``."""
    condition = column(period_col) >= start
    for name, value in (exclude or {}).items():
        condition &= ~column(name).eqNullSafe(value)
    return df.filter(condition)


def split_rollup(df: DataFrame, col: str, label: str) -> TotalsSplit:
    """Split rows labelled as totals from detail rows; each row appears in exactly one output."""
    return TotalsSplit(
        filter_equals(df, col, label), filter_equals(df, col, label, negate=True)
    )


def slice_rows(
    df: DataFrame, position_col: str, start: int, stop: int | None = None
) -> DataFrame:
    """Keep rows with a position from ``start`` (inclusive) to ``stop`` (exclusive).

    Positions are numbered per file, so each file is sliced independently, whereas ``limit`` and
    ``offset`` would apply to the whole scan.
    """
    position = column(position_col)
    return df.filter(
        position >= start if stop is None else position.between(start, stop - 1)
    )
