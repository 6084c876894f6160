"""Exact ranks and quantiles for groups of any size.

Spark's built-in ``percentile`` and ``rank`` process a whole group in one task. This module first
counts rows per distinct value, which reduces published statistics to a few hundred rows per group.
Groups that are still large are range-partitioned by value, and their running sums are computed in
separate tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, floor, when

from statpanel.functions.columns import all_not_null
from statpanel.operators.combine import join_lookup
from statpanel.operators.ordering import MAX_ROWS_PER_WINDOW, Ordering, apply_in_order
from statpanel.storage.workspace import checkpoint

# Broadcast the rank counts up to this many distinct values, to avoid shuffling the input rows.
MAX_BROADCAST_VALUES = 200_000


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: Column | None = None,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Compute a column's cumulative distribution per group, dropping null keys and values.

    Returns one row per group and distinct value, with the row count ``n``, the inclusive cumulative
    count ``n_through`` and the group size ``n_total``. Passing ``weight`` adds the corresponding
    ``weight``, ``weight_through`` and ``weight_total``.
    """
    aggs = {"n": count("*")} | ({} if weight is None else {"weight": F.sum(weight)})
    grouped = df.filter(all_not_null([*keys, value])).groupBy(*keys, value)
    counts = checkpoint(grouped.agg(*(expr.alias(name) for name, expr in aggs.items())))

    def add_running_sums(rows: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_running_sums(rows, list(aggs))

    return apply_in_order(
        counts, Ordering(keys, [value]), add_running_sums, max_rows=max_rows
    )


def quantile(value: str, p: float) -> Column:
    """Aggregate ``value_counts`` output to the exact quantile, using linear interpolation."""
    position = (col("n_total") - 1) * p
    lower, upper = (
        F.min(when(col("n_through") > index, col(value)))
        for index in (floor(position), ceil(position))
    )
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def weighted_median(value: str) -> Column:
    """Aggregate ``value_counts`` output to the lowest value with at least 50% cumulative weight."""
    reaches_half = F.expr("weight_total > 0 AND 2 * weight_through >= weight_total")
    return F.min(when(reaches_half, col(value)))


def mean(value: str) -> Column:
    """Aggregate ``value_counts`` output to the mean of the original rows."""
    return F.sum(col(value) * col("n")) / F.sum("n")


def gini(value: str) -> Column:
    """Aggregate ``value_counts`` output to the Gini coefficient, null unless the sum is positive.

    In the sum of pairwise differences, each value is added once per lower row and subtracted once
    per higher row, so no self-join is needed.
    """
    amount = col(value) * col("n")
    below_minus_above = F.expr("(n_through - n) - (n_total - n_through)")
    total = F.sum(amount)
    return when(total > 0, F.sum(amount * below_minus_above) / (F.sum("n") * total))


def with_rank_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the group size and the counts of rows in the group with a lower and a higher value."""
    rows = checkpoint(df)
    rank_counts = value_counts(rows, keys, value).selectExpr(
        *keys,
        value,
        "n_through - n AS n_lower",
        "n_total - n_through AS n_higher",
        "n_total",
    )
    if rank_counts.count() <= MAX_BROADCAST_VALUES:
        return rows.join(broadcast(rank_counts), [*keys, value])
    return join_lookup(rows, rank_counts, [*keys, value])
