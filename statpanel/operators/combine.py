"""Join, union and deduplicate DataFrames.

Lookup tables grow with the data, so they are only broadcast below a size threshold. Larger tables
use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from statpanel.functions.columns import all_not_null, column, to_name_list
from statpanel.operators.projection import rename_columns, select_columns

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Broadcast threshold for ID tables, equivalent to a hash table of about 64 MB.
MAX_BROADCAST_IDS = 2_000_000


def distinct_rows(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Return the distinct combinations of ``cols``, deduplicating map-side before the shuffle."""
    return select_columns(df, cols).distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    tables = list(dfs)
    if not tables:
        raise ValueError("there are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_id_join_hint(ids: DataFrame, n_rows: int) -> DataFrame:
    """Add a join hint to a table of at most ``n_rows`` IDs, to avoid sorting full documents.

    Small tables are broadcast. Larger ones use a shuffle hash join.
    """
    return ids.hint("broadcast" if n_rows <= MAX_BROADCAST_IDS else "shuffle_hash")


def join_lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | Iterable[str],
    cols: str | Iterable[str] | None = None,
    how: JoinType = "inner",
    *,
    rebalance: bool = True,
) -> DataFrame:
    """Join the columns ``cols`` (default: all) of the lookup table ``dim`` onto ``df``.

    Null keys never match, and duplicate keys in ``dim`` fan out the matching rows. Disable
    ``rebalance`` if ``dim`` comes directly from a scan, so that a small table is not shuffled.
    """
    join_keys = to_name_list(on)
    if cols is not None:
        dim = select_columns(dim, join_keys + to_name_list(cols))
    # AQE skew handling applies only if both sides come directly from a shuffle. A lookup table just
    # grouped by the join key would reuse that partitioning, so rebalance it first. This also gives
    # Spark the table's actual size before it decides whether to broadcast.
    return df.join(dim.hint("rebalance") if rebalance else dim, join_keys, how)


def join_crosswalk(
    df: DataFrame,
    source: DataFrame,
    left_on: str | Iterable[str],
    right_on: str | Iterable[str],
    cols: str | Iterable[str],
    keep_right_key: bool = False,
) -> DataFrame:
    """Inner join ``cols`` from the distinct, non-null key-value pairs of another fact table.

    Duplicate pairs in ``source`` add no rows, a key with two values yields two rows, and unmatched
    rows are dropped. ``keep_right_key`` also returns the join key under its name in ``source``.
    """
    left_keys = to_name_list(left_on)
    key_mapping = dict(zip(to_name_list(right_on), left_keys, strict=True))
    crosswalk_cols = [*key_mapping, *to_name_list(cols)]
    crosswalk = distinct_rows(
        source.filter(all_not_null(crosswalk_cols)), crosswalk_cols
    )
    joined = join_lookup(df, rename_columns(crosswalk, key_mapping), left_keys)
    if not keep_right_key:
        return joined
    return joined.withColumns(
        {right: column(left) for right, left in key_mapping.items()}
    )
