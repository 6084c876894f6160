"""Deduplicate repeated, revised and late-arriving rows to the latest record per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from statpanel.functions.columns import all_not_null, to_name_list, quoted

# The latest fetch takes precedence; ties go to the row that arrived last.
RECENCY_ORDER = ("fetched_at", "row_id")


def current_rows(
    df: DataFrame,
    keys: str | Iterable[str],
    cols: str | Iterable[str] | None = None,
    order: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the latest row per key by ``order``, with ``keys`` and ``cols`` (default: all).

    Whole rows are selected, so a newer null overrides an older value. Rows with a null in any key
    column are dropped.

    This uses an aggregate rather than a window: partial aggregation emits one row per key from
    each task, so a skewed key costs no more to shuffle than any other.
    """
    keys = to_name_list(keys)
    cols = [
        name
        for name in (df.columns if cols is None else to_name_list(cols))
        if name not in keys
    ]
    latest_record = F.max(struct(*map(quoted, dict.fromkeys([*order, *cols])))).alias(
        "_newest"
    )
    return (
        df.filter(all_not_null(keys))
        .groupBy(*map(quoted, keys))
        .agg(latest_record)
        .select(*map(quoted, keys), *(f"_newest.{quoted(name)}" for name in cols))
    )
