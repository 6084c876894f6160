"""Window operations on skewed groups that may be too large for one task.

A window shuffles all rows of a key to one task. Here a key's rows can instead be range-partitioned
into *blocks* of consecutive rows. Each block is its own window partition, and only one summary row
per block is combined to propagate values across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    explode,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from statpanel.storage.workspace import checkpoint

# A key with more rows than this is split into blocks of about this size.
MAX_ROWS_PER_WINDOW = 50_000

# Boundaries are estimated from SAMPLES_PER_BLOCK rows per block. Beyond MAX_BLOCKS, the block size
# grows instead, which bounds both the sample and the list of boundaries.
SAMPLES_PER_BLOCK = 16
MAX_BLOCKS = 4096


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by non-null ``keys`` and sorted by ``order``, which must have no ties.

    ``block`` names a column that is non-decreasing in sort order. Without it, the operations are
    plain windows, which share a single shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str | None = None

    def with_previous(self, df: DataFrame, col: str, output_col: str) -> DataFrame:
        """Add the previous row's value of ``col`` (lag), or null for a key's first row."""
        return self._with_neighbour(df, col, output_col, lag, max_by)

    def with_next(self, df: DataFrame, col: str, output_col: str) -> DataFrame:
        """Add the next row's value of ``col`` (lead), or null for a key's last row."""
        return self._with_neighbour(df, col, output_col, lead, min_by)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        row_number = F.row_number().over(self._within()).cast("bigint")
        if self.block is None:
            return df.withColumn(output_col, row_number)
        block_offset = F.sum("_size").over(self._across()) - F.col("_size")
        with_offsets = self._carry(
            df, {"_size": count("*")}, {output_col: block_offset}
        )
        return with_offsets.withColumn(output_col, F.col(output_col) + row_number)

    def with_running_sums(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Add ``<col>_through``, the running sum including the current row, and ``<col>_total``."""

        def build_sums(window: WindowSpec) -> dict[str, Column]:
            unbounded = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            frames = {"through": window, "total": unbounded}
            return {
                f"{c}_{name}": F.sum(c).over(w)
                for c in cols
                for name, w in frames.items()
            }

        if self.block is None:
            return df.withColumns(build_sums(self._within()))
        cross_block_sums = build_sums(self._across())
        block_offsets = {
            f"{c}_through": cross_block_sums[f"{c}_through"] - F.col(c) for c in cols
        }
        with_offsets = self._carry(
            df, {c: F.sum(c) for c in cols}, cross_block_sums | block_offsets
        )
        block_window = self._within()
        return with_offsets.withColumns(
            {
                f"{c}_through": F.col(f"{c}_through") + F.sum(c).over(block_window)
                for c in cols
            }
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        col: str,
        output_col: str,
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        window = self._within()
        if self.block is None:
            return df.withColumn(output_col, shift_fn(col).over(window))
        block_aggs = {"_edge": boundary_agg(col, struct(*self.order))}
        joined = self._carry(
            df, block_aggs, {output_col: shift_fn("_edge").over(self._across())}
        )
        is_boundary = shift_fn(self.block).over(window).isNull()
        in_block_value = shift_fn(col).over(window)
        return joined.withColumn(
            output_col, when(is_boundary, F.col(output_col)).otherwise(in_block_value)
        )

    def _within(self) -> WindowSpec:
        block_cols = [] if self.block is None else [self.block]
        return Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.block)

    def _carry(
        self,
        df: DataFrame,
        block_aggs: Mapping[str, Column],
        derived_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate each block, compute ``derived_cols`` from the results, and join them back."""
        df = checkpoint(df)
        block_key = [*self.keys, self.block]
        blocks = df.groupBy(*block_key).agg(
            *(agg.alias(name) for name, agg in block_aggs.items())
        )
        return df.join(
            blocks.withColumns(dict(derived_cols)).select(*block_key, *derived_cols),
            block_key,
        )


def apply_in_order(
    df: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    sizing_df: DataFrame | None = None,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Apply ``transform`` block by block to skewed keys, and with plain windows to the rest.

    Skewed keys and their block boundaries are estimated from a sample of ``sizing_df``, a cheaper
    table with the same keys and order (default: ``df``). The estimate affects only performance,
    never the result.
    """
    key_hash = xxhash64(lit(0), *ordering.keys)
    sort_key = struct(key_hash.alias("_key"), *ordering.order)
    sort_keys = (df if sizing_df is None else sizing_df).select(
        sort_key.alias("position")
    )
    boundaries = _sample_block_boundaries(sort_keys, max_rows)
    if not boundaries:
        return transform(df, ordering)

    is_skewed = key_hash.isin({boundary.key for boundary in boundaries})
    boundaries_json = lit(
        "[" + ",".join(boundary.position for boundary in boundaries) + "]"
    )
    sorted_boundaries = sort_array(
        from_json(boundaries_json, ArrayType(sort_keys.schema[0].dataType))
    )
    skewed_df = df.filter(is_skewed).withColumn(
        "_block", _count_below(sorted_boundaries, len(boundaries), sort_key)
    )
    skewed_result = transform(skewed_df, replace(ordering, block="_block")).drop(
        "_block"
    )
    return transform(df.filter(~is_skewed), ordering).unionByName(skewed_result)


def _sample_block_boundaries(sort_keys: DataFrame, max_rows: int) -> list[Row]:
    """Estimate evenly spaced block boundaries for keys that span more than one block."""
    n_rows = sort_keys.count()
    if n_rows <= max_rows:
        return []
    fraction = min(1.0, SAMPLES_PER_BLOCK / max(max_rows, n_rows / MAX_BLOCKS))
    sample = sort_keys.sample(fraction, seed=0).groupBy(
        F.col("position._key").alias("key")
    )
    boundary_array = F.filter(
        sort_array(collect_list("position")),
        lambda _, index: index % SAMPLES_PER_BLOCK == SAMPLES_PER_BLOCK - 1,
    )
    boundaries = sample.agg(boundary_array.alias("cuts")).select(
        "key", explode("cuts").alias("cut")
    )
    return boundaries.select("key", to_json("cut").alias("position")).collect()


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""
    strides = lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) < value, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
