"""Verify exact pairwise similarity among a pivot's members without materializing the pairs.

Members are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile. A
task computes all intersection sizes in a tile by matrix multiplication and returns at most one edge
per member. Two optimizations reduce the cost of skewed pivots without affecting connectivity:

* Blocks of the pivot's largest component are not paired, since they are already connected.
* Members with too many unshared shingles cannot reach the similarity threshold and are pruned. This
  removes the many candidates that have only a widely shared passage in common.
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from statpanel.llm.words import lengths_to_segment_ids
from statpanel.operators.components import local_connected_components
from statpanel.storage.parquet import materialize

Count = TypeVar("Count", Column, np.ndarray)

# Target number of shingles per block. Each member adds a fixed overhead of MEMBER_SHINGLES,
# which limits a block to roughly 500 members.
BLOCK_SHINGLES = 1 << 19
MEMBER_SHINGLES = 1 << 10

SHINGLES_PER_PRODUCT = 4096


def is_similar(n_shared: Count, size_sum: Count, min_percent: int) -> Count:
    """Check whether Jaccard similarity reaches ``min_percent``, given the sum of the two set sizes."""
    return (100 + min_percent) * n_shared >= min_percent * size_sum


def find_member_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    groups: DataFrame,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return edges between components that must be merged because two members of a pivot are similar.

    ``members`` has ``pivot``, ``doc_id`` and ``n_shingles``; ``shingle_sets`` has their ``shingles``;
    and ``groups`` maps each ``node`` connected so far to its ``component``.
    """
    weighted = members.withColumn("weight", col("n_shingles") + MEMBER_SHINGLES)
    candidates = _prune_low_overlap_members(
        weighted, shingle_sets, min_percent, block_shingles
    )
    joined = candidates.join(groups.toDF("doc_id", "component"), "doc_id", "left")
    with_components = materialize(
        joined.withColumn("component", coalesce("component", "doc_id"))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_percent)

    tiles = _assign_tiles(with_components, block_shingles).join(shingle_sets, "doc_id")
    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        verify_tile, "node long, other long"
    )


def _prune_low_overlap_members(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Drop members with too few shared shingles from pivots that exceed one block."""
    totals = members.groupBy("pivot").agg(F.sum("weight").alias("total"))
    skewed_pivots = materialize(
        totals.filter(col("total") > block_shingles).select("pivot")
    )
    if skewed_pivots.isEmpty():
        return members
    skewed_members = members.join(skewed_pivots, "pivot", "left_semi")
    doc_shingles = shingle_sets.join(skewed_members, "doc_id", "left_semi").select(
        "doc_id",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    doc_columns = ["doc_id", "n_shingles"]
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"),
        *(F.min(name).alias(name) for name in doc_columns),
    )
    unshared_counts = (
        doc_frequencies.filter("n_holders = 1").groupBy(doc_columns).count()
    )
    low_overlap_docs = unshared_counts.filter(
        f"100 * count > {100 - min_percent}L * n_shingles"
    )
    retained_members = skewed_members.join(low_overlap_docs, doc_columns, "left_anti")
    return members.join(skewed_pivots, "pivot", "left_anti").unionByName(
        retained_members
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per member and tile (``low``, ``high``) for pivots spanning multiple components.

    If a pivot exceeds one block, the first ``n_settled`` blocks are reserved for its largest component.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_shingles)

    component_weight = F.sum(least("weight", lit(block_shingles))).alias("weight")
    by_component = members.groupBy("pivot", "component").agg(component_weight)
    pivots = by_component.groupBy("pivot").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "component")).alias("largest"),
    )
    reserved = when(col("total") > block_shingles, col("largest"))
    reserved_weight = coalesce(reserved["weight"], lit(0))
    layouts = pivots.filter("largest.weight < total").select(
        "pivot",
        reserved["component"].alias("settled"),
        count_blocks(reserved_weight).alias("n_settled"),
        count_blocks(col("total") - reserved_weight).alias("n_open"),
    )

    is_reserved = col("component").eqNullSafe(col("settled"))
    n_reserved = col("n_settled")
    n_open = col("n_open")
    doc_hash = xxhash64("doc_id")
    block_id = when(is_reserved, pmod(doc_hash, n_reserved)).otherwise(
        n_reserved + pmod(doc_hash, n_open)
    )
    paired_block_ids = sequence(
        when(is_reserved, n_reserved).otherwise(0), n_reserved + n_open - 1
    )
    assignments = members.join(materialize(layouts), "pivot").select(
        "*", block_id.alias("own"), explode(paired_block_ids).alias("met")
    )
    # Tiles also compare members within each block, so only single-block pivots need a diagonal tile.
    return assignments.filter("own != met OR n_settled + n_open = 1").select(
        "pivot",
        "doc_id",
        "component",
        least("own", "met").alias("low"),
        greatest("own", "met").alias("high"),
    )


def _find_tile_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    n_shared = _intersection_sizes(shingle_sets.flatten().to_numpy(), sizes)
    src, dst = np.nonzero(is_similar(n_shared, sizes[:, None] + sizes, min_percent))
    groups, group_indices = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = groups[
        local_connected_components(len(groups), group_indices[src], group_indices[dst])
    ]
    return pa.table({"node": groups[roots != groups], "other": roots[roots != groups]})


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are valid."""
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = lengths_to_segment_ids(sizes)[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    n_shared = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        chunk = slice(*columns.searchsorted([start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        n_shared += incidence @ incidence.T
    return n_shared
