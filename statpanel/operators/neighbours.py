"""Find each point's k nearest neighbours in other groups, without a cross join.

A k-d tree built from a sample partitions the space into cells with equal point counts, and Spark
shuffles each point to its cell. A local search gives the point its initial neighbours and a search
radius. The point is then replicated to the other cells within ``reach`` times that radius, and the
top k results across all cells are kept.

A reach of 1 is exact. Lower values are much cheaper and lose little recall, because a neighbour's
distance is spread over all dimensions while a cell boundary is crossed along one or two. There is
no cap on the number of cells probed or candidates compared.

Oversized cells are hash-partitioned into shards, and a query against such a cell searches every
shard. This bounds task size at any scale. The cells depend only on the data, not on the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from statpanel.functions.columns import typed_literal
from statpanel.operators.kd_tree import POINTS_PER_BUCKET, KdTree, Points, search
from statpanel.session import create_small_df
from statpanel.storage.workspace import checkpoint

DEFAULT_SEARCH_RADIUS = 0.55
POINTS_PER_CELL = 50_000

# Minimum cell count for small inputs, provided there are enough points to fill a bucket in each.
MIN_CELLS = 8

# Sampled points per cell. With at most 2**14 cells, the sample is capped at about 500,000 points.
SAMPLES_PER_CELL = 32
MAX_DEPTH = 14

# Maximum coordinate offset, so that tree splits can separate any number of duplicate points.
_JITTER = 1e-9

_POINT_SCHEMA = "id string, group long, vector array<double>, jitter double"
_SEARCH_SCHEMA = (
    f"{_POINT_SCHEMA}, cell long, shards long, shard long, radius double, reach double"
)
_NEIGHBOURS_SCHEMA = "peers array<string>, distances array<double>"


@dataclass(frozen=True)
class _SpatialIndex:
    """A rotation onto the data's principal axes, and a k-d tree over the rotated space."""

    rotation: np.ndarray
    tree: KdTree
    shard_size: int
    n_partitions: int


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    group_col: str,
    vector_col: str,
    k: int,
    reach: float = DEFAULT_SEARCH_RADIUS,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return up to ``k`` rows per point: 1-based rank (``place``), ``peer`` and exact ``distance``.

    Ids must be strings, and vectors must have equal lengths and no nulls. A point gets fewer than
    ``k`` neighbours only if all other groups combined have fewer than ``k`` points.
    """
    points = checkpoint(
        df.select(
            col(id_col).alias("id"),
            xxhash64(group_col).alias("group"),
            col(vector_col).alias("vector"),
            (xxhash64(id_col) * (_JITTER / 2**63)).alias("jitter"),
        )
    )
    n_points = points.count()
    if n_points == 0:
        schema = f"{id_col} string, place int, peer string, distance double"
        return create_small_df(df.sparkSession, [], schema)

    n_cells = max(
        n_points / points_per_cell, min(MIN_CELLS, n_points / POINTS_PER_BUCKET), 1
    )
    depth = min(math.ceil(math.log2(n_cells)), MAX_DEPTH)
    sample = _draw_sample(points, min(1.0, SAMPLES_PER_CELL * 2**depth / n_points), k)
    rotation = _principal_axes(_read_vectors(sample))
    sample_points = _read_points(sample, rotation)
    tree = KdTree.grow(sample_points.places, depth)
    index = _SpatialIndex(
        rotation, tree, 2 * points_per_cell, n_partitions=2 * math.ceil(n_cells)
    )

    local_results = checkpoint(
        _search_own_cells(points, index, sample_points, k, reach)
    )
    remote_results = _search_other_cells(
        local_results.drop("peers", "distances"), index, k, 4 * points_per_cell
    )
    by_distance = Window.partitionBy(id_col).orderBy("distance", "peer")
    return (
        local_results.select(*remote_results.columns)
        .union(remote_results)
        .selectExpr(
            f"id AS {id_col}",
            "inline(arrays_zip(peers, distances)) AS (peer, distance)",
        )
        .select(
            id_col, row_number().over(by_distance).alias("place"), "peer", "distance"
        )
        .filter(col("place") <= k)
    )


def _draw_sample(points: DataFrame, fraction: float, k: int) -> pa.Table:
    """Draw a deterministic sample with at least ``k`` points outside each group, where possible."""
    is_sampled = F.abs(xxhash64("id", lit("sample")) / 2.0**63) <= fraction
    sample = points.filter(is_sampled).toArrow().sort_by("id")
    _, group_sizes = np.unique(sample["group"].to_numpy(), return_counts=True)
    if len(sample) - group_sizes.max(initial=0) >= k:
        return sample
    rank_in_group = row_number().over(Window.partitionBy("group").orderBy("id"))
    stratified = (
        points.withColumn("turn", rank_in_group).filter(col("turn") <= k).drop("turn")
    )
    sample = pa.concat_tables([sample, stratified.orderBy("id").limit(2 * k).toArrow()])
    return sample.take(np.unique(sample["id"].to_numpy(), return_index=True)[1])


def _principal_axes(vectors: np.ndarray) -> np.ndarray:
    clipped = np.clip(vectors, *np.quantile(vectors, [0.01, 0.99], axis=0))
    centred = clipped - clipped.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1]


def _search_own_cells(
    points: DataFrame, index: _SpatialIndex, sample: Points, k: int, reach: float
) -> DataFrame:
    """Find each point's neighbours in its own shard, plus its radius and reach for other shards."""
    broadcast_sample = points.sparkSession.sparkContext.broadcast(tuple(sample))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = index.tree.cell_of(_read_points(batch, index.rotation).places)
            yield batch.append_column("cell", pa.array(cells))

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        cell_points = _read_points(cell, index.rotation)
        radius_factors = np.full(len(cell), reach)
        distances, neighbours = search(
            cell_points, cell_points, np.full(len(cell), np.inf), radius_factors, k
        )

        # With fewer than k local neighbours, estimate a radius from the sample and search it fully.
        radii = distances[:, -1].copy()
        for group in np.unique(cell_points.groups[np.isinf(radii)]):
            mask = cell_points.groups == group
            sample_points = Points(*broadcast_sample.value)
            radii[mask], radius_factors[mask] = (
                _estimate_search_radii(cell_points.take(mask), sample_points, k),
                1.0,
            )
        return _append_neighbours(
            cell, cell["id"], distances, neighbours, radius=radii, reach=radius_factors
        )

    assigned = points.mapInArrow(assign_cells, f"{_POINT_SCHEMA}, cell long")
    # Safe to broadcast: one row per cell, so at most 2**MAX_DEPTH rows.
    shard_counts = assigned.groupBy("cell").agg(
        ceil(count("*") / index.shard_size).alias("shards")
    )
    return (
        assigned.join(broadcast(shard_counts), "cell")
        .select(
            *assigned.columns, "shards", pmod(F.hash("id"), "shards").alias("shard")
        )
        .repartition(index.n_partitions, "cell", "shard")
        .groupBy("cell", "shard")
        .applyInArrow(search_cell, f"{_SEARCH_SCHEMA}, {_NEIGHBOURS_SCHEMA}")
    )


def _estimate_search_radii(group_points: Points, sample: Points, k: int) -> np.ndarray:
    """Return padded radii for one group's points that enclose ``k`` samples from other groups."""
    candidates = sample.take(sample.groups != group_points.groups[0])
    centroid_distances = np.linalg.norm(
        candidates.vectors - group_points.vectors.mean(axis=0), axis=1
    )
    closest = candidates.take(
        np.argsort(centroid_distances)[: max(k, POINTS_PER_BUCKET)]
    )
    ones = np.ones(len(group_points.groups))
    distances, _ = search(group_points, closest, np.inf * ones, ones, k)
    return distances[:, -1] * 1.000001 + 1000 * _JITTER


def _search_other_cells(
    points: DataFrame, index: _SpatialIndex, k: int, queries_per_salt: int
) -> DataFrame:
    """Probe the other shards within each point's reach, and return neighbours inside its radius.

    Heavily queried cells are salted to reduce skew, with their points replicated to every salt.
    """
    cell_stats = (
        points.groupBy("cell")
        .agg(F.min("group"), F.max("group"), F.max("shards"))
        .collect()
    )
    subtree_groups = index.tree.branch_owners(
        {cell: low for cell, low, high, _ in cell_stats if low == high}
    )
    n_shards = [1] * 2**index.tree.depth
    for cell, *_, shards in cell_stats:
        n_shards[cell] = shards

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, coords, query_groups = _read_points(batch, index.rotation)
            radii = batch["radius"].to_numpy() * batch["reach"].to_numpy()
            rows, cells = index.tree.other_cells_within(
                coords, radii, query_groups, subtree_groups
            )
            # Also probe a point's own cell if that cell has multiple shards.
            sharded_rows = np.flatnonzero(
                (batch["shards"].to_numpy() > 1) & (radii > 0)
            )
            target_cells = pa.array(
                np.concatenate([cells, batch["cell"].to_numpy()[sharded_rows]])
            )
            yield batch.take(np.concatenate([rows, sharded_rows])).append_column(
                "visited", target_cells
            )

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        queries, cell = queries.sort_by("id"), cell.sort_by("id")
        radii = queries["radius"].to_numpy()
        radius_factors = queries["reach"].to_numpy()
        distances = np.full((len(radii), k), np.inf)
        neighbours = np.zeros((len(radii), k), dtype=int)
        if len(queries) and len(cell):
            query_points, cell_points = (
                _read_points(table, index.rotation) for table in (queries, cell)
            )
            distances, neighbours = search(
                query_points, cell_points, radii, radius_factors, k
            )
            distances[distances >= radii[:, None]] = np.inf
        results = _append_neighbours(
            queries.select(["id"]), cell["id"], distances, neighbours
        )
        return results.filter(np.isfinite(distances[:, 0]))

    last_shard = (
        get(typed_literal(n_shards, "array<long>"), col("visited").cast("int")) - 1
    )
    probes = (
        points.mapInArrow(generate_probes, f"{_SEARCH_SCHEMA}, visited long")
        .withColumn("part", explode(sequence(lit(0), last_shard)))
        .filter("visited != cell OR part != shard")
        .drop("cell", "shard")
        .withColumnsRenamed({"visited": "cell", "part": "shard"})
    )
    # Safe to broadcast: one row per cell, so at most 2**MAX_DEPTH rows.
    salt_counts = broadcast(
        probes.groupBy("cell").agg(ceil(count("*") / queries_per_salt).alias("lanes"))
    )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salted = (
            df.join(salt_counts, "cell")
            .select(*df.columns, salt)
            .toDF(*df.columns, "lane")
        )
        partition_cols = "cell", "shard", "lane"
        return salted.repartition(index.n_partitions, *partition_cols).groupBy(
            *partition_cols
        )

    grouped_queries = group_by_salted_key(probes, pmod(xxhash64("id"), "lanes"))
    grouped_points = group_by_salted_key(
        points, expr("explode(sequence(0L, lanes - 1))")
    )
    return grouped_queries.cogroup(grouped_points).applyInArrow(
        search_cell, f"id string, {_NEIGHBOURS_SCHEMA}"
    )


def _read_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(table["vector"]).to_numpy()
    # Clip extreme values so that squaring them does not overflow.
    return np.clip(values, -1e150, 1e150).reshape(len(table), -1)


def _read_points(table: pa.Table | pa.RecordBatch, rotation: np.ndarray) -> Points:
    vectors = _read_vectors(table)
    coords = vectors @ rotation + table["jitter"].to_numpy()[:, None]
    return Points(vectors, coords, table["group"].to_numpy())


def _append_neighbours(
    table: pa.Table,
    ids: pa.ChunkedArray,
    distances: np.ndarray,
    neighbours: np.ndarray,
    **columns,
) -> pa.Table:
    """Append ``columns``, then lists of neighbour ids and distances, keeping finite ones only."""
    is_finite = np.isfinite(distances)
    offsets = pa.array(
        np.concatenate([[0], is_finite.sum(axis=1).cumsum()]), pa.int32()
    )
    columns["peers"] = pa.ListArray.from_arrays(
        offsets, ids.combine_chunks().take(neighbours[is_finite])
    )
    columns["distances"] = pa.ListArray.from_arrays(
        offsets, pa.array(distances[is_finite])
    )
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)
