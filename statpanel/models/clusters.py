"""Cluster counties and find their nearest neighbours, using eleven yearly rates as features."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    expr,
    map_entries,
    percentile_approx,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from statpanel.domain import ESTIMATE_YEARS
from statpanel.functions.columns import array_sum, typed_literal
from statpanel.models.parameters import write_parameters
from statpanel.operators.neighbours import DEFAULT_SEARCH_RADIUS, nearest_neighbours
from statpanel.plans.current import build_county_profiles
from statpanel.sources.tables import COUNTY_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint, resolve_output_folder

Centroids = dict[int, list[float]]

# K-means has converged once at most this fraction of counties would be reassigned.
SETTLED_SHARE = 0.02
MAX_PASSES = 100

_LEVEL_QUANTILES = 1000


class Clustering(NamedTuple):
    """A ``cluster`` assignment expression and the centroids of the resulting clusters.

    ``squares`` is the within-cluster sum of squared distances, and ``moved`` is the fraction of
    rows that were reassigned.
    """

    cluster: Column
    centres: Centroids
    squares: float
    moved: float


def _squared_distance(centroid: Column) -> Column:
    return array_sum(
        zip_with("profile", centroid, lambda rate, mean: F.pow(rate - mean, 2))
    )


def _centroid_map(centres: Centroids) -> Column:
    return typed_literal(centres, "map<int, array<double>>")


def _nearest_centroid(centres: Centroids) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centroid and its ``cluster``."""

    def build_candidate(entry: Column) -> Column:
        squared_distance = _squared_distance(entry["value"])
        return struct(squared_distance.alias("squared"), entry["key"].alias("cluster"))

    return array_min(transform(map_entries(_centroid_map(centres)), build_candidate))


def _initial_assignments(profiles: DataFrame, n_clusters: int) -> list[Column]:
    """Build two initial assignments by bucketing counties on the sum of their rates.

    Both use the same quantile sketch. One creates equal-sized buckets; the other runs 1-D k-means
    on the sketch. Counties differ mostly in overall rate level, so the latter usually needs only a
    few more iterations over the full dataset.
    """
    rate_sum = array_sum("profile")
    probabilities = np.linspace(0, 1, _LEVEL_QUANTILES + 2)[1:-1]
    sketch = percentile_approx(
        rate_sum, typed_literal(probabilities.tolist(), "array<double>")
    )
    n_counties, quantiles = profiles.agg(count("*"), sketch).first()
    quantiles = np.array(quantiles or np.zeros(_LEVEL_QUANTILES))

    sizes = n_counties // n_clusters + (
        np.arange(n_clusters - 1) < n_counties % n_clusters
    )
    equal_size_splits = kmeans_splits = quantiles[
        np.searchsorted(probabilities * n_counties, sizes.cumsum() - 0.5) - 1
    ]
    for _ in range(MAX_PASSES):
        labels = np.searchsorted(kmeans_splits, quantiles)
        means = np.array(
            [quantiles[labels == label].mean() for label in np.unique(labels)]
        )
        kmeans_splits = (means[:-1] + means[1:]) / 2

    def bucketize(splits: np.ndarray) -> Column:
        return (
            size(
                F.filter(
                    typed_literal(splits.tolist(), "array<double>"),
                    lambda split: split < rate_sum,
                )
            )
            + 1
        )

    return [bucketize(equal_size_splits), bucketize(kmeans_splits)]


def _reseed_empty_clusters(
    profiles: DataFrame, centres: Centroids, n_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid.

    Stops early if every profile already coincides with a centroid.
    """
    seeds = dict(centres)
    for cluster in sorted(set(range(1, n_clusters + 1)) - set(centres)):
        farthest = F.max(struct(_nearest_centroid(seeds)["squared"], "profile"))
        squared_distance, profile = profiles.agg(farthest).first()[0]
        if squared_distance < 1e-20:
            break
        seeds[cluster] = profile
    return seeds


def _summarise_clusters(
    profiles: DataFrame, n_features: int, cluster: Column, before: Column
) -> Clustering:
    rate_exprs = [f"profile[{index}]" for index in range(n_features)]
    cluster_stats = (
        profiles.select("profile", cluster.alias("cluster"), before.alias("before"))
        .groupBy("cluster")
        .agg(
            expr(
                f"array({', '.join(f'avg({rate})' for rate in rate_exprs)}) AS centre"
            ),
            expr(
                f"{' + '.join(f'var_pop({rate})' for rate in rate_exprs)} AS variance"
            ),
            expr("count(*) AS n"),
            expr("count_if(cluster != before) AS n_moved"),
        )
        .collect()
    )
    return Clustering(
        cluster,
        centres={row.cluster: row.centre for row in cluster_stats},
        squares=sum(row.n * row.variance for row in cluster_stats),
        moved=sum(row.n_moved for row in cluster_stats)
        / max(1, sum(row.n for row in cluster_stats)),
    )


def fit_clusters(profiles: DataFrame, n_clusters: int, n_features: int) -> Clustering:
    """Run k-means on the ``profile`` array column.

    Each iteration is a single aggregation that does not shuffle the profiles. The sum of squares
    never increases, so the result is at least as good as either initialization.
    """
    initial_clusterings = (
        _summarise_clusters(profiles, n_features, assignment, assignment)
        for assignment in _initial_assignments(profiles, n_clusters)
    )
    current = min(initial_clusterings, key=lambda clustering: clustering.squares)
    if not current.centres:
        return current
    for _ in range(MAX_PASSES):
        seeds = _reseed_empty_clusters(profiles, current.centres, n_clusters)
        updated = _summarise_clusters(
            profiles, n_features, _nearest_centroid(seeds)["cluster"], current.cluster
        )
        if updated.moved <= SETTLED_SHARE and len(seeds) == len(current.centres):
            return current
        current = updated
    raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")


def cluster_county_trends(
    spark: SparkSession, source: str, output: str | None = None, n_clusters: int = 5
) -> DataFrame:
    """Cluster the counties that have a rate for every year by rate level and trend.

    ``distance`` is the Euclidean distance from a county's profile to its cluster centroid. The
    centroids are written to ``centres``.
    """
    profiles = checkpoint(build_county_profiles(read_table(spark, source, COUNTY_ROWS)))
    cluster, centres, _, _ = fit_clusters(profiles, n_clusters, len(ESTIMATE_YEARS))
    path = files.join(resolve_output_folder(spark, output), "centres")
    write_parameters(
        spark, sorted(centres.items()), "cluster int, centre array<double>", path
    )

    distance = sqrt(_squared_distance(_centroid_map(centres)[col("cluster")])).alias(
        "distance"
    )
    return profiles.withColumn("cluster", cluster).select("geoid", "cluster", distance)


def approx_peer_counties(
    spark: SparkSession,
    source: str,
    n_peers: int = 5,
    reach: float = DEFAULT_SEARCH_RADIUS,
) -> DataFrame:
    """Find each county's ``n_peers`` nearest neighbours in other states, by rate history.

    Only counties with a rate for every year are included. Distances are exact, but the search is
    approximate unless ``reach`` is 1: a few percent of peers may not be true nearest neighbours.
    """
    profiles = build_county_profiles(read_table(spark, source, COUNTY_ROWS), "state")
    peers = nearest_neighbours(profiles, "geoid", "state", "profile", n_peers, reach)
    return peers.withColumnRenamed("peer", "peer_geoid")
