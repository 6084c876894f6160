import numpy as np
import pytest

from statpanel.models.clusters import approx_peer_counties
from statpanel.operators import kd_tree, neighbours
from statpanel.operators.neighbours import nearest_neighbours
from statpanel.session import create_small_df
from tests.comparing import load_complete_profiles


def validate_and_compute_recall(neighbours_df, ids, groups, vectors, k=5) -> float:
    """Validate ranks, eligibility and distances against a brute-force search and return recall."""
    index_by_id = {point: index for index, point in enumerate(ids)}
    neighbours_by_point = {point: [] for point in ids}
    for point, rank, peer, distance in sorted(neighbours_df.collect()):
        neighbours_by_point[point].append((rank, index_by_id[peer], distance))

    hits = []
    for point, rows in neighbours_by_point.items():
        exact_distances = np.linalg.norm(vectors - vectors[index_by_id[point]], axis=1)
        eligible = np.asarray(groups) != groups[index_by_id[point]]
        top_k_distances = np.sort(exact_distances[eligible])[:k]
        ranks, peers, distances = map(list, zip(*rows)) if rows else ([], [], [])
        assert ranks == list(range(1, len(top_k_distances) + 1))
        assert len(set(peers)) == len(peers) and eligible[peers].all()
        assert (
            distances
            == sorted(distances)
            == pytest.approx(exact_distances[peers], abs=1e-9)
        )
        hits += [distance <= top_k_distances[-1] + 1e-9 for distance in distances]
    return np.mean(hits) if hits else 1.0


def search(spark, groups, vectors, **options) -> float:
    ids = [f"p{index}" for index in range(len(vectors))]
    rows = zip(ids, groups, vectors.tolist(), strict=True)
    points_df = create_small_df(
        spark, rows, "point string, state string, profile array<double>"
    )
    neighbours_df = nearest_neighbours(
        points_df, "point", "state", "profile", 5, **options
    )
    return validate_and_compute_recall(neighbours_df, ids, groups, vectors)


def test_approx_peer_counties_meets_recall_threshold(spark, any_source):
    profiles, states = load_complete_profiles(any_source)
    neighbours_df = approx_peer_counties(spark, any_source)
    assert (
        validate_and_compute_recall(
            neighbours_df, profiles.index, states, profiles.to_numpy()
        )
        >= 0.95
    )


@pytest.mark.parametrize(("options", "recall"), [({}, 0.95), ({"reach": 1.0}, 1.0)])
def test_multi_cell_search_meets_recall_and_is_exact_at_full_reach(
    spark, options, recall
):
    rng = np.random.default_rng(4)
    groups = rng.choice(["large", "large", "a", "b", "c", "d"], 3000).tolist()
    vectors = rng.normal(size=(3000, 11))
    assert search(spark, groups, vectors, points_per_cell=100, **options) >= recall


@pytest.mark.parametrize("spread", [0.0, 1.0], ids=["copies", "cloud"])
def test_large_isolated_group_meets_recall_threshold(spark, spread):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [50 + spread * rng.normal(size=(600, 4)), rng.normal(size=(900, 4))]
    )
    groups = ["apart"] * 600 + [f"s{index % 9}" for index in range(900)]
    assert search(spark, groups, vectors, points_per_cell=50) >= 0.95


@pytest.mark.parametrize(
    "groups",
    [
        ["a"],
        ["a"] * 9,
        ["a", "b", "b"],
        ["a"] * 900 + ["b", "c"],
        ["a"] * 900 + ["b"] * 6,
    ],
    ids=len,
)
def test_returns_k_neighbours_unless_fewer_are_eligible(spark, groups):
    vectors = (
        np.random.default_rng(6).integers(0, 3, size=(len(groups), 3)).astype(float)
    )
    assert search(spark, groups, vectors) >= 0.95


def test_oversized_cells_are_sharded_without_losing_recall(spark, monkeypatch):
    def bounded_search(queries, points, *options):
        assert len(points.groups) <= 150
        return kd_tree.search(queries, points, *options)

    monkeypatch.setattr(neighbours, "MAX_DEPTH", 1)
    monkeypatch.setattr(neighbours, "search", bounded_search)
    vectors = np.random.default_rng(7).normal(size=(1000, 3))
    assert (
        search(spark, list("abcd") * 250, vectors, points_per_cell=50, reach=1.0) == 1.0
    )


def test_neighbours_are_independent_of_parallelism_and_row_order(spark, monkeypatch):
    vectors = (
        np.random.default_rng(8).integers(0, 4, size=(3000, 11)).astype(float).tolist()
    )
    rows = [
        (f"p{index}", f"s{index % 7}", vector) for index, vector in enumerate(vectors)
    ]
    points_df = create_small_df(
        spark, rows, "point string, state string, profile array<double>"
    )
    results = []
    for parallelism in (2, 9):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        neighbours_df = nearest_neighbours(
            points_df.repartition(parallelism), "point", "state", "profile", 5
        )
        results.append(sorted(neighbours_df.collect()))
    assert results[0] == results[1]
