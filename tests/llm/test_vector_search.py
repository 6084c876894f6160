import math

import numpy as np
import pytest
from statpanel.llm.vector_search import Shard, build_index, search
from statpanel.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.texts import with_conflicting_columns


def make_index(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return build_index(with_conflicting_columns(df))


def validate_and_compute_recall(
    result, vectors: np.ndarray, query_stride: int, k: int
) -> float:
    """Validate ranks, ordering and scores, and return recall@k against exact search."""
    rows, hits = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1)
        for query_id in range(0, len(vectors), query_stride)
        for rank in range(k)
    ]
    for start in range(0, len(rows), k):
        neighbours, query_id = rows[start : start + k], rows[start].query_id
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & {*np.argsort(-scores, kind="stable")[:k]}
        )
    return hits / len(rows)


def test_recall_is_high_across_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 1, (3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 4 * vectors[0]
    index = make_index(spark, enumerate(vectors.tolist()))
    result = search(
        index, index.rows.filter("vec_id % 2 = 0"), 5, block_components=64 * 800
    )
    assert validate_and_compute_recall(result, vectors, 2, 5) >= 0.99


def test_estimates_are_unbiased_and_error_bounds_hold_and_prune_most_candidates(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 64))
    index = make_index(spark, enumerate(vectors.tolist()))
    index_table = index.rows.toArrow().sort_by("vec_id")
    assert len(index_table["code"][0]["bits"].as_py()) == 32
    estimates, errors = Shard(index.quantizer, index_table).estimate(vectors[:50])
    exact = vectors[:50] @ vectors.T
    z_scores = (estimates - exact) / errors
    assert abs(z_scores.mean()) < 0.02 and (np.abs(z_scores) < 3).mean() > 0.997
    assert (estimates + 3 * errors >= np.sort(exact)[:, [-10]]).mean() < 0.15


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    index = make_index(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    )
    assert_rows(
        search(index, index.rows.filter("vec_id NOT IN (2, 3, 4)"), 20),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_search_returns_no_rows_without_candidates(spark, rows):
    index = make_index(spark, rows)
    queries = create_small_df(
        spark, [(0, [1.0, 2.0])], "vec_id bigint, embedding array<float>"
    )
    assert_rows(search(index, queries, 3), [])
    assert_rows(search(index, queries.limit(0), 3), [])
