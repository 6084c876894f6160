"""Test that operators that split large groups match their unsplit equivalents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from statpanel.operators import distribution
from statpanel.operators.distribution import (
    gini,
    mean,
    quantile,
    value_counts,
    weighted_median,
)
from statpanel.operators.ordering import Ordering, apply_in_order
from statpanel.operators.resampling import bootstrap_means
from statpanel.session import create_small_df
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with one hot key, many small groups and some null values."""
    rng = Random(3)
    keys = ["hot"] * 1500 + [f"cold {i % 100}" for i in range(500)]
    values = (rng.choice([None, 7.0, *[rng.gauss(10, 4)] * 8]) for _ in keys)
    rows = [
        (key, step, value, rng.randrange(4))
        for step, (key, value) in enumerate(zip(keys, values))
    ]
    return create_small_df(spark, rows, "key string, step int, value double, size int")


def test_hot_key_is_split_into_small_blocks_without_changing_results(skewed):
    blocks = []

    def add_window_columns(df, ordering):
        if ordering.block:
            blocks.extend(df.groupBy("key", ordering.block).count().collect())
        df = ordering.with_next(
            ordering.with_previous(df, "value", "before"), "value", "after"
        )
        return ordering.with_running_sums(
            ordering.with_position(df, "position"), ["size"]
        )

    ordering = Ordering(["key"], ["step"])
    split_df = apply_in_order(skewed, ordering, add_window_columns, max_rows=100)
    assert_rows(split_df, add_window_columns(skewed, ordering).collect())
    assert {block.key for block in blocks} == {"hot"}
    assert max(block["count"] for block in blocks) < 250


@pytest.mark.parametrize("max_rows", [100, 10_000], ids=["split", "whole"])
def test_distribution_statistics_are_exact(skewed, max_rows):
    counts_df = value_counts(skewed, ["key"], "value", col("size"), max_rows)
    quantiles = [quantile("value", p) for p in (0, 0.25, 0.5, 1)]
    stats_df = counts_df.groupBy("key").agg(
        *quantiles, mean("value"), gini("value"), weighted_median("value")
    )

    expected = []
    for key, group in skewed.dropna().toPandas().groupby("key"):
        values, weights = group["value"].to_numpy(), group["size"].to_numpy()
        exact_gini = np.abs(values[:, None] - values).sum() / (
            2 * len(values) * values.sum()
        )
        upper_half = [
            v for v in values if 0 < weights.sum() <= 2 * weights[values <= v].sum()
        ]
        exact_quantiles = np.quantile(values, [0, 0.25, 0.5, 1])
        expected.append(
            (
                key,
                *exact_quantiles,
                values.mean(),
                exact_gini,
                min(upper_half, default=None),
            )
        )
    assert_rows(stats_df, expected)


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_tied_values_have_equal_rank_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_VALUES", limit)
    df = create_small_df(spark, [(-1.0,), (0.0,), (-0.0,), (3.0,)], "value double")
    expected = [(-1.0, 0, 3, 4), (0.0, 1, 1, 4), (0.0, 1, 1, 4), (3.0, 3, 0, 4)]
    assert_rows(distribution.with_rank_counts(df, [], "value"), expected)


def test_sharded_bootstrap_interval_matches_normal_approximation(skewed):
    hot_key_df = skewed.where("key = 'hot' AND value IS NOT NULL")
    values = hot_key_df.toPandas()["value"]
    interval = bootstrap_means(
        hot_key_df, ["key"], "step", "value", rows_per_shard=200
    ).first()

    margin = 1.96 * values.std() / np.sqrt(len(values))
    assert (interval.n, interval["mean"]) == (len(values), pytest.approx(values.mean()))
    assert values.mean() - interval.low == pytest.approx(margin, rel=0.15)
    assert interval.high - values.mean() == pytest.approx(margin, rel=0.15)


def test_tiny_shards_match_unsharded_bootstrap(spark):
    df = spark.range(40).selectExpr("'all' AS key", "id", "id % 2 AS value")
    interval = bootstrap_means(df, ["key"], "id", "value", rows_per_shard=1).first()
    assert (interval.low, interval.high) == pytest.approx((0.35, 0.65), abs=0.03)
