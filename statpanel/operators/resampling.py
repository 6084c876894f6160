"""Bootstrap confidence intervals for group means."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from statpanel.operators.combine import join_lookup
from statpanel.storage.workspace import checkpoint

ROWS_PER_SHARD = 50_000

_SHARD_SUMS_SCHEMA = "size bigint, observed double, drawn array<double>"


def _resample_shard(
    shard: pa.Table, shard_sizes: pa.Table, keys: Sequence[str], replicates: int
) -> pa.Table:
    """Compute a shard's size, observed sum and partial sum per replicate from its value counts.

    All shards of a group share a seed, so they compute the same allocation of draws to shards.
    """
    shard = shard.sort_by("_value")
    values = shard["_value"].to_numpy().astype(float)
    counts = shard["count"].to_numpy()
    seed = abs(shard["_seed"][0].as_py())
    shard_id = shard["_shard"][0].as_py()
    shard_ids, n_rows = (
        field.to_numpy() for field in shard_sizes["_sizes"][0].values.flatten()
    )
    group_rng = np.random.default_rng(seed)
    shard_rng = np.random.default_rng([seed, shard_id + 1])
    replicate_sums = []
    for _ in range(replicates):
        n_draws = group_rng.multinomial(n_rows.sum(), n_rows / n_rows.sum())[
            shard_ids.searchsorted(shard_id)
        ]
        replicate_sums.append(
            shard_rng.multinomial(n_draws, counts / counts.sum()) @ values
        )
    sums = {
        "size": [counts.sum()],
        "observed": [counts @ values],
        "drawn": [replicate_sums],
    }
    return pa.table({key: shard[key][:1] for key in keys} | sums)


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    unit: str,
    value: str,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return each group's size ``n``, ``mean`` and percentile interval from ``low`` to ``high``.

    ``unit`` identifies a row within its group. Each replicate samples ``n`` rows with replacement,
    using one multinomial draw over the group's shards and then one over the value counts within
    each shard. This is equivalent to the standard bootstrap at any scale, without duplicating rows
    per replicate. Draws are seeded by group and shard, so the result is deterministic regardless
    of partitioning or task retries.
    """
    n_shards = df.groupBy(*keys).agg(
        ceil(count(value) / rows_per_shard).alias("_shards")
    )
    sharded = join_lookup(df.filter(isnotnull(value)), n_shards, keys).select(
        *keys,
        xxhash64(lit(seed), *keys).alias("_seed"),
        pmod(xxhash64(unit), "_shards").alias("_shard"),
        col(value).alias("_value"),
    )
    counts = checkpoint(sharded.groupBy(*sharded.columns).count())
    shard_key = [*keys, "_shard"]
    shard_sizes = (
        counts.groupBy(*shard_key)
        .agg(F.sum("count").alias("n_rows"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("_shard", "n_rows"))).alias("_sizes"))
        .withColumn("_shard", explode("_sizes._shard"))
    )
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_SHARD_SUMS_SCHEMA)]
    )
    shard_sums = (
        counts.groupBy(*shard_key)
        .cogroup(shard_sizes.groupBy(*shard_key))
        .applyInArrow(
            lambda shard, sizes: _resample_shard(shard, sizes, keys, replicates), schema
        )
    )
    means = (
        shard_sums.select("*", posexplode("drawn").alias("replicate", "sum"))
        .groupBy(*keys, "replicate")
        .agg(
            F.sum("size").alias("n"),
            (F.sum("observed") / F.sum("size")).alias("mean"),
            (F.sum("sum") / F.sum("size")).alias("resampled"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return means.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        percentile("resampled", tail_probability).alias("low"),
        percentile("resampled", 1 - tail_probability).alias("high"),
    )
