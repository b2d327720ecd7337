"""Salted group aggregations and lookup joins for skewed keys.

Rows are assigned to salt buckets by a hash of ``spread_by``, a column that varies within the group, and
are only ever shuffled by group key and salt together. The hash is deterministic, so retries are safe.
Joins use sort-merge hints because Spark's size estimates ignore generators and would broadcast too much.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.session import get_setting, shuffle_partitions, smallest_block

SALT_BUCKETS_PER_PARTITION = 8
BROADCAST_THRESHOLD_BYTES = 8 << 20
# Minimum sampled rows for a key to count as hot, and the maximum number of hot keys inlined in a query plan.
DRAWS_PER_LARGE_GROUP = 32
MOST_LARGE_GROUPS = 1_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row using a salted two-phase aggregation. Keys must not be null.

    Each entry in ``aggs`` pairs an aggregate function that can merge its own partial results
    (``F.min``, ``F.max``, ``F.sum``) with the column to aggregate.
    """
    salted = _add_salt(df, spread_by)
    partials = salted.groupBy(*keys, "_slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(group_totals.hint("merge"), [*keys, "_slice"]).drop("_slice")


def with_skew_aware_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add aggregates like :func:`with_group_totals`, but salt only the hot keys detected by sampling.

    Other keys use one shuffle and a window. If there are too many hot keys to inline, all keys are salted. Sampling
    affects only performance, never the result. It takes an extra pass over ``df``, which should be cheap to read.
    """
    key_hash = F.xxhash64(*keys)
    sampled = df.sample(
        min(DRAWS_PER_LARGE_GROUP / smallest_block(df.sparkSession), 1.0), seed=0
    )
    hot_key_counts = (
        sampled.groupBy(key_hash)
        .count()
        .filter(F.col("count") >= DRAWS_PER_LARGE_GROUP)
    )
    hot_key_hashes = [
        row[0] for row in hot_key_counts.limit(MOST_LARGE_GROUPS + 1).collect()
    ]
    if len(hot_key_hashes) > MOST_LARGE_GROUPS:
        return with_group_totals(df, keys, spread_by, **aggs).select(*df.columns, *aggs)
    window_aggs = {
        name: agg_fn(value).over(Window.partitionBy(*keys))
        for name, (agg_fn, value) in aggs.items()
    }
    if not hot_key_hashes:
        return df.withColumns(window_aggs)
    salted = with_group_totals(
        df.filter(key_hash.isin(hot_key_hashes)), keys, spread_by, **aggs
    )
    return (
        df.filter(~key_hash.isin(hot_key_hashes))
        .withColumns(window_aggs)
        .unionByName(salted)
    )


def lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``table``, which must have one row per key, replicating rows only to the salt buckets that need them."""
    salted = _add_salt(df, spread_by)
    salted_lookup = (
        salted.select(*join_keys, "_slice")
        .distinct()
        .join(table.hint("merge"), list(join_keys))
    )
    return salted.join(
        salted_lookup.hint("merge"), [*join_keys, "_slice"], "left"
    ).drop("_slice")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, making salting unnecessary. Scans it to measure its size."""
    size_bytes = (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= int(
        get_setting(table.sparkSession, "broadcastBytes") or BROADCAST_THRESHOLD_BYTES
    )


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return df.withColumn("_slice", F.pmod(F.xxhash64(spread_by), F.lit(num_buckets)))
