"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
counts values, ranks them with a parallel running sum, and keeps only those at the requested ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.ordered import key_total, running_sum, scan_in_order
from jobstrata.storage.workspace import materialise


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, **partial_aggs: Column
) -> DataFrame:
    """Return one ranked row per group and distinct ``value``.

    The result is the input for :func:`interpolated_percentile` and :func:`nearest_rank_percentile`.
    ``copies`` counts the rows with that value. Null values have a row but no rank. ``partial_aggs`` are
    computed in the same aggregation, so that a report can derive its other metrics without a second pass.
    """
    value_counts = df.groupBy(*keys, F.col(value).alias("_value")).agg(
        F.count("*").alias("copies"),
        *(expr.alias(name) for name, expr in partial_aggs.items())
    )
    weight = F.when(F.col("_value").isNotNull(), F.col("copies")).otherwise(0)
    ranked = scan_in_order(
        materialise(value_counts),
        keys,
        ["_value"],
        _last_rank=running_sum(weight),
        _size=key_total(weight),
    )
    return ranked.withColumn(value, F.col("_value"))


def interpolated_percentile(percent: int) -> Column:
    """Aggregate :func:`rank_values` output to a percentile, interpolating linearly between adjacent values."""
    scaled_index = (F.col("_size") - 1) * percent
    lower = _value_at_rank(F.floor(scaled_index / 100) + 1)
    upper = _value_at_rank(F.ceil(scaled_index / 100) + 1)
    return lower + (upper - lower) * (F.max(scaled_index % 100) / 100)


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate :func:`rank_values` output to the smallest value with at least ``percent``% of values at or below it."""
    return _value_at_rank(F.ceil(F.col("_size") * percent / 100))


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("_last_rank") >= rank, F.col("_value")))
