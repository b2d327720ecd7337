"""Deduplication to one complete row per key.

Each task deduplicates its own rows first, so a hot key holding a third of the table shuffles only one row
per task. Spark does this map-side reduction for both rank limits and aggregates. A rank limit is about twice
as fast on wide rows, so the aggregate is used only when other per-key aggregations are also needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.ranking import top_n_per_group

Order = Sequence[Column | str]


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus ``aggs`` computed over all of the key's rows."""
    if aggs:
        return _deduplicate_with_totals(F.max_by, df, keys, order_by, aggs)
    return top_n_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "place"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``aggs`` computed over all of the key's rows."""
    if aggs:
        return _deduplicate_with_totals(F.min_by, df, keys, order_by, aggs)
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def _deduplicate_with_totals(
    select_row: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggs: dict[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        select_row(non_key_struct, F.struct(*order_by)).alias("_row"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggs
    )
