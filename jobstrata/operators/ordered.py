"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task. :class:`KeyOrder` range-partitions hot keys
into blocks of consecutive rows, runs the window within each block, and combines the result with a one-row
summary of the key's other blocks. Split points are sampled, so a key gets blocks in proportion to its size
regardless of how its rows are distributed over time. They affect only performance, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobstrata.operators.dedupe import first_per_key
from jobstrata.session import shuffle_partitions, smallest_block
from jobstrata.storage.workspace import materialise

BLOCKS_PER_PARTITION = 16
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 8

_BLOCK_KEYS = ["_key", "_is_cut", "_block"]


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into within-block and cross-block steps."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc


def running_sum(value: Column) -> Scan:
    """Return a scan for the sum of a non-null ``value`` up to and including the current row."""
    return _cumulative_scan(
        F.sum,
        value,
        lambda block_sum, preceding_sum: block_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each key, as a long."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum non-null ``value`` up to and including the current row."""
    return _cumulative_scan(F.max, value, F.greatest)


def remaining_min(value: Column) -> Scan:
    """Return a scan for the minimum non-null ``value`` from the current row onwards."""
    return _cumulative_scan(F.min, value, F.least, F.desc)


def key_total(value: Column) -> Scan:
    """Return a scan for the sum of ``value`` over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda block_sum, key_sum: F.coalesce(key_sum, block_sum),
    )


def lag(value: Column) -> Scan:
    """Return a scan for the previous row's ``value``, or null in a key's first row. ``value`` must be non-null."""
    return _offset_scan(F.lag, F.max_by, value)


def lead(value: Column) -> Scan:
    """Return a scan for the next row's ``value``, or null in a key's last row. ``value`` must be non-null."""
    return _offset_scan(F.lead, F.min_by, value)


class KeyOrder:
    """A skew-aware window partitioned by ``keys`` and sorted ascending by ``order_by``.

    Choosing split points reads the key and sort columns of ``reference_df`` twice, so it should be cheap to read.
    It only needs a distribution similar to that of the rows scanned later.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self.keys = keys
        self.order = order_by
        spark = reference_df.sparkSession
        row_count = reference_df.count()
        num_blocks = min(
            row_count // smallest_block(spark),
            BLOCKS_PER_PARTITION * shuffle_partitions(spark),
            MAX_BLOCKS,
        )
        self._most_cuts = 2 * num_blocks
        self._cuts: DataFrame | None = None
        self._copies_fill_a_block = False
        if num_blocks > 1:
            self._draw_cuts(
                reference_df, min(num_blocks * SAMPLES_PER_BLOCK / row_count, 1.0)
            )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and sort columns, normally reusing the shuffle that a scan needs anyway.

        Duplicates cannot be split across blocks, so they are removed in a separate step if they would overflow one.
        """
        if self._copies_fill_a_block:
            return first_per_key(df, [*self.keys, *self.order], self.order)
        sort_key = F.struct(*self.order)
        df, partition_cols = (
            (df, self.keys)
            if self._cuts is None
            else (self._with_blocks(df), _BLOCK_KEYS)
        )
        is_duplicate = sort_key.eqNullSafe(self._within(lag(sort_key), partition_cols))
        return (
            df.withColumn("_is_copy", is_duplicate)
            .filter(~F.col("_is_copy"))
            .drop("_is_copy")
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. The result stays partitioned by block, so scanning it again needs no extra shuffle."""
        if self._cuts is None:
            scan_cols = {
                name: scan.combine(self._within(scan, self.keys), F.lit(None))
                for name, scan in scans.items()
            }
            return df.withColumns(scan_cols)

        with_blocks = df if "_block" in df.columns else self._with_blocks(df)
        summaries = (
            with_blocks.filter("_is_cut")
            .groupBy(*_BLOCK_KEYS)
            .agg(
                *(
                    scan.summary(F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        cross_block_cols = (
            scan.across(
                F.col(name),
                Window.partitionBy("_key").orderBy(scan.direction("_block")),
            ).alias(name)
            for name, scan in scans.items()
        )
        return (
            with_blocks.withColumns(
                {name: self._within(scan, _BLOCK_KEYS) for name, scan in scans.items()}
            )
            .join(
                summaries.select(
                    *_BLOCK_KEYS, F.struct(*cross_block_cols).alias("_others")
                ),
                _BLOCK_KEYS,
                "left",
            )
            .withColumns(
                {
                    name: scan.combine(F.col(name), F.col("_others")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_others")
        )

    def _within(self, scan: Scan, partition_cols: Sequence[str]) -> Column:
        return scan.within(
            Window.partitionBy(*partition_cols).orderBy(
                *map(scan.direction, self.order)
            )
        )

    def _draw_cuts(self, reference_df: DataFrame, fraction: float) -> None:
        """Sample sorted split points (``_cuts``) for every key that fills a block. The limit caps the broadcast size."""
        positions = reference_df.select(
            F.struct(*self.keys).alias("_key"), F.struct(*self.order).alias("position")
        )
        sampled = positions.sample(fraction, seed=0).limit(
            self._most_cuts * SAMPLES_PER_BLOCK
        )
        block_starts = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, i: (i + 1) % SAMPLES_PER_BLOCK == 0,
        )
        split_points = materialise(
            sampled.groupBy("_key")
            .agg(block_starts.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        equals_next = F.zip_with(
            "_cuts",
            F.slice("_cuts", 2, F.size("_cuts")),
            lambda point, next_point: point == next_point,
        )
        has_duplicates = F.array_contains(equals_next, True)
        num_hot_keys, self._copies_fill_a_block = split_points.agg(
            F.count("*"), F.bool_or(has_duplicates)
        ).first()
        self._cuts = split_points if num_hot_keys else None

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of the key's split points at or before the row."""
        keyed = df.withColumns(
            {"_key": F.struct(*self.keys), "_position": F.struct(*self.order)}
        )
        with_blocks = keyed.join(F.broadcast(self._cuts), "_key", "left").withColumn(
            "_block", F.lit(0)
        )
        # Unroll the binary search to keep it in generated code, which avoids copying the split points for every row.
        for step in (1 << bit for bit in reversed(range(self._most_cuts.bit_length()))):
            next_block = F.expr(
                f"_block + if(get(_cuts, _block + {step - 1}) <= _position, {step}, 0)"
            )
            with_blocks = with_blocks.withColumn("_block", next_block)
        assigned = with_blocks.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop(
            "_cuts", "_position"
        )
        # The generator is an optimizer barrier: rules that trace column lineage would inline every step into the next.
        return assigned.withColumn("_block", F.explode(F.array("_block")))


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed per key and sorted ascending by ``order_by``. ``df`` should be cheap to read."""
    return KeyOrder(df, keys, order_by).scan(df, **scans).select(*df.columns, *scans)


def _cumulative_scan(
    agg_fn: Callable, value: Column, combine: Callable, direction: Callable = F.asc
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=lambda sort_key: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
        direction=direction,
    )


def _offset_scan(offset_fn: Callable, boundary_agg_fn: Callable, value: Column) -> Scan:
    return Scan(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_agg_fn(value, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
    )
