"""Helpers for running Python in Spark tasks, using small batches to keep worker memory bounded."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_SLICE = 256

Batches = Iterator[pa.RecordBatch]


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which takes one Arrow array per column and yields each row's result in order.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it again inside a filter.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            results = func(*batch) if isinstance(batch, tuple) else func(batch)
            yield from (
                pa.array(chunk, arrow_type)
                for chunk in batched(results, ROWS_PER_SLICE)
            )

    return F.arrow_udf(apply, spark_type).asNondeterministic()


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values. See :func:`make_batch_udf`."""

    def map_rows(*columns: pa.Array) -> Iterator:
        for start in range(0, len(columns[0]), ROWS_PER_SLICE):
            yield from map(
                func,
                *(column.slice(start, ROWS_PER_SLICE).to_pylist() for column in columns)
            )

    return make_batch_udf(map_rows, return_type)


def rebatch_by_bytes(
    batches: Batches, target_bytes: int, column: str = "text"
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` of ``column``, or a single larger value."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def sum_partition_arrays(
    df: DataFrame,
    partition_func: Callable[[Batches], Iterable[np.ndarray]],
    length: int,
) -> np.ndarray:
    """Run ``partition_func`` on each partition and sum all its integer arrays, of a fixed ``length``, element-wise."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(partition_func(batches), np.zeros(length, np.int64))
        yield pa.record_batch(
            {"slot": np.flatnonzero(total), "amount": total[total != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "slot long, amount long")
    sums = partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(length, np.int64)
    total[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return total


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of each index ``i`` repeated ``counts[i]`` times and offsets 0 to ``counts[i] - 1``."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
