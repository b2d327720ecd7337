"""Distributed word-level suffix tree over a corpus, built as subtrees that each fit in a task's memory.

Based on Tata, Hankins and Patel, "Practical Suffix Tree Construction" (VLDB 2004), and Mansour et al., "ERA"
(VLDB 2011): prefixes are extended until each covers few enough suffixes, adjacent prefixes are packed into groups, and
each group's subtree is built top-down.

Two optimizations limit shuffle size to about ten bytes per suffix. First, the tree is truncated at the minimum repeat
length, since a longer repeat is a chain of nodes at that depth connected by suffix links. Second, words are hashed to a
small alphabet so that a full path fits in one long. Identical word sequences therefore always share a path, but the
caller must check for hash collisions.

The number of groups per shuffle is bounded. A corpus that needs more is first partitioned the same way into coarse
prefix ranges, which are written out and then split sequentially. Plan size and group size stay bounded as the corpus
grows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.frames import stored
from jobstrata.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    expand_counts,
    sum_partition_arrays,
)
from jobstrata.llm.word_arrays import word_hashes
from jobstrata.operators.salting import with_group_totals
from jobstrata.session import shuffle_partitions
from jobstrata.storage.workspace import job_folder

TEXT_BYTES_PER_STEP = 4 << 20
PATH_BYTES_PER_STEP = 8 << 20
# Limits per counting pass: the maximum fan-out of one prefix, and the approximate total across all prefixes.
WIDEST_FAN, MOST_COUNTERS = 1 << 15, 1 << 21
MOST_GROUPS = 1 << 14

_BLOCK_SCHEMA = "prefixes long, paths binary, places binary"
_DEEP_LEAF_SCHEMA = "doc long, start int, source long, source_start int"


class Leaves(NamedTuple):
    """A batch of suffixes as parallel arrays of encoded path, document id and starting word offset."""

    path: np.ndarray
    doc: np.ndarray
    start: np.ndarray


LeafReader = Callable[[Batches], Iterator[Leaves]]


@dataclass(frozen=True)
class Alphabet:
    """Encodes the first ``window`` words of a suffix as an integer with ``depth`` digits in base ``base``."""

    window: int
    depth: int
    base: int

    @classmethod
    def for_window(cls, window: int) -> "Alphabet":
        """Return the largest alphabet, up to 32 symbols, whose encoded paths fit in a long."""
        depth = min(window, 62)
        return cls(
            window, depth, max(base for base in range(2, 33) if base**depth < 2**63)
        )

    def leaves(self, batches: Batches) -> Iterator[Leaves]:
        """Yield the suffixes of at least ``window`` words from batches with ``doc`` and ``text`` columns."""
        for batch in rebatch_by_bytes(batches, TEXT_BYTES_PER_STEP):
            hashes, lengths = word_hashes(batch["text"].to_pylist())
            symbols = np.pad(hashes % self.base, (0, self.depth)).astype(np.int64)
            path = np.zeros(lengths.sum(), np.int64)
            for level in range(self.depth):
                path *= self.base
                path += symbols[level : level + len(path)]
            row_idx, start = expand_counts(np.maximum(lengths - self.window + 1, 0))
            yield Leaves(
                path[(np.cumsum(lengths) - lengths)[row_idx] + start],
                batch["doc"].to_numpy()[row_idx],
                start,
            )


class PrefixGroups(NamedTuple):
    """A range partitioning of suffixes by path.

    ``borders`` holds the first path of every group except the first. ``crowded`` holds the hot paths: full paths with
    too many leaves for any group. If ``are_wide`` is true, the groups do not fit in a task and must be split again.
    """

    borders: np.ndarray
    crowded: np.ndarray
    are_wide: bool


def find_deep_leaves(texts: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    """Return the leaves (``doc``, ``start``) of each internal node at depth ``window`` that spans multiple documents.

    Each row references its node's first leaf (``source``, ``source_start``), which gets no row of its own. ``texts``
    must have a non-null long ``doc`` column and a non-null binary ``text`` column.
    """
    alphabet = Alphabet.for_window(window)
    return _search_range(texts, alphabet.leaves, alphabet, group_suffixes)


def plan_prefix_groups(
    df: DataFrame, read: LeafReader, alphabet: Alphabet, group_suffixes: int
) -> PrefixGroups:
    """Extend each prefix whose exact suffix count exceeds ``group_suffixes``, and pack the rest into groups.

    ``read`` extracts the suffixes from ``df``. Each group has fewer than ``2 * group_suffixes`` suffixes. If that would
    need more than ``MOST_GROUPS`` groups, return oversized groups that can each be split into at most that many.
    """
    hot_prefixes = np.zeros(1, np.int64)
    span = alphabet.base**alphabet.depth
    range_starts = []
    sizes = []
    capacity = group_suffixes
    while len(hot_prefixes) and span > 1:
        fan_out = alphabet.base
        while fan_out * alphabet.base <= min(
            span, WIDEST_FAN, MOST_COUNTERS // len(hot_prefixes)
        ):
            fan_out *= alphabet.base
        counts = sum_partition_arrays(
            df,
            partial(_count_extensions, read, hot_prefixes, span, fan_out),
            len(hot_prefixes) * fan_out,
        )
        while counts.sum() > capacity * MOST_GROUPS:
            capacity *= MOST_GROUPS // 2
        span //= fan_out
        extended_prefixes = (hot_prefixes[:, None] + np.arange(fan_out) * span).ravel()
        within_capacity = (counts > 0) & (counts <= capacity)
        range_starts.append(extended_prefixes[within_capacity])
        sizes.append(counts[within_capacity])
        hot_prefixes = extended_prefixes[counts > capacity]

    order = np.argsort(np.concatenate(range_starts))
    range_starts = np.concatenate(range_starts)[order]
    sizes = np.concatenate(sizes)[order]
    is_oversized = capacity > group_suffixes
    size_for_parallelism = sizes.sum() // (2 * shuffle_partitions(df.sparkSession)) + 1
    group_ids = (np.cumsum(sizes) - sizes) // (
        capacity if is_oversized else min(capacity, size_for_parallelism)
    )
    return PrefixGroups(
        range_starts[np.flatnonzero(np.diff(group_ids)) + 1], hot_prefixes, is_oversized
    )


def _search_range(
    df: DataFrame, read: LeafReader, alphabet: Alphabet, group_suffixes: int
) -> DataFrame:
    groups = plan_prefix_groups(df, read, alphabet, group_suffixes)
    blocks = df.mapInArrow(
        lambda batches: _partition_suffixes(read, groups, batches), _BLOCK_SCHEMA
    )
    if groups.are_wide:
        deep_leaves = _search_oversized_groups(
            blocks, len(groups.borders) + 1, alphabet, group_suffixes
        )
    else:
        deep_leaves = blocks.groupBy("prefixes").applyInArrow(
            lambda group: _search_subtree(alphabet, group), _DEEP_LEAF_SCHEMA
        )
    return (
        deep_leaves.unionByName(_find_hot_path_leaves(df, read, groups))
        if len(groups.crowded)
        else deep_leaves
    )


def _search_oversized_groups(
    blocks: DataFrame, count: int, alphabet: Alphabet, group_suffixes: int
) -> DataFrame:
    """Write blocks partitioned by group, then search each group on all executors, reading only its own partition."""
    spark = blocks.sparkSession
    blocks_dir = job_folder(spark)
    results_dir = job_folder(spark)
    blocks.hint("rebalance", "prefixes").write.mode("append").parquet(
        blocks_dir, partitionBy="prefixes"
    )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(blocks_dir)
    for group_id in range(count):
        deep_leaves = _search_range(
            blocks.filter(F.col("prefixes") == group_id),
            _unpack_blocks,
            alphabet,
            group_suffixes,
        )
        deep_leaves.write.mode("append").parquet(results_dir)
    return spark.read.schema(_DEEP_LEAF_SCHEMA).parquet(results_dir)


def _count_extensions(
    read: LeafReader, prefixes: np.ndarray, span: int, fan: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Count suffixes in ``fan`` buckets per prefix. Each prefix is the start of a range of ``span`` paths."""
    for leaves in read(batches):
        prefix_idx = np.searchsorted(prefixes, leaves.path, "right") - 1
        bucket = (leaves.path - prefixes[prefix_idx]) // (span // fan)
        yield np.bincount(
            (prefix_idx * fan + bucket)[(prefix_idx >= 0) & (bucket < fan)],
            minlength=len(prefixes) * fan,
        )


def _partition_suffixes(
    read: LeafReader, groups: PrefixGroups, batches: Batches
) -> Batches:
    """Pack each batch of suffixes into one row per prefix group."""
    for leaves in read(batches):
        group_ids = np.searchsorted(groups.borders, leaves.path, "right")
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(len(groups.borders))), kind="stable"
        )
        order = order[~np.isin(leaves.path, groups.crowded)[order]]
        if len(order):
            blocks = np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1)
            yield pa.record_batch(
                {
                    "prefixes": [group_ids[block[0]] for block in blocks],
                    "paths": [leaves.path[block].tobytes() for block in blocks],
                    "places": [
                        _encode_positions(leaves.doc[block], leaves.start[block])
                        for block in blocks
                    ],
                }
            )


def _encode_positions(doc: np.ndarray, start: np.ndarray) -> bytes:
    """Compress positions as byte-shuffled XOR deltas, which is compact as adjacent values differ only in low bits."""
    positions = np.stack([doc, start])
    positions[:, 1:] = positions[:, 1:] ^ positions[:, :-1]
    return pa.compress(
        positions.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decode_positions(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * count, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.bitwise_xor.accumulate(
        byte_planes.T.copy().view(np.int64).reshape(2, -1), axis=1
    )


def _read_paths(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["paths"].to_pylist()), np.int64)


def _read_positions(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    counts = (n_bytes // 8 for n_bytes in pc.binary_length(blocks["paths"]).to_pylist())
    return np.hstack(list(map(_decode_positions, blocks["places"].to_pylist(), counts)))


def _unpack_blocks(batches: Batches) -> Iterator[Leaves]:
    for blocks in rebatch_by_bytes(batches, PATH_BYTES_PER_STEP, "paths"):
        yield Leaves(_read_paths(blocks), *_read_positions(blocks))


def _grow(alphabet: Alphabet, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a subtree level by level. Return the indices and node ids of leaves under a full-depth internal node."""
    leaf_idx = np.arange(len(path))
    node_ids = np.zeros(len(path), np.int64)
    for remaining_depth in reversed(range(alphabet.depth)):
        symbol = path // alphabet.base**remaining_depth
        path = path - symbol * alphabet.base**remaining_depth
        child_ids = node_ids * alphabet.base + symbol
        is_internal = np.bincount(child_ids) > 1
        if not (is_active := is_internal[child_ids]).all():
            leaf_idx = leaf_idx[is_active]
            path = path[is_active]
            child_ids = child_ids[is_active]
        node_ids = (
            np.cumsum(is_internal, dtype=np.int32)[child_ids].astype(np.int64) - 1
        )
    return leaf_idx, node_ids


def _search_subtree(alphabet: Alphabet, blocks: pa.Table) -> pa.Table:
    leaf_idx, node_ids = _grow(alphabet, _read_paths(blocks))
    doc, start = _read_positions(blocks)[:, leaf_idx]

    corpus_order = np.lexsort((start, doc))
    node_ids = node_ids[corpus_order]
    doc = doc[corpus_order]
    start = start[corpus_order].astype(np.int32)
    first_idx = np.unique(node_ids, return_index=True)[1][node_ids]
    spans_documents = np.bincount(node_ids, doc != doc[first_idx])[node_ids] > 0
    leaves = pa.table(
        {
            "doc": doc,
            "start": start,
            "source": doc[first_idx],
            "source_start": start[first_idx],
        }
    )
    return leaves.filter(spans_documents & (first_idx != np.arange(len(node_ids))))


def _find_hot_path_leaves(
    df: DataFrame, read: LeafReader, groups: PrefixGroups
) -> DataFrame:
    """Attach each hot path's first leaf to its other leaves. The path is already a deep node, so they stay distributed."""

    def filter_hot_paths(batches: Batches) -> Batches:
        for leaves in read(batches):
            yield pa.record_batch(leaves._asdict()).filter(
                np.isin(leaves.path, groups.crowded)
            )

    leaves = stored(df.mapInArrow(filter_hot_paths, "path long, doc long, start long"))
    leaves = leaves.select(
        "path", F.struct("doc", F.col("start").cast("int").alias("start")).alias("leaf")
    )
    with_first_leaf = with_group_totals(
        leaves, ["path"], "leaf", first=(F.min, "leaf"), last_doc=(F.max, "leaf.doc")
    )
    return with_first_leaf.filter("last_doc > first.doc AND leaf != first").select(
        "leaf.*",
        F.col("first.doc").alias("source"),
        F.col("first.start").alias("source_start"),
    )
