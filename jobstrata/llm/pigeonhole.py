"""Exact Hamming-distance self-join of 64-bit fingerprints, based on the generalised pigeonhole principle.

Follows Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018). The bits are split into ``m`` partitions with
thresholds of at least -1 that sum to ``distance - m + 1``. Two fingerprints within ``distance`` must then be within the
threshold of at least one partition. Any such allocation is valid, so thresholds are chosen per fingerprint: partitions
where its bucket is large are skipped (threshold -1), and more selective ones are searched with a larger radius.

The bucket statistics have a fixed size and affect only performance, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.components import local_components
from jobstrata.llm.tasks import Batches, expand_counts, sum_partition_arrays
from jobstrata.session import shuffle_partitions

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
# Thresholds that need more probes than this are not considered.
MAX_PROBES = 600
# Buckets with more entries or probes than this are split into tiles and spread across tasks.
TILE_SIZE = 4096
# Probing the neighbours of a hot bucket overloads them, so penalise it to make it a last resort.
OVERLOAD_PENALTY = 2.0**40
SLOT_BITS = 17
ROWS_PER_SHARD = 500_000
PAIRS_PER_STEP = 1 << 20
FINGERPRINTS_PER_STEP = 2048


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, with skew statistics for its buckets.

    ``flips[d]`` holds the masks that flip ``d`` of these bits. Bucket keys are hashed into slots: ``surplus`` is each
    slot's count above the uniform expectation, and ``even_share`` is the expected bucket size for uniform bits.
    ``influx`` counts the probes each slot receives from neighbouring hot buckets, or is None if there can be none.
    """

    mask: np.uint64
    flips: list[np.ndarray]
    surplus: np.ndarray
    even_share: float
    influx: np.ndarray | None = None

    def bucket_sizes(self, bucket_keys: np.ndarray) -> np.ndarray:
        """Estimate the number of fingerprints in each bucket."""
        return self.surplus[_hash_to_slot(bucket_keys)] + self.even_share

    def probe_counts(self, bucket_keys: np.ndarray) -> np.ndarray:
        """Estimate the number of fingerprints that probe each bucket."""
        return self.bucket_sizes(bucket_keys) + (
            0 if self.influx is None else self.influx[_hash_to_slot(bucket_keys)]
        )

    def costs(self, fingerprints: np.ndarray, tile_side: int) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost at thresholds -1, 0, 1 and so on."""
        bucket_keys = fingerprints & self.mask
        radius_costs = [
            (self.bucket_sizes(bucket_keys[:, None] ^ flips) + PROBE_COST).sum(axis=1)
            for flips in self.flips
        ]
        costs = np.cumsum(
            np.column_stack([np.zeros(len(bucket_keys)), *radius_costs]), axis=1
        )
        costs[self.bucket_sizes(bucket_keys) > tile_side, 2:] += OVERLOAD_PENALTY
        return costs


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be a materialised DataFrame with distinct longs in a ``fingerprint`` column. Each task reduces
    its verified pairs to a spanning forest.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    size = fingerprints.count()
    partitions = _build_bit_partitions(fingerprints, size, distance, tile_side)
    emit_rows = partial(_emit_entries_and_probes, partitions, distance, tile_side)
    tiled_df = fingerprints.mapInArrow(
        lambda batches: emit_rows(batches),
        "tile long, fingerprint long, is_probe boolean",
    )
    num_shards = max(
        2 * len(partitions) * size // ROWS_PER_SHARD,
        4 * shuffle_partitions(tiled_df.sparkSession),
    )
    shards = tiled_df.withColumn(
        "shard", F.pmod(F.xxhash64("tile"), F.lit(num_shards))
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _verify_candidates(shard, distance), "high long, low long"
    )


def allocate_thresholds(
    costs: list[np.ndarray], distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum-cost valid thresholds (one column per partition) and their total cost.

    ``costs[p][q, t + 1]`` is the cost of threshold ``t`` in partition ``p`` for query ``q``. Threshold ``t`` uses
    ``t + 1`` units of a ``distance + 1`` budget; dynamic programming tracks the minimum cost for each amount used.
    """
    num_queries, budget = len(costs[0]), distance + 1
    min_costs = np.full((num_queries, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full(
            (min(cost.shape[1], budget + 1), num_queries, budget + 1), np.inf
        )
        for used, option in enumerate(options):
            option[:, used:] = min_costs[:, : budget + 1 - used] + cost[:, [used]]
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)

    thresholds = []
    remaining = np.full(num_queries, budget)
    for choice in reversed(choices):
        used = choice[np.arange(num_queries), remaining]
        thresholds.insert(0, used - 1)
        remaining = remaining - used
    return np.column_stack(thresholds), min_costs[:, budget]


def partition_widths(size: int, distance: int) -> list[int]:
    """Return the cheapest near-equal widths for ``size`` uniform fingerprints. Larger inputs get fewer partitions."""

    def estimate_cost(widths: list[int]) -> float:
        costs = [
            np.cumsum([0, *_ring_sizes(width, distance)])
            * (PROBE_COST + size / 2**width)
            for width in widths
        ]
        return allocate_thresholds([row[None] for row in costs], distance)[1][0]

    return min(
        (
            [(FINGERPRINT_BITS + i) // count for i in range(count)]
            for count in range(1, distance + 2)
        ),
        key=estimate_cost,
    )


def group_correlated_bits(covariance: np.ndarray, widths: list[int]) -> list[list[int]]:
    """Build each partition greedily, adding the unassigned bit most correlated with its current bits.

    This concentrates skew in a few partitions, which threshold allocation can skip, and keeps the others selective.
    """
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in widths:
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def _build_bit_partitions(
    fingerprints: DataFrame, size: int, distance: int, tile_side: int
) -> list[BitPartition]:
    """Choose the bit partitions, then count their bucket sizes and incoming probes, with one full scan per step."""
    cooccurrence = sum_partition_arrays(
        fingerprints, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(size, 1)
    covariance = cooccurrence - np.outer(np.diag(cooccurrence), np.diag(cooccurrence))
    groups = group_correlated_bits(covariance, partition_widths(size, distance))
    masks = [_build_flip_masks(bits, len(bits))[0] for bits in groups]
    counts = sum_partition_arrays(
        fingerprints, partial(_count_values, masks), len(masks) << SLOT_BITS
    ).reshape(len(masks), -1)
    partitions = [
        BitPartition(
            mask,
            flips=[
                _build_flip_masks(bits, radius)
                for radius in range(len(_ring_sizes(len(bits), distance)))
            ],
            surplus=np.maximum(
                slot_counts - size / 2 ** min(len(bits), SLOT_BITS), 0
            ).astype(np.float32),
            even_share=size / 2 ** len(bits),
        )
        for bits, mask, slot_counts in zip(groups, masks, counts)
    ]
    if len(partitions) > distance:
        # Thresholds of 0 suffice here, so no fingerprint needs to probe the neighbours of a hot bucket.
        return partitions
    incoming_probes = sum_partition_arrays(
        fingerprints,
        partial(_count_incoming_probes, partitions, distance, tile_side),
        counts.size,
    )
    incoming_probes = incoming_probes.reshape(counts.shape).astype(np.float32)
    return [
        replace(partition, influx=slot_counts)
        for partition, slot_counts in zip(partitions, incoming_probes)
    ]


def _ring_sizes(width: int, distance: int) -> list[int]:
    sizes = [math.comb(width, radius) for radius in range(min(distance, width) + 1)]
    return [
        size
        for radius, size in enumerate(sizes)
        if sum(sizes[: radius + 1]) <= MAX_PROBES
    ]


def _build_flip_masks(bits: list[int], num_flips: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, num_flips)],
        np.uint64,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = (values ^ values >> 32) * multiplier
    return (mixed ^ mixed >> 32) * multiplier


def _hash_to_slot(bucket_keys: np.ndarray) -> np.ndarray:
    return (_mix_bits(bucket_keys) >> FINGERPRINT_BITS - SLOT_BITS).view(np.int64)


def _iter_fingerprint_arrays(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), FINGERPRINTS_PER_STEP):
            yield batch["fingerprint"].slice(
                start, FINGERPRINTS_PER_STEP
            ).to_numpy().view(np.uint64)


def _count_bit_pairs(batches: Batches) -> Iterator[np.ndarray]:
    for fingerprints in _iter_fingerprint_arrays(batches):
        bits = (
            fingerprints[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
        ).astype(np.float32)
        yield (bits.T @ bits).astype(np.int64).ravel()


def _count_values(masks: list[np.uint64], batches: Batches) -> Iterator[np.ndarray]:
    for fingerprints in _iter_fingerprint_arrays(batches):
        yield np.concatenate(
            [
                np.bincount(
                    _hash_to_slot(fingerprints & mask), minlength=1 << SLOT_BITS
                )
                for mask in masks
            ]
        )


def _count_incoming_probes(
    partitions: list[BitPartition], distance: int, tile_side: int, batches: Batches
) -> Iterator[np.ndarray]:
    for fingerprints in _iter_fingerprint_arrays(batches):
        incoming_probes = np.zeros((len(partitions), 1 << SLOT_BITS), np.int64)
        thresholds = _compute_thresholds(partitions, distance, tile_side, fingerprints)
        for partition, threshold, slot_counts in zip(
            partitions, thresholds, incoming_probes
        ):
            bucket_keys = fingerprints & partition.mask
            is_hot = partition.bucket_sizes(bucket_keys) > tile_side
            for radius, flips in enumerate(partition.flips[1:], start=1):
                np.add.at(
                    slot_counts,
                    _hash_to_slot(
                        bucket_keys[is_hot & (threshold >= radius), None] ^ flips
                    ),
                    1,
                )
        yield incoming_probes.ravel()


def _compute_thresholds(
    partitions: list[BitPartition],
    distance: int,
    tile_side: int,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return the search thresholds, with one row per partition and one column per fingerprint."""
    thresholds, costs = allocate_thresholds(
        [partition.costs(fingerprints, tile_side) for partition in partitions], distance
    )
    if not np.isfinite(costs).all():
        raise ValueError(
            f"No thresholds of {len(partitions)} partitions cover a distance of {distance} bits"
        )
    return thresholds.T


def _emit_entries_and_probes(
    partitions: list[BitPartition], distance: int, tile_side: int, batches: Batches
) -> Batches:
    """Emit an index entry per fingerprint and partition, plus a probe for each bucket the fingerprint must search."""
    for fingerprints in _iter_fingerprint_arrays(batches):
        for partition, threshold in zip(
            partitions,
            _compute_thresholds(partitions, distance, tile_side, fingerprints),
        ):
            yield _assign_tiles(
                partition,
                tile_side,
                fingerprints & partition.mask,
                fingerprints,
                is_probe=False,
            )
            for radius, flips in enumerate(partition.flips[: threshold.max() + 1]):
                queries = fingerprints[threshold >= radius]
                bucket_keys = ((queries & partition.mask)[:, None] ^ flips).ravel()
                yield _assign_tiles(
                    partition,
                    tile_side,
                    bucket_keys,
                    np.repeat(queries, len(flips)),
                    is_probe=True,
                )


def _assign_tiles(
    partition: BitPartition,
    tile_side: int,
    bucket_keys: np.ndarray,
    fingerprints: np.ndarray,
    is_probe: bool,
) -> pa.RecordBatch:
    """Replicate entries across one row of a bucket's tiles and probes across one column, so each pair shares one tile."""
    num_rows = (partition.bucket_sizes(bucket_keys) // tile_side).astype(np.int64) + 1
    num_columns = (partition.probe_counts(bucket_keys) // tile_side).astype(
        np.int64
    ) + 1
    num_replicas, num_salts = (
        (num_rows, num_columns) if is_probe else (num_columns, num_rows)
    )
    source_idx, replica_idx = expand_counts(num_replicas)
    salt = (_mix_bits(fingerprints[source_idx]) >> 32).view(np.int64) % num_salts[
        source_idx
    ]
    row, column = (replica_idx, salt) if is_probe else (salt, replica_idx)
    tile = (
        _mix_bits(bucket_keys[source_idx] | ~partition.mask).view(np.int64)
        + row * num_columns[source_idx]
        + column
    )
    return pa.record_batch(
        {
            "tile": tile,
            "fingerprint": fingerprints[source_idx].view(np.int64),
            "is_probe": np.full(len(source_idx), is_probe),
        }
    )


def _verify_candidates(shard: pa.Table, distance: int) -> pa.Table:
    shard = shard.sort_by("tile")
    tiles, fingerprints, is_probe = (
        shard[name].to_numpy() for name in ("tile", "fingerprint", "is_probe")
    )
    entries = fingerprints[~is_probe]
    probes = fingerprints[is_probe]
    starts, ends = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
        for side in ("left", "right")
    )
    chunk_starts = (
        np.flatnonzero(np.diff(np.cumsum(ends - starts) // PAIRS_PER_STEP)) + 1
    )

    nodes = roots = np.zeros(0, np.int64)
    for chunk in np.split(np.arange(len(probes)), chunk_starts):
        probe_idx, offsets = expand_counts(ends[chunk] - starts[chunk])
        probe = probes[chunk][probe_idx]
        entry = entries[starts[chunk][probe_idx] + offsets]
        is_match = (np.bitwise_count((probe ^ entry).view(np.uint64)) <= distance) & (
            entry < probe
        )
        nodes, roots = local_components(
            np.append(nodes, probe[is_match]), np.append(roots, entry[is_match])
        )
    return pa.table({"high": nodes[nodes != roots], "low": roots[nodes != roots]})
