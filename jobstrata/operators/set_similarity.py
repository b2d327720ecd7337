"""Top-k set similarity search by Jaccard similarity, without an all-pairs comparison.

Identical sets are deduplicated before the search. Candidates come from MinHash LSH banding (Broder, 1997; Indyk and
Motwani, 1998) and are then scored exactly. Two sets of similarity ``s`` collide in a band with probability
``s ** width``, regardless of their sizes.

The search has three levels. Wide bands produce small buckets and find the close neighbours. Only sets that still have
too few neighbours are queried with narrower bands, down to the width that covers matches at the threshold.

The number of candidate pairs is quadratic in bucket size, so the task that scores them emits only each set's top k
instead of shuffling them all. This pruning is lossless: a match outside a bucket's top k cannot be in the global top k.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.operators.ranking import top_n_per_group
from jobstrata.operators.salting import fits_broadcast, lookup
from jobstrata.session import shuffle_partitions
from jobstrata.storage.workspace import materialise

# Band width at each search level, as a multiple of the narrowest width.
LEVELS = (4, 2, 1)
# Target per-band collision probability for a pair at the level's similarity threshold.
AGREEMENT = 1 / 8
MAX_LAST_BAND_WIDTH = 6
# Buckets with more sets than this are split into square tiles and distributed across tasks. Each split replicates
# the bucket's sets again, so tiles are as large as a task can compare in seconds.
TILE_SIZE = 20_000
# Tiles are compared in chunks whose matrices have roughly this many cells.
STRIP_CELLS = 1 << 21


def nearest_sets(
    sets: DataFrame,
    count: int,
    threshold: float,
    miss_chance: float = 0.005,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return up to ``count`` rows per ``id``: ``place``, ``neighbour`` and a ``similarity`` of at least ``threshold``.

    ``sets`` must have a unique ``id`` and sorted, distinct, non-empty ``members``. Similarities are exact. The false
    negative probability for a true neighbour is at most ``miss_chance``, regardless of the size or number of sets.
    """
    if not 0 < threshold <= 1 or not 0 < miss_chance < 1:
        raise ValueError(
            "The threshold and the chance of a miss must lie between 0 and 1"
        )
    # Keep one extra result for the self-match, which is removed at the end.
    top_k = count + 1
    num_partitions = shuffle_partitions(sets.sparkSession)
    sets = materialise(sets)
    # Assign set_id in order of each set's smallest id, so that breaking ties by set_id agrees with breaking them by id.
    distinct_sets = materialise(
        top_n_per_group(sets, ["members"], ["id"], top_k)
        .groupBy("members")
        .agg(F.sort_array(F.collect_list("id")).alias("holders"))
        .filter(F.size("holders") > 0)
        .repartitionByRange(num_partitions, "holders")
        .sortWithinPartitions("holders")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    weighted = distinct_sets.select(
        "set_id", "members", F.size("holders").alias("copies")
    )
    min_width = min(
        range(1, MAX_LAST_BAND_WIDTH + 1),
        key=lambda width: abs(threshold**width - AGREEMENT),
    )
    bands = (
        math.ceil(math.log(miss_chance) / math.log(1 - threshold**min_width))
        if threshold < 1
        else 1
    )

    order = [F.desc("similarity"), "other"]
    has_top_k = (
        F.sum("copies").over(Window.partitionBy("set_id").orderBy(*order)) >= top_k
    )
    best = weighted.select(
        "set_id",
        F.col("set_id").alias("other"),
        "copies",
        F.lit(1.0).alias("similarity"),
    )
    previous_threshold = 1.0
    for level in LEVELS:
        # Each remaining query set has a cutoff ("bar"): its k-th best similarity, or the threshold if it has none yet.
        kth_scores = best.select(
            "set_id", F.when(has_top_k, F.col("similarity")).alias("last")
        )
        kth_scores = kth_scores.groupBy("set_id").agg(F.max("last").alias("last"))
        queries = kth_scores.filter(
            F.col("last").isNull() | (F.col("last") < previous_threshold)
        )
        cutoffs = queries.select(
            "set_id", F.coalesce("last", F.lit(threshold)).alias("bar")
        )
        tiles = _assign_tiles(
            weighted.join(cutoffs.hint("merge"), "set_id", "left"),
            bands,
            level * min_width,
            tile_side,
        )
        candidates = (
            best.union(_match_within_tiles(tiles, top_k))
            .repartition(num_partitions, "set_id")
            .distinct()
        )
        best = materialise(
            top_n_per_group(candidates, ["set_id"], order, top_k).drop("place")
        )
        previous_threshold = threshold ** (1 / level)

    pairs = lookup(
        best,
        distinct_sets.select(F.col("set_id").alias("other"), "holders"),
        ["other"],
        spread_by="set_id",
    )
    neighbours = pairs.select(
        "set_id", F.explode("holders").alias("neighbour"), "similarity"
    )
    nearest = top_n_per_group(
        neighbours, ["set_id"], [F.desc("similarity"), "neighbour"], top_k
    )
    match = F.struct((-F.col("similarity")).alias("rank"), "neighbour", "similarity")
    ranked = nearest.groupBy("set_id").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    joined = lookup(
        sets,
        distinct_sets.select("set_id", "members").join(ranked, "set_id"),
        ["members"],
        spread_by="id",
    )
    non_self_matches = F.slice(
        F.filter("matches", lambda other: other["neighbour"] != F.col("id")), 1, count
    )
    exploded = joined.select(
        "id", F.posexplode(non_self_matches).alias("index", "match")
    )
    return exploded.select(
        "id", (F.col("index") + 1).alias("place"), "match.neighbour", "match.similarity"
    )


def _assign_tiles(sets: DataFrame, bands: int, width: int, tile_side: int) -> DataFrame:
    """Return one row per set and ``tile`` in which it is a query (has a ``bar``), a candidate (``offered``), or both.

    Each LSH bucket is one tile unless it is oversized. An oversized bucket is split into a grid, in which a set is
    replicated across one row as a query and down one column as a candidate.
    """

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    "hashes",
                    lambda member: F.xxhash64(member.bitwiseXOR(band * width + row)),
                )
            )

        return F.xxhash64(*map(minhash, range(width)))

    hashed = sets.withColumn(
        "hashes", F.transform("members", lambda member: F.xxhash64(member))
    )
    buckets = F.transform(F.sequence(F.lit(1), F.lit(bands)), hash_band)
    signatures = materialise(hashed.withColumn("buckets", buckets))
    bucketed = signatures.select(
        "set_id", "members", "copies", "bar", F.explode("buckets").alias("bucket")
    )
    rows, cols = (F.ceil(F.count(name) / tile_side) for name in ("bar", "set_id"))
    oversized = materialise(
        bucketed.groupBy("bucket")
        .agg(rows.alias("rows"), cols.alias("cols"))
        .filter("cols > 1")
    )
    bucketed = bucketed.join(
        oversized.hint("broadcast" if fits_broadcast(oversized) else "merge"),
        "bucket",
        "left",
    )

    query_row, candidate_col = (
        F.pmod(F.xxhash64("set_id"), F.col(name)) for name in ("rows", "cols")
    )
    all_rows, all_cols = (
        F.sequence(F.lit(0), F.col(name) - 1) for name in ("rows", "cols")
    )
    return (
        bucketed.fillna(1, ["rows", "cols"])
        .filter("rows > 0")
        .withColumn("row", F.explode(all_rows))
        .withColumn("bar", F.when(F.col("row") == query_row, F.col("bar")))
        .withColumn(
            "col",
            F.explode(
                F.when(F.col("bar").isNull(), F.array(candidate_col)).otherwise(
                    all_cols
                )
            ),
        )
        .withColumns(
            {
                "tile": F.xxhash64("bucket", "row", "col"),
                "offered": F.col("col") == candidate_col,
            }
        )
        .select("tile", "set_id", "members", "copies", "bar", "offered")
    )


def _match_within_tiles(tiles: DataFrame, top_k: int) -> DataFrame:
    """Return each query set's ``top_k`` most similar ``other`` sets per tile that meet its cutoff (``bar``)."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_best_matches(batch, top_k) for batch in _rebatch_by_tile(batches))

    partitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        match_partition, "set_id long, other long, copies int, similarity double"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that contain only complete tiles. The input must be sorted by ``tile``."""
    buffered = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (
            buffered and buffered[0]["tile"][0].as_py() != tiles[-1]
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _best_matches(sets: pa.Table, top_k: int) -> pa.RecordBatch:
    """Compute :func:`_match_within_tiles` output for a batch of complete tiles. Ties go to the smaller ``set_id``."""
    sets = sets.sort_by([("tile", "ascending"), ("set_id", "ascending")])
    tile, set_id, copies, cutoff, is_candidate = (
        sets[name].to_numpy() for name in ("tile", "set_id", "copies", "bar", "offered")
    )
    members = sets["members"].combine_chunks()
    sizes = members.value_lengths().to_numpy()
    codes = (
        members.flatten()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.intp)
    )

    def select_sets(mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the selected sets' row indices and member offsets, and each member's set index and dictionary code."""
        rows = np.flatnonzero(mask)
        set_indices = np.repeat(np.arange(len(rows)), sizes[rows])
        return (
            rows,
            np.r_[0, np.cumsum(sizes[rows])],
            set_indices,
            codes[np.repeat(mask, sizes)],
        )

    queries, query_offsets, query_indices, query_codes = select_sets(~np.isnan(cutoff))
    candidates, candidate_offsets, candidate_indices, candidate_codes = select_sets(
        is_candidate
    )
    tile_ids, tile_starts = np.unique(tile[queries], return_index=True)
    lows, highs = (
        np.searchsorted(tile[candidates], tile_ids, side) for side in ("left", "right")
    )
    spans = np.c_[
        tile_starts, np.searchsorted(tile[queries], tile_ids, "right"), lows, highs
    ]
    has_pairs = (highs > lows) & np.isin(tile_ids, tile[1:][tile[1:] == tile[:-1]])

    slots = np.zeros(len(codes), np.intp)
    top_indices = np.zeros((len(queries), top_k), np.intp)
    scores = np.zeros((len(queries), top_k))
    for first, end, low, high in spans[has_pairs].tolist():
        candidate_slice = slice(candidate_offsets[low], candidate_offsets[high])
        members_per_chunk = STRIP_CELLS // (high - low + end - first)
        stop = first
        while stop < end:
            start = stop
            stop = bisect_left(
                query_offsets, query_offsets[stop] + members_per_chunk, stop + 1, end
            )
            # Multiplying the incidence matrices gives intersection sizes. Slot 0 collects members that no query has.
            query_slice = slice(query_offsets[start], query_offsets[stop])
            chunk_codes = np.unique(query_codes[query_slice])
            slots[chunk_codes] = np.arange(1, len(chunk_codes) + 1)
            query_matrix = np.zeros((stop - start, len(chunk_codes) + 1), np.float32)
            candidate_matrix = np.zeros((len(chunk_codes) + 1, high - low), np.float32)
            query_matrix[
                query_indices[query_slice] - start, slots[query_codes[query_slice]]
            ] = 1
            candidate_matrix[
                slots[candidate_codes[candidate_slice]],
                candidate_indices[candidate_slice] - low,
            ] = 1
            slots[chunk_codes] = 0
            intersection = query_matrix @ candidate_matrix
            similarity = intersection / (
                sizes[queries[start:stop], None]
                + sizes[candidates[low:high]]
                - intersection
            )
            chunk_rows = np.arange(stop - start)
            for rank in range(min(top_k, high - low)):
                best = similarity.argmax(axis=1)
                top_indices[start:stop, rank], scores[start:stop, rank] = (
                    low + best,
                    similarity[chunk_rows, best],
                )
                similarity[chunk_rows, best] = 0

    is_match = scores >= cutoff[queries, None]
    query = queries[is_match.nonzero()[0]]
    other = candidates[top_indices[is_match]]
    matches = {
        "set_id": set_id[query],
        "other": set_id[other],
        "copies": copies[other],
        "similarity": scores[is_match],
    }
    return pa.record_batch(matches).filter(query != other)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
