"""Exact top-k inner product search with a vector-approximation file (VA-file; Weber, Schek and Blott, VLDB 1998).

The VA-file stores only the quantization cell index of each component. Scanning it gives a lower and upper bound on each
score, which prunes nearly all vectors. The remaining candidates are scored exactly in descending order of their upper
bound (the paper's ascending distance lower bound), until no unscored candidate can outrank the k-th result.

VA-file blocks are cogrouped with query blocks, so neither side is collected or broadcast. The file is scanned in rounds
of increasing size, and each query carries its guaranteed score into the next round as a pruning threshold. The number
of candidates per query therefore grows logarithmically with the number of blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobstrata.llm.frames import stored
from jobstrata.llm.tasks import expand_counts
from jobstrata.operators.salting import lookup
from jobstrata.session import create_empty_df, shuffle_partitions

COMPONENTS_PER_BLOCK = 1 << 20
MIN_QUERIES_PER_BLOCK = 256
BOUNDS_PER_STEP = 1 << 20
SCAN_GROWTH = READ_GROWTH = 8

_APPROXIMATION_SCHEMA = (
    "ids array<long>, cells binary, lows array<long>, highs array<long>"
)
_BOUNDS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "low", "high"], pa.int64())
)
_MIN_SCORE = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, mapping each ``embedding`` component ``x`` to ``floor(x * scale)``.

    Rows with a null id or embedding, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    cells: int = 256,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest-scoring vectors per query.

    Both inputs must match the output of :func:`quantize_embeddings` and are read multiple times. A query never matches
    its own id. Ties go to the smaller id. Shorter vectors are treated as zero-padded. If either input is empty, so is
    the result. Scores must fit in 61 bits. ``cells``, at most 256 per dimension, only affects how many vectors are
    scored exactly.
    """
    if k < 1 or not 1 <= cells <= 256:
        raise ValueError("Ask for at least one result, and for 1 to 256 cells")
    # Only the first k duplicates of a vector can reach the top k. Keep one more in case the query is among them.
    eligible_vectors = _rank_per_key(vectors, "vector", F.col("vec_id"), k + 1).drop(
        "rank"
    )
    unscored = _scan(
        eligible_vectors, _size(vectors), queries, k, cells, block_components
    )
    unscored = stored(
        _rank_per_key(unscored, "query_id", _sort_key("high")).withColumnRenamed(
            "rank", "turn"
        )
    )

    query_vectors = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
    top_k, read_limit = None, 2 * k
    while top_k is None or not unscored.isEmpty():
        candidate_vectors = lookup(
            unscored.where(F.col("turn") <= read_limit),
            vectors,
            ["vec_id"],
            spread_by="query_id",
        )
        scored = candidate_vectors.join(query_vectors, "query_id").select(
            "query_id", "vec_id", score.alias("score")
        )
        merged_scores = (
            scored if top_k is None else scored.unionByName(top_k.drop("rank"))
        )
        top_k = stored(_rank_per_key(merged_scores, "query_id", _sort_key("score"), k))
        unscored = stored(
            _prune_candidates(
                unscored.where(F.col("turn") > read_limit), top_k, "score", k
            )
        )
        read_limit *= READ_GROWTH
    return top_k.select("query_id", "rank", "vec_id", "score")


def build_approximation_file(
    vectors: DataFrame, n_blocks: int, cells: int
) -> DataFrame:
    """Build the VA-file: one row per ``block`` with its vector ``ids``, a byte per component, and each cell's min and max.

    Each block has its own equal-frequency grid, so no separate fitting pass is needed.
    """
    grouped = vectors.select(
        _assign_block(n_blocks).alias("block"), "vec_id", "vector"
    ).groupBy("block")
    return grouped.applyInArrow(
        lambda table: _quantize_block(table, cells),
        f"block long, {_APPROXIMATION_SCHEMA}",
    )


def _size(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the total component count with all vectors padded to the maximum length."""
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, count * (max_length or 1)


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_block_ids(block_range: range) -> Column:
    return F.explode(
        F.sequence(F.lit(block_range[0]).cast("long"), F.lit(block_range[-1]))
    )


def _scan(
    vectors: DataFrame,
    size: tuple[int, int],
    queries: DataFrame,
    k: int,
    cells: int,
    block_components: int,
) -> DataFrame:
    """Scan the VA-file and return each query's candidate vectors with their ``low`` and ``high`` score bounds."""
    n_blocks = size[1] // block_components + 1
    n_queries, query_components = _size(queries)
    blocks_for_parallelism = min(
        shuffle_partitions(queries.sparkSession) // n_blocks,
        n_queries // MIN_QUERIES_PER_BLOCK,
    )
    n_query_blocks = max(
        query_components // block_components + 1, blocks_for_parallelism
    )

    va_file = stored(build_approximation_file(vectors, n_blocks, cells)).withColumn(
        "query_block", _explode_block_ids(range(n_query_blocks))
    )
    query_vectors = queries.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        _assign_block(n_query_blocks).alias("query_block"),
    )
    schema = from_arrow_schema(_BOUNDS_SCHEMA)
    bounds = create_empty_df(queries.sparkSession, schema)
    block_range = range(min(SCAN_GROWTH, n_blocks))
    while True:
        top_k = _rank_per_key(bounds, "query_id", _sort_key("low"), k)
        candidates = _prune_candidates(bounds, top_k, "low", k)
        if not block_range:
            return candidates
        thresholds = top_k.where(F.col("rank") == k).select(
            "query_id", F.col("low").alias("bar")
        )
        round_queries = query_vectors.join(thresholds, "query_id", "left").withColumn(
            "block", _explode_block_ids(block_range)
        )
        round_blocks = va_file.where(
            F.col("block").between(block_range[0], block_range[-1])
        )
        cogrouped = round_blocks.groupBy("block", "query_block").cogroup(
            round_queries.groupBy("block", "query_block")
        )
        new_bounds = cogrouped.applyInArrow(
            lambda block, query_block: pa.Table.from_batches(
                _compute_score_bounds(block, query_block, k), _BOUNDS_SCHEMA
            ),
            schema,
        )
        bounds = stored(candidates.unionByName(new_bounds))
        block_range = range(
            block_range.stop, min(block_range.stop * SCAN_GROWTH, n_blocks)
        )


def _sort_key(score: str) -> Column:
    """Return an ascending sort key that puts the highest ``score`` first and breaks ties by ``vec_id``."""
    return F.struct((-F.col(score)).alias("distance"), "vec_id")


def _rank_per_key(
    df: DataFrame, key: str, order_by: Column, max_rank: int | None = None
) -> DataFrame:
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked if max_rank is None else ranked.where(F.col("rank") <= max_rank)


def _prune_candidates(
    candidates: DataFrame, top_k: DataFrame, score: str, k: int
) -> DataFrame:
    """Drop candidates whose ``high`` bound ranks below the ``score`` of their query's k-th result, if there is one."""
    thresholds = top_k.where(F.col("rank") == k).select(
        "query_id", _sort_key(score).alias("bar")
    )
    meets_threshold = F.isnull("bar") | (_sort_key("high") <= F.col("bar"))
    return (
        candidates.join(thresholds, "query_id", "left")
        .where(meets_threshold)
        .drop("bar")
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[expand_counts(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _quantize_block(table: pa.Table, cells: int) -> pa.Table:
    table = table.sort_by("vec_id")
    dimensions = _to_matrix(table["vector"]).T
    codes = np.zeros(dimensions.shape, np.uint8)
    lows, highs = np.zeros((2, len(dimensions), cells), np.int64)
    for values, code, low, high in zip(dimensions, codes, lows, highs):
        code[:] = np.searchsorted(np.sort(values), values) * cells // len(values)
        low[code] = high[code] = values
        np.minimum.at(low, code, values)
        np.maximum.at(high, code, values)
    block = {
        "block": table["block"][0].as_py(),
        "ids": table["vec_id"].to_numpy(),
        "cells": codes.tobytes(),
    }
    return pa.Table.from_pylist(
        [block | {"lows": lows.ravel(), "highs": highs.ravel()}]
    )


def _compute_score_bounds(
    block: pa.Table, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Compute upper bounds for all scores, and lower bounds only for those that reach the query's threshold (``bar``)."""
    if not len(block) or not len(queries):
        return
    vec_ids = pc.list_flatten(block["ids"]).to_numpy()
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["bar"].fill_null(_MIN_SCORE).to_numpy()
    edges, low_factors, high_factors = _build_bound_factors(block, queries["vector"])

    n_batches = min(
        math.ceil(len(queries) * len(vec_ids) / BOUNDS_PER_STEP), len(queries)
    )
    for batch in np.array_split(np.arange(len(queries)), n_batches):
        high = high_factors[batch] @ edges.T
        threshold = np.maximum(
            thresholds[batch],
            _top_k_lower_bound(edges, low_factors[batch], high, k + 1),
        )[:, None]
        candidate_idx = np.flatnonzero(
            (high >= threshold.astype(high.dtype)).any(axis=0)
        )
        low = (low_factors[batch] @ edges[candidate_idx].T).astype(np.int64)
        high = high[:, candidate_idx].astype(np.int64)
        is_self_match = query_ids[batch, None] == vec_ids[candidate_idx]
        query_idx, vec_idx = pairs = np.nonzero(
            _candidate_mask(low, high, is_self_match, k) & (high >= threshold)
        )
        yield pa.record_batch(
            [
                query_ids[batch][query_idx],
                vec_ids[candidate_idx][vec_idx],
                low[pairs],
                high[pairs],
            ],
            _BOUNDS_SCHEMA,
        )


def _build_bound_factors(block: pa.Table, queries: pa.ChunkedArray) -> list[np.ndarray]:
    """Return each vector's cell edges and the two query matrices that multiply them into lower and upper bounds."""
    vec_ids, lows, highs = (
        pc.list_flatten(block[name]).to_numpy() for name in ("ids", "lows", "highs")
    )
    codes = np.frombuffer(block["cells"][0].as_py(), np.uint8).reshape(-1, len(vec_ids))
    lows, highs = (
        np.take_along_axis(edges.reshape(len(codes), -1), codes, axis=1).T
        for edges in (lows, highs)
    )
    query_matrix = _to_matrix(queries, len(codes))[:, : len(codes)]

    max_abs_score = np.abs(query_matrix, dtype=float).sum(axis=1).max() * max(
        -float(lows.min()), float(highs.max())
    )
    if max_abs_score >= 2**61:
        raise OverflowError(
            "Inner products of these vectors may not fit in a long; use a smaller scale"
        )
    # Float matrix multiplication is much faster, and is exact for integers in these ranges.
    dtype = (
        np.float32
        if max_abs_score < 2**23
        else np.float64 if max_abs_score < 2**52 else np.int64
    )
    positive = np.maximum(query_matrix, 0)
    negative = np.minimum(query_matrix, 0)
    matrix_pairs = ((lows, highs), (positive, negative), (negative, positive))
    return [np.ascontiguousarray(np.hstack(pair), dtype) for pair in matrix_pairs]


def _top_k_lower_bound(
    edges: np.ndarray, low_factors: np.ndarray, high: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score, using the top vector by ``high`` in each of ``k`` slices."""
    if len(edges) < k:
        return np.full(len(high), _MIN_SCORE)
    slice_size = len(edges) // k
    top_idx = high[:, : k * slice_size].reshape(-1, k, slice_size).argmax(
        axis=2
    ) + slice_size * np.arange(k)
    return np.partition(low_factors @ edges[np.unique(top_idx)].T, -k, axis=1)[
        :, -k
    ].astype(np.int64)


def _candidate_mask(
    low: np.ndarray, high: np.ndarray, is_self_match: np.ndarray, k: int
) -> np.ndarray:
    """Return a per-query mask of the vectors that can still reach the top ``k``. Vectors must be sorted by id."""
    if low.shape[1] <= k:
        return ~is_self_match
    low = np.where(is_self_match, _MIN_SCORE, low)
    threshold = np.partition(low, -k, axis=1)[:, [-k]]
    meets_threshold = low >= threshold
    wins_tiebreak = (
        np.cumsum(meets_threshold, axis=1, dtype=np.int32) - meets_threshold < k
    )
    return ((high > threshold) | (high == threshold) & wins_tiebreak) & ~is_self_match
