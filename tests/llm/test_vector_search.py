"""Tests for top-k search over a vector approximation file (VA-file), checked against brute force."""

import math
import random

import pytest

from jobstrata.llm import vector_search
from jobstrata.llm.frames import stored
from jobstrata.llm.vector_search import exact_top_k, quantize_embeddings
from jobstrata.operators.salting import lookup
from tests.tables import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(math.prod, zip(vectors[query_id], vector))), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


def search(spark, vectors, query_ids, k, **options):
    df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    return sorted(
        map(
            tuple,
            exact_top_k(
                df, df.filter(df.vec_id.isin(*query_ids)), k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("cells", "block_components", "reach"),
    [
        (256, 1 << 20, 100),
        (3, 700, 3),
        (16, 2_000, 10**8),
        (256, 80, 1),
        (8, 300, 10**5),
    ],
)
def test_results_are_exact_with_duplicates_ties_and_ragged_vectors(
    spark, cells, block_components, reach
):
    rng = random.Random(cells)
    embeddings = [[rng.randint(-reach, reach) for _ in range(8)] for _ in range(400)]
    embeddings += [embeddings[0]] * 200 + [[0] * 8, [], [reach], [-1] * 11]
    vectors = dict(zip(rng.sample(range(-500, 500), len(embeddings)), embeddings))
    query_ids = [*list(vectors)[::20], *list(vectors)[-3:]]
    actual = search(
        spark, vectors, query_ids, 5, cells=cells, block_components=block_components
    )
    assert actual == sorted(brute_force_top_k(vectors, query_ids, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, count):
    vectors = {vec_id: [vec_id, 1] for vec_id in range(count)}
    assert search(spark, vectors, [0], 5) == list(
        brute_force_top_k(vectors, [0][:count], 5)
    )


def test_exact_rescoring_reads_few_vectors(spark, monkeypatch):
    lookup_counts = []

    def spy_lookup(df, *args, **kwargs):
        lookup_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(vector_search, "lookup", spy_lookup)
    rng = random.Random(0)
    vectors = {
        vec_id: [round(rng.gauss(0, 30)) for _ in range(32)] for vec_id in range(5_000)
    }
    assert search(spark, vectors, range(10), 5) == list(
        brute_force_top_k(vectors, range(10), 5)
    )
    assert sum(lookup_counts) < 10 * 20


def test_candidates_are_pruned_using_bounds_from_earlier_blocks(spark, monkeypatch):
    candidate_counts = []

    def spy_stored(df):
        df = stored(df)
        candidate_counts.append(df.count() if "high" in df.columns else 0)
        return df

    monkeypatch.setattr(vector_search, "stored", spy_stored)
    rng, n_blocks = random.Random(0), 200
    vectors = {
        vec_id: [round(rng.gauss(0, 30)) for _ in range(8)]
        for vec_id in range(20 * n_blocks)
    }
    assert search(spark, vectors, range(10), 5, block_components=20 * 8) == list(
        brute_force_top_k(vectors, range(10), 5)
    )
    assert max(candidate_counts) < 10 * 5 * n_blocks / 10


def test_invalid_embeddings_are_dropped(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    rows = [*enumerate(embeddings), (0, embeddings[0]), (0, [0.25]), (None, [1.0])]
    input_df = make_df(
        spark,
        "vec_id long, embedding array<float>, vector string",
        [(*row, "clashes") for row in rows],
    )
    assert dict(quantize_embeddings(input_df).collect()) == {0: [128, -1], 5: []}


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(Exception, match="smaller scale"):
        search(spark, {0: [2**40], 1: [2**40]}, [0], 1)
