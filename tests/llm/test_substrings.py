"""Tests for suffix-tree partitioning and substring deduplication, checked against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import suffix_trees
from jobstrata.llm.substrings import remove_repeated_substrings
from jobstrata.llm.suffix_trees import Alphabet, plan_prefix_groups
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_numbered_documents,
    prose,
    collect_rows,
)


def reference_substring_dedup(rows, window):
    def extract_words_and_ngrams(text):
        words = (text or "").split()
        return words, [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram |= dict.fromkeys(extract_words_and_ngrams(text)[1], doc_id)
    for doc_id, text in rows:
        words, ngrams = extract_words_and_ngrams(text)
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def make_overlapping_documents(seed):
    """Generate documents from shared passages with random single-word substitutions.

    Includes duplicate and null IDs. A third of the rows have identical text.
    """
    rng = random.Random(seed)
    passages = [prose(i, rng.randint(5, 150)).split() for i in range(12)] + [
        ["same"] * 40
    ]

    def make_text():
        words = [
            word
            for passage in rng.choices(passages, k=3)
            for word in passage[rng.randrange(4) :]
        ]
        return " ".join(
            f"odd{rng.randrange(40)}" if rng.random() < 0.03 else word for word in words
        )

    rows = [
        (rng.choice([None, *range(-20, 60), 2**62]), make_text()) for _ in range(120)
    ]
    return [
        *rows,
        *rows[:5],
        (70, None),
        (71, ""),
        *((100 + i, rows[0][1]) for i in range(60)),
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes"),
    [(13, 1_000_000), (13, 50), (2, 500), (1, 10_000), (70, 10_000)],
)
def test_removal_matches_brute_force(spark, window, group_suffixes):
    rows = make_overlapping_documents(window)
    deduplicated = remove_repeated_substrings(
        make_documents(spark, rows), window, group_suffixes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").split())
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, window), key=repr
    )


def test_group_size_is_bounded_when_one_shuffle_is_insufficient(spark, monkeypatch):
    original_grow = suffix_trees._grow
    group_suffixes = 400

    def grow_with_size_limit(alphabet, path):
        if len(path) >= 2 * group_suffixes:
            raise MemoryError(f"A group of {len(path)} suffixes")
        return original_grow(alphabet, path)

    monkeypatch.setattr(suffix_trees, "_grow", grow_with_size_limit)
    monkeypatch.setattr(suffix_trees, "MOST_GROUPS", 16)
    rows = [
        *make_overlapping_documents(0)[:30],
        (80, "same " * 300),
        (81, "same " * 300),
    ]
    expected = list(reference_substring_dedup(rows, 13))
    assert (
        sum(n_words - 12 for doc_id, n_words, *_ in expected if doc_id is not None)
        > 16 * group_suffixes
    )
    deduplicated = remove_repeated_substrings(
        make_documents(spark, rows), 13, group_suffixes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.split())
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_path_collisions_are_not_treated_as_duplicates(spark):
    prefix = prose(0, 12)
    rows = [(doc_id, f"{prefix} end{doc_id % 100}") for doc_id in range(200)]
    assert (
        collect_column(
            remove_repeated_substrings(make_documents(spark, rows)), "n_removed"
        )
        == [0] * 100 + [13] * 100
    )


def test_reports_full_repeated_span_with_source(spark):
    shared = prose(0, 200)
    texts = [
        f"a b c {shared} d {shared}",
        f"Dear\tyou,\n{shared}\n\nbye  now\n",
        " ".join(shared.split()[:12]),
    ]
    first, second, short = collect_rows(
        remove_repeated_substrings(make_numbered_documents(spark, texts))
    )
    assert (first["text"], short["text"], first["repeats"]) == (texts[0], texts[2], [])
    assert second["text"] == "Dear\tyou,\nbye  now"
    assert second["repeats"] == [
        {"start": 2, "length": 200, "source": 0, "source_start": 3}
    ]


def test_frequent_words_use_longer_prefixes_to_bound_group_size(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["the", "of", "rare", "words"], [12, 4, 1, 1], k=400))
        for _ in range(100)
    ]
    corpus_df = make_numbered_documents(spark, texts).select(
        F.col("doc_id").alias("doc"), F.col("text").cast("binary")
    )
    alphabet = Alphabet.for_window(13)
    groups = plan_prefix_groups(
        corpus_df, alphabet.leaves, alphabet, group_suffixes=150
    )
    paths = np.concatenate(
        [leaves.path for leaves in alphabet.leaves(corpus_df.toArrow().to_batches())]
    )
    sizes = np.bincount(
        np.searchsorted(groups.borders, paths[~np.isin(paths, groups.crowded)], "right")
    )
    assert len(paths) == 100 * 388 and sizes.max() < 300
    assert len(groups.crowded) == 1
