"""Tests for word offsets and hashes, checked against ``bytes.split``."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobstrata.llm.word_arrays import word_bounds, word_hashes

PARTS = [*"ab é\t\n\v\f\r\x00\x08\x0e\x1f\x85\xa0", "abcdefg", "abcdefgh"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=30).map(
    lambda parts: "".join(parts).encode()
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@DETERMINISTIC_SETTINGS
@given(TEXTS | st.binary())
def test_word_bounds_match_split(text):
    assert [text[start:end] for start, end in zip(*word_bounds(text))] == text.split()


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, max_size=5))
def test_word_hash_is_independent_of_context(texts):
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert hashes.tolist() == [
        word_hashes([word])[0].item() for text in texts for word in text.split()
    ]


@pytest.mark.parametrize(
    "pattern", [b"%d", b"a-long-beginning-%d", b"in-the-middle-%05d-of-a-long-word"]
)
def test_similar_words_hash_uniformly_across_buckets(pattern):
    hashes, _ = word_hashes([pattern % i for i in range(28_000)])
    assert np.bincount(hashes % 28).tolist() == pytest.approx([1_000] * 28, rel=0.15)
