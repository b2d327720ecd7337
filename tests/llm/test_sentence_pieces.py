"""Tests for streaming tokenisation: parity with ``sentencepiece`` and brute force, and lossless round trips."""

import os
import random
from itertools import count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from jobstrata.llm.queries import piece_encoding
from jobstrata.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceEncoder,
    decode_documents,
    encode_documents,
)
from jobstrata.llm.viterbi import UnigramLattice, BpeLattice
from tests.llm.corpus import (
    collect_column,
    make_numbered_documents,
    prose,
    collect_rows,
    read_sample_rows,
)
from tests.tables import make_df

VOCABULARIES = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-6, -1), max_size=25
).map(lambda multi_char_scores: multi_char_scores | {"a": -3, "b": -3, "c": -3})
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@DETERMINISTIC_SETTINGS
@given(VOCABULARIES, st.text("abc", max_size=60))
def test_unigram_lattice_finds_highest_scoring_path(scores, text):
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores[text[start:end]]
                for start in range(end)
                if text[start:end] in scores
            )
        )
    pieces = list(UnigramLattice(scores).pieces(text))
    assert (
        "".join(pieces) == text
        and sum(scores[piece] for piece in pieces) == best_scores[-1]
    )


@DETERMINISTIC_SETTINGS
@given(VOCABULARIES, st.text("aabbc?", max_size=60))
def test_bpe_lattice_matches_greedy_merging(scores, text):
    pieces = list(text)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        _, index = min(merges)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    assert list(BpeLattice(scores).pieces(text)) == pieces


def test_infinite_word_is_tokenised_with_bounded_lookahead(model):
    rng, chars_read = random.Random(0), count()
    lattice = PieceEncoder(model).lattice
    pieces = list(
        islice(lattice.pieces(rng.choice("etaoinshr") for _ in chars_read), 5_000)
    )
    assert next(chars_read) - len("".join(pieces)) <= 3 * lattice.longest


def test_token_ids_match_sentencepiece(model):
    rng = random.Random(0)
    encoder = PieceEncoder(model)
    fragments = [
        *" \n\t.=-é梦😀\x00▁ﬁ1",
        " " * 7,
        "=" * 9,
        *(model.id_to_piece(n) for n in range(259, 32_000, 7)),
    ]
    weights = [200] * 15 + [1] * (len(fragments) - 15)
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(25)))
        for _ in range(2_000)
    ]
    for batch in (texts, [""], []):
        assert [ids.tolist() for ids in encoder.encode(batch)] == [
            model.encode(text) for text in batch
        ]


def test_unigram_path_scores_match_sentencepiece(model):
    # The appended bytes set the model type to unigram, giving a synthetic model with the same vocabulary.
    unigram = SentencePieceProcessor(
        model_proto=model.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    encoder = PieceEncoder(unigram)
    assert type(encoder.lattice) is UnigramLattice
    words = prose(0, 500).split()
    for actual_ids, expected_ids in zip(encoder.encode(words), unigram.encode(words)):
        assert sum(map(model.get_score, actual_ids.tolist())) == sum(
            map(model.get_score, expected_ids)
        )


def test_encode_decode_round_trip(spark):
    texts = [
        "",
        " ",
        "  two  spaces \n",
        "<s> </s> <0x41>",
        "\x00😀 梦\r\n",
        "x" * 20_001,
        prose(0, 30_000),
    ]
    encoded_df = encode_documents(
        make_numbered_documents(spark, [*texts, None, "▁"]), verify=True
    )
    rows = collect_rows(decode_documents(encoded_df.drop("text")))
    assert [row["text"] for row in rows] == [*texts, "", " "]
    assert [row["round_trip"] for row in rows] == [True] * 8 + [False]


def test_invalid_token_ids_decode_to_placeholders(spark, model):
    word_ids = model.encode("word")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 10**6],
        [*word_ids, model.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<int>", enumerate(sequences))
    )
    assert collect_column(decoded_df, "text") == [
        None,
        "",
        "word",
        "word ⁇  ⁇ ",
        "word�",
    ]


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, model):
    expected = model.encode([row["text"] for row in read_sample_rows(sample_dir)])
    assert collect_column(piece_encoding(spark, sample_dir), "token_ids") == expected
