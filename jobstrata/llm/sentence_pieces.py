"""Encode and decode documents with a SentencePiece model, without a shuffle.

The ``sentencepiece`` package loads the model and normalises text. Segmentation uses the streaming Viterbi search in
:mod:`jobstrata.llm.viterbi`, which supports both unigram and BPE models. User-defined symbols get no precedence.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobstrata.llm.frames import get_struct_fields, pack_columns, unpack_columns
from jobstrata.llm.tasks import ROWS_PER_SLICE, make_batch_udf, make_row_udf
from jobstrata.llm.viterbi import UnigramLattice, BpeLattice
from jobstrata.llm.words import to_utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_documents(
    docs: DataFrame, model_file: str | None = None, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``verify``, also add ``round_trip``: whether the ids decode to the text.

    ``model_file`` is loaded on the driver, by default from the ``TOKENIZER_DIR`` directory. Each text is encoded
    independently and without truncation, so document ids and duplicate rows do not affect the result. Null text is
    treated as empty and produces no tokens. As in any SentencePiece encoder, a literal space marker (U+2581) decodes to
    a space. Empty input returns an empty DataFrame. Output columns overwrite existing columns of the same name.
    """
    model = _load_model(model_file)
    encode = partial(
        _encode_batch, PieceEncoder(model), PieceDecoder(model) if verify else None
    )
    result_schema = (
        "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    )
    encoded_df = pack_columns(
        docs, encoded=make_batch_udf(encode, result_schema)(to_utf8_bytes("text"))
    )
    return unpack_columns(encoded_df, **get_struct_fields(encoded_df, "encoded"))


def decode_documents(encoded_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting the column if it exists.

    A null array decodes to null. Control ids are skipped, null and unknown ids decode to the model's unknown marker,
    and invalid UTF-8 bytes decode to the replacement character.
    """
    decode_udf = make_row_udf(PieceDecoder(_load_model(model_file)).decode, "string")
    return unpack_columns(
        pack_columns(
            encoded_df,
            text=decode_udf(
                F.transform("token_ids", lambda token_id: F.nvl(token_id, F.lit(-1)))
            ),
        ),
        "text",
    )


class PieceEncoder:
    """Encode texts as token ids. If no piece crosses a word boundary, each distinct word is segmented once per batch."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        self._ids = _get_text_piece_ids(model)
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._has_bytes = model.is_byte(self._byte_ids[0])
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self.lattice = (
            UnigramLattice(scores) if _is_unigram(model) else BpeLattice(scores)
        )
        self._words_are_apart = not any(
            char != " " == next_char
            for piece in scores
            for char, next_char in pairwise(piece)
        )

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Return each text's token ids. They are gathered lazily because they use more memory than the texts."""
        words, word_offsets = self._words(texts)
        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        token_ids = array("i")
        token_offsets = array("i", [0])
        for pieces in self.lattice.pieces_of_each(
            words.dictionary.take(sort_order).to_numpy(zero_copy_only=False)
        ):
            pieces = list(pieces)
            piece_ids = list(map(self._ids.get, pieces))
            token_ids.extend(
                self._with_fallback(pieces) if None in piece_ids else piece_ids
            )
            token_offsets.append(len(token_ids))
        encoded_words = pa.ListArray.from_arrays(
            np.asarray(token_offsets), np.asarray(token_ids)
        )
        ranks = np.argsort(sort_order)
        word_indices = words.indices.to_numpy()
        return (
            encoded_words.take(ranks[word_indices[start:end]]).values.to_numpy()
            for start, end in pairwise(word_offsets)
        )

    def _words(self, texts: Iterable[str]) -> tuple[pa.DictionaryArray, list[int]]:
        """Return the normalised words, including leading spaces, and the word offsets that delimit each text."""
        word_arrays, word_offsets = [], [0]
        for chunk in batched(texts, ROWS_PER_SLICE):
            normalised = [
                self._model.normalize(text).replace(_SPACE_MARKER, " ").encode()
                for text in chunk
            ]
            content = b"".join(normalised)
            ends = np.cumsum(list(map(len, normalised)))
            is_space = np.frombuffer(content, np.uint8) == ord(" ")
            is_start = np.ones(len(content) + 1, bool)
            is_start[1:-1] = self._words_are_apart and is_space[1:] > is_space[:-1]
            is_start[ends] = True
            starts = np.flatnonzero(is_start).astype(np.int32)
            word_arrays.append(
                pa.StringArray.from_buffers(
                    len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
                )
            )
            word_offsets += (word_offsets[-1] + np.searchsorted(starts, ends)).tolist()
        return (
            pa.chunked_array(word_arrays, pa.string())
            .dictionary_encode()
            .combine_chunks(),
            word_offsets,
        )

    def _with_fallback(self, pieces: list[str]) -> Iterator[int]:
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                yield from map(self._ids.get, run)
            elif self._has_bytes:
                yield from map(self._byte_ids.__getitem__, "".join(run).encode())
            else:
                yield self._model.unk_id()


class PieceDecoder:
    """Decode token ids to text."""

    def __init__(self, model: SentencePieceProcessor):
        self._unknown = model.unk_id()
        self._added_prefix = (
            b" " if model.normalize("a").startswith(_SPACE_MARKER) else b""
        )
        surfaces = [b""] * model.get_piece_size()
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        for piece, token_id in _get_text_piece_ids(model).items():
            surfaces[token_id] = piece.encode()
        for token_id in filter(model.is_byte, range(len(surfaces))):
            surfaces[token_id] = bytes(
                [int(model.id_to_piece(token_id).strip("<>"), 16)]
            )
        self._surfaces = pa.array(surfaces)

    def decode(self, token_ids: np.ndarray | list[int] | None) -> str | None:
        """Decode a single sequence of token ids."""
        if token_ids is None:
            return None
        token_ids = np.asarray(token_ids, np.int64)
        parts = self._surfaces.take(
            np.where(
                (token_ids >= 0) & (token_ids < len(self._surfaces)),
                token_ids,
                self._unknown,
            )
        )
        content = parts.buffers()[2][: parts.total_values_length].to_pybytes()
        return content.removeprefix(self._added_prefix).decode(errors="replace")


def _encode_batch(
    encoder: PieceEncoder, decoder: PieceDecoder | None, batch: pa.Array
) -> Iterator[tuple]:
    def iter_texts() -> Iterator[str]:
        return (text.as_py().decode(errors="replace") for text in batch)

    for token_ids, text in zip(encoder.encode(iter_texts()), iter_texts()):
        yield (
            (token_ids, len(token_ids), decoder.decode(token_ids) == text)
            if decoder
            else (token_ids, len(token_ids))
        )


def _load_model(model_file: str | None) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def _get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its token id, replacing space markers with plain spaces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    token_ids = (
        token_id
        for token_id in range(model.get_piece_size())
        if not any(check(token_id) for check in special_checks)
    )
    return {
        model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
        for token_id in token_ids
    }


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best encoding support, since ``sentencepiece`` does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
