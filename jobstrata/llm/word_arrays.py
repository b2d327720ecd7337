"""Vectorised word splitting and hashing for UTF-8 text, which avoids creating a Python object per word."""

import numpy as np

from jobstrata.llm.tasks import expand_counts

_PIECE_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the words that ``bytes.split`` would produce."""
    padded = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (padded == ord(" ")) | (padded >= ord("\t")) & (padded <= ord("\r"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of every word in input order, and the word count of each text.

    A word's hash is the sum of the hashes of its eight-byte pieces, each mixed with the number of bytes remaining.
    """
    joined = b" ".join([*texts, b" " * _PIECE_BYTES])
    starts, ends = word_bounds(joined)
    hashes = _piece_hashes(joined, starts, ends)
    long_words = np.flatnonzero(ends - starts > _PIECE_BYTES)
    long_word_idx, piece_idx = expand_counts(
        (ends[long_words] - starts[long_words] - 1) // _PIECE_BYTES
    )
    word_idx = long_words[long_word_idx]
    np.add.at(
        hashes,
        word_idx,
        _piece_hashes(
            joined, starts[word_idx] + (piece_idx + 1) * _PIECE_BYTES, ends[word_idx]
        ),
    )
    cumulative_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    return hashes, np.diff(cumulative_counts, prepend=0)


def _piece_hashes(text: bytes, starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Hash the piece at each start offset, shifting out any bytes past the end of the word."""
    remaining_bytes = (word_ends - starts).view(np.uint64)
    pieces = np.ndarray(len(text) - _PIECE_BYTES + 1, "<u8", text, strides=1)[starts]
    pieces <<= 8 * (_PIECE_BYTES - np.minimum(remaining_bytes, _PIECE_BYTES))
    mixed = (pieces ^ pieces >> 32) * _HASH_MULTIPLIER + remaining_bytes
    return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIER >> 32).astype(np.uint32)
