"""Parse ``>``-quoted text in email and forum messages."""

import re
from itertools import groupby

from xxhash import xxh64_intdigest

MIN_PASSAGE_LENGTH = 12

_QUOTE_PREFIX = re.compile(r"(?:[ \t]{0,3}>)*+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,100}|a écrit|escribió) ?:\s*+$"
)
_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?]) ")


def own_text(raw: bytes | None) -> str | None:
    """Strip quoted text and attribution lines from a message. Messages without quotes are left unchanged."""
    if raw is None:
        return None
    lines = _parse_quote_levels(raw)
    unquoted_text = "\n".join(line for level, line in lines if not level)
    return (
        unquoted_text.strip("\r\n")
        if any(level for level, _ in lines)
        else unquoted_text
    )


def passages(raw: bytes) -> list[tuple[int, int, int]]:
    """Return the quote level, hash and length of each passage in a message. Unquoted passages have level 0.

    Passages are blocks at the same quote level, plus their lines and sentences, with case and whitespace normalised.
    This lets a quote match its original even if it was rewrapped or truncated.
    """
    unique_passages = set()
    for level, block in groupby(_parse_quote_levels(raw), key=lambda line: line[0]):
        lines = [" ".join(line.casefold().split()) for _, line in block]
        block_text = " ".join(filter(None, lines))
        parts = (
            part
            for part in (*lines, *_SENTENCE_BOUNDARY.split(block_text))
            if len(part) >= MIN_PASSAGE_LENGTH
        )
        unique_passages.update(
            (level, xxh64_intdigest(part.encode()) >> 1, len(part))
            for part in (block_text, *parts)
            if part
        )
    return list(unique_passages)


def _parse_quote_levels(raw: bytes) -> list[tuple[int, str]]:
    """Return each line's quote level and unprefixed text, dropping attributions ("Ann wrote:") before a deeper quote."""
    lines, next_level = [], 0
    for raw_line in reversed(raw.decode(errors="replace").split("\n")):
        prefix = _QUOTE_PREFIX.match(raw_line)[0]
        level = prefix.count(">")
        line = raw_line[len(prefix) :]
        if level >= next_level or not _ATTRIBUTION.search(line):
            lines.append((level, line))
        if line.strip():
            next_level = level
    return lines[::-1]
