"""Column expressions for cleaning, comparing and searching text."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
WORD_SEPARATOR = r"[^\p{L}\p{Nd}_]+"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.rlike(text, F.lit(r"\S"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and keep only letters and digits, so that comparisons ignore spacing and punctuation."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def contains_word(text: Column | str, term: Column) -> Column:
    """Check whether the literal ``term`` occurs with no adjacent word character, ignoring ASCII case.

    The pattern starts with the term and runs the lookbehind only after a match, which is much faster than
    testing for a boundary at every position. The lookbehind spans two code units to cover surrogate pairs.
    """
    escaped_term = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    pattern = F.format_string(
        f"(?i)%1$s(?<!{WORD_CHARACTER}{{1,2}}%1$s)(?!{WORD_CHARACTER})", escaped_term
    )
    return F.rlike(text, pattern)


def contains_words(text: Column | str, terms: Sequence[str]) -> list[Column]:
    """Like :func:`contains_word` for multiple terms. When selected together, plain words share one scan of the text.

    Whole words cannot overlap, so a single pattern finds them all. It starts with character classes for the
    first two characters, which rules out nearly every position before the alternation is tried.
    """
    words = [term for term in terms if re.fullmatch("[A-Za-z0-9]{2,}", term)]
    first_chars, second_chars = (
        "".join(word[index] for word in words) for index in (0, 1)
    )
    suffix_pattern = "|".join(f"(?<={word[:2]}){word[2:]}" for word in words)
    pattern = f"(?i)[{first_chars}][{second_chars}](?<!{WORD_CHARACTER}{{1,2}}..)(?:{suffix_pattern})(?!{WORD_CHARACTER})"
    matches = F.lower(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ","))
    return [
        (
            F.find_in_set(F.lit(term.lower()), matches) > 0
            if term in words
            else contains_word(text, F.lit(term))
        )
        for term in terms
    ]


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of the text, for comparing long strings for equality."""
    return F.unhex(F.sha2(text, 256))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
