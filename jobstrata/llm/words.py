"""Column expressions for words. Java's ``\\s`` and Python's ``bytes.split`` use the same six ASCII whitespace characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s\s+|[\t-\r]", " "))
