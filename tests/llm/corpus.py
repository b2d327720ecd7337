"""Helpers for building small synthetic corpora and collecting results."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60, per_line: int = 10) -> str:
    """Generate deterministic random text. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 8)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = (
        (doc_id, text, "en", (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return make_df(spark, DOCUMENT_SCHEMA, full_rows)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id`` with nulls last."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0),
    )


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted by ``doc_id``."""
    return [row[name] for row in collect_rows(df)]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read the rows of a sample table, sorted by ``doc_id``."""
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pylist()
