"""Tests for content-defined line chunking and chunk deduplication."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobstrata.llm import line_chunks
from jobstrata.llm.frames import stored
from jobstrata.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from jobstrata.llm.queries import line_chunk_dedup
from tests.comparing import plan
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_numbered_documents,
    prose,
    collect_rows,
    read_sample_rows,
)


def reference_chunks(text):
    lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.encode().split()]
    hashes = [xxh64_intdigest(lines[i].encode(), 42) for i in non_blank_indices]
    rolling_hashes = [
        (curr ^ prev << 1 ^ prev >> 63 ^ 1 << 63) % 2**64
        for prev, curr in zip([0, *hashes], hashes)
    ]
    boundaries = [
        non_blank_indices[i]
        for i in range(2, len(non_blank_indices) - 1)
        if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_dedup(texts):
    seen = set()
    for text in texts:
        retained_lines = []
        for chunk in map(tuple, reference_chunks(text)):
            if (
                chunk not in seen
                or sum(bool(line.encode().split()) for line in chunk) < 2
            ):
                retained_lines += chunk
            seen.add(chunk)
        yield "\n".join(retained_lines)


def make_repetitive_texts():
    rng = random.Random(0)
    return [
        "\n".join(rng.choices(["a", "A", "a ", "é b", "", " \r"], k=rng.randrange(30)))
        for _ in range(200)
    ]


def test_dedup_matches_reference(spark):
    texts = make_repetitive_texts()
    assert collect_column(
        remove_repeated_chunks(make_numbered_documents(spark, texts)), "text"
    ) == list(reference_dedup(texts))


def test_dedup_matches_reference_on_sample_data(spark, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir)]
    assert (
        texts
        != collect_column(line_chunk_dedup(spark, sample_dir), "text")
        == list(reference_dedup(texts))
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks,
        "stored",
        lambda hashed_df: stored(hashed_df.withColumn("hash", F.lit(0))),
    )
    texts = make_repetitive_texts()
    assert collect_column(
        remove_repeated_chunks(make_numbered_documents(spark, texts)), "text"
    ) == list(reference_dedup(texts))


def test_detects_duplicate_block_at_any_offset(spark):
    block = prose(99, 400)
    texts = [
        f"{prose(offset, 10 * offset)}\n{block}\n{prose(50 + offset)}"
        for offset in range(1, 9)
    ]
    first, *rest = collect_rows(
        remove_repeated_chunks(make_numbered_documents(spark, texts))
    )
    assert first["text"] == texts[0]
    for offset, row in enumerate(rest, start=2):
        assert 28 <= row["n_lines_removed"] <= 40
        assert row["text"].startswith(prose(offset, 10 * offset)) and row[
            "text"
        ].endswith(prose(50 + offset))


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \t\r\n\r\n"])
def test_duplicate_document_with_blank_lines_becomes_empty(spark, gap):
    texts = [
        prose(n_lines, 10 * n_lines).replace("\n", gap) for n_lines in range(2, 30)
    ]
    texts += [
        f"\n{prose(50 + n_lines, 10 * n_lines)}\n".replace("\n", gap)
        for n_lines in range(2, 30)
    ]
    assert collect_column(
        remove_repeated_chunks(make_numbered_documents(spark, texts * 2)), "text"
    ) == texts + [""] * len(texts)


def test_blank_lines_do_not_affect_dedup(spark):
    block = prose(99, 400)
    texts = [
        f"{prose(offset, 10 * offset)}\n{block}\n{prose(50 + offset)}"
        for offset in range(1, 9)
    ]
    single_spaced = collect_column(
        remove_repeated_chunks(make_numbered_documents(spark, texts)), "text"
    )
    double_spaced = collect_column(
        remove_repeated_chunks(
            make_numbered_documents(
                spark, [text.replace("\n", "\n\n") for text in texts]
            )
        ),
        "text",
    )
    assert double_spaced == [text.replace("\n", "\n\n") for text in single_spaced]
    assert not any(
        line in text for line in block.split("\n")[8:-8] for text in double_spaced[1:]
    )


def test_handles_duplicates_nulls_and_single_lines(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (3, "one line\n"),
        (4, "one line\n"),
        (5, None),
        (None, "a\nb"),
    ]
    deduped_df = remove_repeated_chunks(make_documents(spark, rows))
    assert collect_column(deduped_df, "text") == [
        "a\nb",
        "a\nb",
        "",
        "one line\n",
        "one line\n",
        None,
        "",
    ]


def test_chunking_is_lossless_and_respects_minimum_length(spark):
    text = prose(0, 3_000, per_line=1)
    [chunks] = (
        make_numbered_documents(spark, [text])
        .select(ChunkingConfig(window=4, radius=3).chunks(F.col("text")))
        .first()
    )
    assert "\n".join(chunks) == text
    assert (
        min(chunk.count("\n") + 1 for chunk in chunks) == 4
        and 6 < 3_000 / len(chunks) < 8
    )


def test_final_plan_has_one_document_scan_and_no_python_udfs(spark, sample_dir):
    deduped_df = line_chunk_dedup(spark, sample_dir)
    deduped_df.collect()
    final_plan = plan(deduped_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan parquet [doc_id") == 1 and not re.search(
        "Python|Arrow|Pandas", final_plan
    )
