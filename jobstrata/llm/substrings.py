"""Cross-document substring deduplication: remove passages found in an earlier document, at any word offset.

Deep nodes of the corpus suffix tree map each word window to a candidate first occurrence. Candidates are verified
against the actual words, one source page at a time, and merged into maximal repeats.
"""

import re
from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.frames import get_struct_fields, pack_columns, stored, unpack_columns
from jobstrata.llm.suffix_trees import find_deep_leaves
from jobstrata.llm.tasks import make_row_udf
from jobstrata.llm.word_arrays import word_bounds
from jobstrata.llm.words import to_utf8_bytes
from jobstrata.operators.salting import lookup, with_group_totals

# A page's window offsets are stored as a bitmask in a single long.
WORDS_PER_PAGE = 64

_REPEAT_SCHEMA = "start int, length int, source long, source_start int"
_VERIFIED_SCHEMA = f"runs array<struct<{_REPEAT_SCHEMA}>>, strays array<struct<words binary, starts array<int>>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 13, group_suffixes: int = 1_000_000
) -> DataFrame:
    """Return every row with deduplicated ``text``, the original ``n_words``, ``n_removed`` and the maximal ``repeats``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    All windows are matched against the original input. Retained words keep their trailing whitespace. Each repeat has
    a ``start`` and ``length`` in words, plus the ``source`` document and ``source_start`` of its first occurrence.
    Memory per task is about 100 bytes times ``group_suffixes``.

    Null, empty and short texts are unchanged. Repeats within a document or between rows with the same id are kept.
    Rows with a null id are neither cleaned nor used as a source. Empty input gives empty output. Output columns
    overwrite existing columns of the same name.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc"), to_utf8_bytes("text").alias("text")
    ).filter("doc IS NOT NULL")
    verified = stored(
        _verify_matches(texts, find_deep_leaves(texts, window, group_suffixes), window)
    )
    confirmed_runs = verified.select("doc", F.inline("runs"))
    runs = confirmed_runs.unionByName(
        _resolve_hash_collisions(verified.select("doc", F.inline("strays")), window)
    ).filter("source < doc.doc")
    run_struct = F.struct("start", "length", "source", "source_start")
    runs_by_doc = runs.groupBy("doc").agg(F.collect_set(run_struct).alias("runs"))

    remove_runs_udf = make_row_udf(
        partial(_remove_repeated_runs, window),
        f"text binary, n_words long, n_removed long, repeats array<struct<{_REPEAT_SCHEMA}>>",
    )
    packed = pack_columns(
        docs,
        doc=F.struct(
            doc_id.alias("doc"), F.xxhash64(to_utf8_bytes("text")).alias("text_hash")
        ),
    )
    cleaned = packed.join(runs_by_doc.hint("merge"), "doc", "left").withColumn(
        "cut", remove_runs_udf(to_utf8_bytes("row.text"), "runs")
    )
    result_columns = get_struct_fields(cleaned, "cut")
    return unpack_columns(
        cleaned,
        **result_columns
        | {"text": F.coalesce(result_columns["text"].cast("string"), "row.text")},
    )


def _verify_matches(texts: DataFrame, leaves: DataFrame, window: int) -> DataFrame:
    """Split each text's candidates into exact matches of their source (``runs``) and hash collisions (``strays``)."""
    page = F.expr(f"int(source_start div {WORDS_PER_PAGE})")
    shift = F.col("start") - F.col("source_start")
    candidates = stored(
        leaves.groupBy("doc", "source", page.alias("page"), shift.alias("shift"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, source_start % {WORDS_PER_PAGE}))").alias(
                "windows"
            )
        )
        .groupBy("doc", "source", "page", "windows")
        .agg(F.collect_list("shift").alias("shifts"))
    )
    required_pages = candidates.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set("page").alias("pages")
    )
    read_pages_udf = make_row_udf(
        partial(_read_pages, window), "array<struct<page int, words binary>>"
    )
    pages = texts.join(required_pages.hint("merge"), "doc").select(
        "doc", read_pages_udf("text", "pages").alias("pages")
    )
    pages = pages.select(F.col("doc").alias("source"), F.inline("pages")).distinct()

    candidate_struct = F.struct("source", "shifts", "page", "windows", "words")
    candidates_by_doc = (
        lookup(candidates, pages, ["source", "page"], "doc")
        .groupBy("doc")
        .agg(F.collect_list(candidate_struct).alias("ties"))
    )
    compare_udf = make_row_udf(partial(_compare_windows, window), _VERIFIED_SCHEMA)
    compared = texts.join(candidates_by_doc.hint("merge"), "doc").select(
        F.struct("doc", F.xxhash64("text").alias("text_hash")).alias("doc"),
        compare_udf("text", "ties").alias("checked"),
    )
    return compared.select("doc", "checked.*")


def _resolve_hash_collisions(collisions: DataFrame, window: int) -> DataFrame:
    """Group colliding windows by words: they differ from their node's first leaf, so can only match each other."""
    position = F.struct(
        F.col("doc.doc").alias("source"), F.array_min("starts").alias("source_start")
    )
    with_first_occurrence = with_group_totals(
        collisions, ["words"], "doc", first=(F.min, position)
    )
    return with_first_occurrence.select(
        "doc",
        F.explode("starts").alias("start"),
        F.lit(window).alias("length"),
        "first.*",
    )


def _read_pages(window: int, text: bytes, pages: list[int]) -> list[tuple[int, bytes]]:
    words = text.split()
    return [
        (
            page,
            b" ".join(
                words[page * WORDS_PER_PAGE : (page + 1) * WORDS_PER_PAGE + window - 1]
            ),
        )
        for page in pages
    ]


def _compare_windows(window: int, text: bytes, ties: list[dict]) -> tuple[list, list]:
    words = text.split()
    runs = []
    collisions = defaultdict(list)
    for candidate in ties:
        page_words = candidate["words"].split()
        page_start = candidate["page"] * WORDS_PER_PAGE
        bits_lsb_first = f"{candidate['windows'] % 2**WORDS_PER_PAGE:b}"[::-1]
        for (low, high), shift in product(
            (match.span() for match in re.finditer("1+", bits_lsb_first)),
            candidate["shifts"],
        ):
            doc_start = page_start + shift
            end = high + window - 1
            if (
                len(page_words) >= end
                and words[doc_start + low : doc_start + end] == page_words[low:end]
            ):
                runs.append(
                    (doc_start + low, end - low, candidate["source"], page_start + low)
                )
                continue
            for offset in range(low, min(high, len(words) - window - doc_start + 1)):
                if (
                    window_words := words[
                        doc_start + offset : doc_start + offset + window
                    ]
                ) == page_words[offset : offset + window]:
                    runs.append(
                        (
                            doc_start + offset,
                            window,
                            candidate["source"],
                            page_start + offset,
                        )
                    )
                else:
                    collisions[b" ".join(window_words)].append(doc_start + offset)
    return runs, list(collisions.items())


def _remove_repeated_runs(window: int, text: bytes, runs: list[dict] | None) -> tuple:
    word_starts, _ = word_bounds(text)
    if not runs:
        return None, len(word_starts), 0, []
    repeats = _merge_adjacent_runs(window, runs)
    offsets = np.append(word_starts, len(text))
    segments, cursor, n_removed = [], 0, 0
    for repeat in repeats:
        start = max(repeat["start"], cursor)
        end = max(repeat["start"] + repeat["length"], cursor)
        segments.append(text[offsets[cursor] : offsets[start]])
        cursor, n_removed = end, n_removed + end - start
    return (
        b"".join([*segments, text[offsets[cursor] :]]).rstrip(),
        len(word_starts),
        n_removed,
        repeats,
    )


def _merge_adjacent_runs(window: int, runs: list[dict]) -> list[dict]:
    """Merge runs whose windows are consecutive in both the document and its source."""

    def alignment_key(run: dict) -> tuple[int, int]:
        return run["source"], run["start"] - run["source_start"]

    repeats = []
    for run in sorted(
        runs, key=lambda run: (run["start"], alignment_key(run), run["length"])
    ):
        last = repeats[-1] if repeats else None
        if (
            last
            and alignment_key(last) == alignment_key(run)
            and run["start"] <= last["start"] + last["length"] - window + 1
        ):
            last["length"] = max(
                last["length"], run["start"] + run["length"] - last["start"]
            )
        else:
            repeats.append(run)
    return repeats
