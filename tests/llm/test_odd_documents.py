"""Tests for every document operator and pipeline stage on edge cases, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from jobstrata.llm.host_quality import apply_host_rules, add_quality_metrics
from jobstrata.llm.line_chunks import remove_repeated_chunks
from jobstrata.llm.mixing import mix_sources
from jobstrata.llm.sanitising import sanitise_documents
from jobstrata.llm.sentence_pieces import encode_documents
from jobstrata.llm.simhash import near_duplicate_groups
from jobstrata.llm.substrings import remove_repeated_substrings
from jobstrata.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.side_by_side import run_selected
from tests.tables import make_df

OPERATORS = {
    "quality": lambda docs: apply_host_rules(
        add_quality_metrics(docs), F.col("source")
    ),
    "simhash": near_duplicate_groups,
    "mixing": lambda docs: mix_sources(docs, (5, 2, 1)),
    "line_chunks": remove_repeated_chunks,
    "substrings": remove_repeated_substrings,
    "pieces": encode_documents,
    "sanitising": sanitise_documents,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    ),
}
STEPS = OPERATORS | {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in STAGES
}

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, prose(1), "en", "a", 1),
    (2, None, "en", "a", None),
    (3, "", None, "a", 0),
    (4, prose(4, 60_000), "en", None, None),
    (5, prose(5), "en", "a", 5),
    (5, prose(5), "en", "a", 5),
    (5, prose(6), "de", "b", 6),
    (-(2**63), prose(7), "en", "b", 7),
    (2**63 - 1, prose(7), "en", "b", 8),
]
# Names the operators use for intermediate and output columns.
INTERNAL_COLUMNS = (
    "row",
    "doc",
    "key",
    "hash",
    "places",
    "stratum",
    "draw",
    "first",
    "runs",
    "done",
    "_slice",
    "a.b c",
)
RESULT_COLUMNS = (
    "KEPT",
    "n_words",
    "size",
    "copies",
    "copy",
    "fingerprint",
    "n_lines_removed",
    "n_tokens",
    "spans",
    "score",
)


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *(F.lit("mine").alias(name) for name in INTERNAL_COLUMNS + RESULT_COLUMNS)
    )


@pytest.fixture(scope="module")
def odd_results(request, docs):
    return run_selected(request, lambda name: STEPS[name](docs))


@pytest.fixture(scope="module")
def empty_results(request, spark):
    return run_selected(
        request, lambda name: STEPS[name](make_df(spark, DOCUMENT_SCHEMA, []))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd_results, name):
    result = odd_results[name].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if name != "simhash":
        assert all(
            set(result[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMNS
        )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 2, 3]),
        ("line_dedup", [9]),
        ("simhash_near_dedup", [0, 3, 6, 9]),
        ("source_mixing", None),
    ],
)
def test_stage_returns_retained_rows_unchanged(odd_results, docs, name, dropped):
    result = odd_results[name].result()
    assert result.column_names == docs.columns
    assert all(
        set(result[column].to_pylist()) == {"mine"}
        for column in INTERNAL_COLUMNS + RESULT_COLUMNS
    )
    row_counts = Counter(tuple(row.values())[:5] for row in result.to_pylist())
    if dropped is None:
        assert (
            row_counts.keys() <= set(EDGE_CASE_ROWS)
            and row_counts[EDGE_CASE_ROWS[1]] == 3
        )
    else:
        assert row_counts == Counter(
            row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped
        )


@pytest.mark.parametrize("name", ["sentencepiece_encoding"])
def test_encoding_stage_round_trips_every_row(odd_results, name):
    assert odd_results[name].result()["round_trip"].to_pylist() == [True] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().num_rows == 0
