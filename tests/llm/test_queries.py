"""Tests for the corpus jobs against their reference SQL, plus an end-to-end pipeline test."""

import duckdb
import pytest

import corpus_pipeline
from jobstrata.definitions import load_sql_definition
from jobstrata.llm import queries
from jobstrata.llm.sentence_pieces import decode_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, prose, collect_rows


@pytest.mark.parametrize(
    "job",
    [queries.host_quality_verdicts, queries.substring_dedup, queries.nearest_vectors],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            job(spark, sample_dir),
            connection.sql(load_sql_definition(job.__name__)).to_arrow_table(),
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = prose(90, 300)
    long_text = prose(91, 6_000, per_line=6_000)
    rows = [
        (0, f"{prose(0)}\n{footer}", "a"),
        (1, f"{prose(1)}\n{footer}", "a"),
        (2, "too short", "a"),
        (3, f"{prose(0)}\n{footer}", "a"),
        (4, long_text, "b"),
        (5, f"{long_text} more", "b"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_rows(decode_documents(corpus_pipeline.run(spark, str(tmp_path))))
    assert [row["doc_id"] for row in result] == [0, 0, 0, 1, 1, 1, 4]
    assert (result[0]["text"], result[-1]["text"]) == (rows[0][1], long_text)
    assert (
        result[3]["text"].startswith(prose(1))
        and result[3]["n_chars"] == len(result[3]["text"]) < len(footer) / 2
    )
