"""Tests for the toxicity clause grammar and model training. All abusive sentences are synthetic."""

import zlib
from statistics import mean

import pytest

from jobstrata.llm.queries import toxicity_scores
from jobstrata.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_column,
    make_numbered_documents,
    prose,
    collect_rows,
    read_sample_rows,
)
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an IDIOT", [("insult", 1.0)]),
        ("You are a stupid idiot", [("insult targeted", 4.0)]),
        ("You aren't an idiot", [("insult negated targeted", 0.1)]),
        ("No, idiot", [("insult", 1.0)]),
        ("Not stupid but an idiot", [("insult", 1.05)]),
        ("It is not. Idiot! Moron", [("insult", 1.0), ("insult", 1.0)]),
        ("I will kill all of you", [("threat targeted", 3.0)]),
        ("Je vais te tuer", [("threat targeted", 3.0)]),
        ("I would never hurt you", [("threat negated targeted", 0.15)]),
        ('He said "Go. You idiot!" and left', [("insult reported targeted", 0.2)]),
        ("You can kill the process", []),
        ("Skill and idiomatic stupidity", []),
    ],
)
def test_clause_weight_is_sum_of_parse_weights(text, expected):
    matches = ClauseMatcher(ToxicityModel()).matches(text.encode())
    assert [
        (pattern, round(weight, 6)) for _, _, pattern, weight in matches
    ] == expected


def test_full_text_is_scored_and_empty_text_scores_lowest(spark):
    texts = [
        None,
        "",
        prose(0),
        "You are not an idiot",
        f"{prose(0, 50_000)}.é you idiot",
    ]
    rows = collect_rows(score_toxicity(make_numbered_documents(spark, texts)))
    null_score, empty_score, clean_score, negated_score, abusive_score = (
        row["score"] for row in rows
    )
    assert (
        0
        < null_score
        == empty_score
        == clean_score
        < negated_score
        < 0.3
        < 0.7
        < abusive_score
        < 1
    )
    assert [
        texts[-1][clause["start"] : clause["end"]] for clause in rows[-1]["clauses"]
    ] == ["é you idiot"]


def test_fit_learns_insults_and_stems_ignoring_duplicates(spark):
    toxic_texts = [
        f"{prose(n, 9)} grok{suffix} {prose(n + 50, 9)}"
        for n, suffix in enumerate(["a", "el", "us"] * 8)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 30,
        *(prose(seed, 200) for seed in range(100, 160)),
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < 54)) for n in range(len(texts))] + [(0, 0), (None, 1), (60, None)],
    )
    model = fit_toxicity(make_numbered_documents(spark, texts), labels_df)
    assert model.insults.keys() == {"groka", "grokel", "grokus", "grok*"}
    unseen_score, negated_score = collect_column(
        score_toxicity(
            make_numbered_documents(spark, ["You Grokling", "not a grokling"]), model
        ),
        "score",
    )
    assert negated_score < 0.3 < 0.7 < unseen_score


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_fit_returns_prior_when_a_class_is_missing(spark, labels):
    assert (
        fit_toxicity(
            make_numbered_documents(spark, [prose(0)]),
            make_df(spark, LABEL_SCHEMA, labels),
        )
        == ToxicityModel()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_held_out_precision_and_recall(spark, request, tables):
    """Measure recall on readable texts only, since some junk texts are labelled toxic but have no abusive words left."""
    data_dir = request.getfixturevalue(tables)
    labels = {
        row["doc_id"]: (row["toxic"], row["quality"])
        for row in read_sample_rows(data_dir, "labels")
    }
    rows = collect_rows(toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    cases = [
        (row["predicted"], *labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert mean(toxic for predicted, toxic, _ in cases if predicted) >= 0.97
    assert (
        mean(
            predicted
            for predicted, toxic, is_readable in cases
            if toxic and is_readable
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flip_expr = "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_dir)
    )
