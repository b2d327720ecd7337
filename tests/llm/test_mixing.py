"""Tests for source mixing targets, deterministic upsampling and Pareto sampling."""

from itertools import cycle

import pytest
from pyspark.sql import functions as F

from jobstrata.llm.mixing import mix_sources, explode_copies, compute_source_targets
from jobstrata.llm.queries import source_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_column, make_documents, prose
from tests.tables import make_df


def make_sized_documents(spark, count, size, source=None):
    source = F.lit("web") if source is None else source
    return spark.range(count).select(
        F.col("id").alias("doc_id"), source.alias("source"), size.alias("words")
    )


@pytest.mark.parametrize(
    ("weights", "share", "expected"),
    [
        # "B" sorts first by code point, gets weight 5 and is capped; its excess caps "a", and the other two split the rest 1:5.
        ((5, 2, 1), 1.0, {"B": 30, "a": 210, "é": 760 / 6, None: 3800 / 6}),
        ({"é": 3, None: 1, "absent": 9}, 0.4, {"B": 0, "a": 0, "é": 300, None: 100}),
        ((1,), 5.0, {"B": 30, "a": 210, "é": 1260, None: 1500}),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, weights, share, expected):
    sources_df = make_df(
        spark,
        "source string, source_size long",
        [("é", 420), (None, 500), ("a", 70), ("B", 10)],
    )
    targets_df = compute_source_targets(
        sources_df, weights, share, max_copies=3
    ).select("source", "target")
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_assigns_weights_round_robin_across_blocks(spark, configure):
    configure({"spark.jobstrata.smallestBlock": 50})
    names = [*sorted(f"host{i}" for i in range(2_000)), None]
    sources_df = make_df(
        spark,
        "source string, source_size long",
        [(name, 10) for name in reversed(names)],
    )
    weights_df = compute_source_targets(
        sources_df, (5, 2, 1), 1.0, max_copies=3
    ).select("source", "weight")
    assert dict(weights_df.collect()) == dict(zip(names, cycle((5, 2, 1))))


def test_sample_size_is_exact_when_source_spans_blocks(spark, configure):
    configure(
        {"spark.jobstrata.smallestBlock": 50, "spark.jobstrata.broadcastBytes": 1}
    )
    mixed_df = mix_sources(
        make_sized_documents(spark, 1_000, F.lit(10)),
        [1],
        total_share=2.4,
        size=F.col("words"),
    )
    assert dict(mixed_df.groupBy("copies").count().collect()) == {2: 600, 3: 400}


def test_samples_documents_in_proportion_to_importance(spark):
    importance = F.col("doc_id") % 4
    mixed_df = mix_sources(
        make_sized_documents(spark, 40_000, F.lit(7)),
        [1],
        0.3,
        size=F.col("words"),
        importance=importance,
    )
    sampling_rates = sorted(
        mixed_df.groupBy(importance).agg(F.avg("inclusion"), F.avg("copies")).collect()
    )
    assert [row[1] for row in sampling_rates] == pytest.approx([0, 0.2, 0.4, 0.6])
    assert [row[2] for row in sampling_rates] == pytest.approx(
        [0, 0.2, 0.4, 0.6], abs=0.015
    )
    assert sum(row[2] for row in sampling_rates) == pytest.approx(1.2)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_sized_documents(
        spark, 500, F.col("id") % 90, (F.col("id") % 4).cast("string")
    )
    baseline_df = mix_sources(docs, (5, 2, 1), size=F.col("words"))
    assert_same_rows(
        mix_sources(docs.repartition(7), (5, 2, 1), size=F.col("words")), baseline_df
    )
    assert collect_column(
        mix_sources(docs, (5, 2, 1), size=F.col("words"), seed=1), "copies"
    ) != collect_column(baseline_df, "copies")


def test_explodes_copies_into_rows(spark):
    docs = make_documents(
        spark,
        [
            (0, prose(0), "rare"),
            (1, None, "rare"),
            (2, prose(2, 120), None),
            (3, "", "blank"),
        ],
    )
    exploded_df = explode_copies(mix_sources(docs, {"rare": 1, "blank": 1}))
    assert sorted(exploded_df.select("doc_id", "copy").collect()) == [
        (doc_id, copy) for doc_id in (0, 1) for copy in range(3)
    ]


def test_sampled_size_is_close_to_target_for_each_source(spark, large_sample_dir):
    mixed_pdf = source_mix(spark, large_sample_dir).toPandas()
    source_totals = mixed_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), words=("size", "sum")
    )
    assert source_totals.target.sum() == pytest.approx(source_totals.words.sum())
    assert (source_totals.taken / source_totals.target).between(0.97, 1.03).all()
    assert (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
