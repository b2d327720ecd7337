"""Tests for document quality metrics, the beta prior and host verdicts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.llm.host_quality import (
    apply_host_rules,
    fit_beta_prior,
    extract_host,
    add_quality_metrics,
)
from tests.comparing import plan
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_numbered_documents,
    prose,
    collect_rows,
)
from tests.tables import make_df


def run_host_quality_checks(docs):
    return apply_host_rules(add_quality_metrics(docs), F.col("source"))


def table_like(seed):
    return prose(seed).replace(" ", " | ")


def test_quality_metrics_match_expected_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \t\n\v\f\r": (0, 0, 0, 0, 0),
        "é😀 x <b>#": (2, 8, 3, 0, 0),
        "a b\n\n\na b\na b \n \n ": (6, 6, 0, 1, 6),
        "a b c x a b c y": (8, 8, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
    }
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = collect_rows(add_quality_metrics(make_numbered_documents(spark, cases)))
    assert [tuple(row[name] for name in metric_names) for row in rows] == list(
        cases.values()
    )


def test_base_thresholds_are_inclusive(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        prose(0, 49),
        prose(0, 50),
        half_repeated,
        f"{prose(1, 15)} {prose(2, 29)} {prose(1, 15)}",
    ]
    assert collect_column(
        run_host_quality_checks(make_numbered_documents(spark, texts)), "base_failed"
    ) == [True, False, False, True]


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_host_verdict_determines_document_filtering(spark, configure, broadcast_bytes):
    configure({"spark.jobstrata.broadcastBytes": broadcast_bytes})
    hosts = {"spam": (2, 38), "manual": (299, 1), None: (16, 4), "tiny": (1, 2)} | {
        f"h{n}": (9, 1) for n in range(20)
    }
    pages = [
        (host, make_text)
        for host, (good, bad) in hosts.items()
        for make_text in [prose] * good + [table_like] * bad
    ]
    rows = collect_rows(
        run_host_quality_checks(
            make_documents(
                spark,
                [(n, make_text(n), host) for n, (host, make_text) in enumerate(pages)],
            )
        )
    )
    outcomes = {
        (row["source"], row["style_failed"]): (row["host_verdict"], row["kept"])
        for row in rows
    }
    assert outcomes["spam", False] == ("blocked", False)
    assert outcomes["manual", True] == ("trusted", True)
    assert (outcomes[None, False], outcomes[None, True]) == (
        ("screened", True),
        ("screened", False),
    )
    # A failure rate of 2/3 exceeds the threshold, but the sample is too small to block the host.
    assert outcomes["tiny", False] == ("screened", True)


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(1, 60, 20_000), 1_000_000)
    failures = rng.binomial(sizes, np.append(rng.beta(2, 8, 20_000), 0.9))
    hosts_df = make_df(
        spark, "n_docs long, n_failed long", zip(sizes.tolist(), failures.tolist())
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_computes_metrics_once_without_shuffling_text(spark):
    physical_plan = plan(
        run_host_quality_checks(make_numbered_documents(spark, [prose(0)])).filter(
            "kept"
        )
    )
    assert (
        physical_plan.count("ArrowEvalPython") == 1
        and "hashpartitioning" not in physical_plan
    )


def test_extracts_host_from_url(spark):
    urls_df = make_df(
        spark,
        "url string",
        [("https://WWW.Shop.example:8/a?b",), ("not a url",), (None,)],
    )
    assert [row[0] for row in urls_df.select(extract_host("url")).collect()] == [
        "shop.example",
        None,
        None,
    ]
