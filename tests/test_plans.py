"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from jobstrata.jobs import JOBS
from jobstrata.operators.dedupe import last_per_key
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.tables import read_table
from tests.comparing import plan


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )


def test_top_companies_prunes_nested_columns_and_avoids_full_sort(spark, odd_dir):
    plan_text = plan(JOBS["top_companies"](spark, odd_dir))
    assert "ReadSchema: struct<company:struct<name:string>>" in plan_text
    assert "IsNotNull(company.name)" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "partial_count" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "parse_messages",
        "valid_jobs",
        "unnest_pages",
        "silver_flat_view",
        "gold_projection",
        "skill_flags",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Exchange|EvalPython|InArrow|InPandas", plan(JOBS[name](spark, odd_dir))
    )


def test_filter_on_parsed_field_does_not_reparse_json(spark, odd_dir):
    assert plan(JOBS["valid_jobs"](spark, odd_dir)).count("from_json(StructField") == 1


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, odd_dir):
    plan_text = plan(JOBS["dedupe_batch"](spark, odd_dir))
    assert (
        plan_text.count("Exchange") == 1
        and "partial_max_by" in plan_text
        and "Window" not in plan_text
    )


def test_last_per_key_applies_group_limit_before_shuffle(spark, odd_dir):
    plan_text = plan(
        last_per_key(
            read_table(spark, odd_dir, "silver_jobs"), ["id"], DELIVERY_ORDER
        ).select("id", "title")
    )
    assert (
        re.search("Exchange .*\n.*WindowGroupLimit .* 1, Partial", plan_text)
        and "description" not in plan_text
    )


def test_top_n_per_group_applies_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(JOBS["top_companies_by_location"](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "distinct_jobs_by_company",
        "jobs_by_country",
        "remote_vs_onsite",
        "approx_salary_quantiles",
        "consumer_lag",
    ],
)
def test_reports_prune_large_text_columns(spark, odd_dir, name):
    schemas = re.findall("ReadSchema: .*", plan(JOBS[name](spark, odd_dir)))
    assert schemas and not re.search("description|payload", "".join(schemas))


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "cross_feed_matches",
        "skill_term_tags",
        "ingest_volume_alerts",
        "posting_forecast",
    ],
)
def test_temporal_and_text_joins_are_equi_joins(spark, odd_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop", plan(JOBS[name](spark, odd_dir))
    )


def test_all_fold_models_score_in_one_pass(spark, odd_dir):
    assert (
        plan(JOBS["remote_classifier"](spark, odd_dir)).count("Scan ExistingRDD") == 1
    )
