"""Tests for the side outputs that batch jobs persist and for idempotent reruns."""

import json
import math

import pyarrow.parquet as pq
import pytest

from jobstrata.jobs import JOBS
from jobstrata.schemas import JOB_FIELDS
from jobstrata.sources.tables import read_table
from jobstrata.storage.versioned import SnapshotTable
from tests.comparing import assert_same_rows, run_reference_query
from tests.side_by_side import run_selected
from tests.tables import at_hour, message


def stored(spark, folder):
    return SnapshotTable(spark, str(folder)).read()


@pytest.fixture(scope="module")
def second_results(request, spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("twice")

    def run_twice(name):
        JOBS[name](spark, odd_dir, str(output_dir / name))
        return JOBS[name](spark, odd_dir, str(output_dir / name))

    return run_selected(request, run_twice)


@pytest.mark.parametrize(
    "name",
    [
        "poll_to_gold",
        "poll_to_country_silver",
        "lake_catalog",
        "gold_upsert",
        "gold_stage_load",
        "skill_serving_table",
        "dashboard_cube",
    ],
)
def test_rerun_is_idempotent(second_results, odd_dir, name):
    assert_same_rows(second_results[name].result(), run_reference_query(name, odd_dir))


@pytest.mark.parametrize("name", ["gold_upsert", "gold_stage_load"])
def test_deliveries_with_null_title_are_stored_as_rejects(
    spark, odd_dir, tmp_path, name
):
    JOBS[name](spark, odd_dir, str(tmp_path))
    null_title_df = read_table(spark, odd_dir, "silver_jobs").filter("title IS NULL")
    assert_same_rows(stored(spark, tmp_path / "rejected_deliveries"), null_title_df)


@pytest.mark.parametrize(("name", "table"), [("job_history", "job_history")])
def test_all_job_fields_are_stored(spark, odd_dir, tmp_path, name, table):
    JOBS[name](spark, odd_dir, str(tmp_path))
    state_columns = [*JOB_FIELDS[:-1], "company.name"]
    expected_df = (
        read_table(spark, odd_dir, "silver_jobs").select(state_columns).distinct()
    )
    assert_same_rows(
        stored(spark, tmp_path / table).select(state_columns).distinct(), expected_df
    )
