"""Compare each job with its SQL definition, evaluated in DuckDB, on sample, edge-case and empty data."""

import pytest

from jobstrata.definitions import has_sql_definition
from jobstrata.jobs import JOBS
from tests.side_by_side import run_selected

JOBS_WITH_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_sql_definition(name)]

# Force small tables through the large-table code paths, without relying on favourable session defaults.
EXTERNAL_CLUSTER_SETTINGS = {
    "spark.jobstrata.smallestBlock": 10,
    "spark.jobstrata.broadcastBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    session = spark.newSession()
    if data_dir == odd_dir:
        for key, value in EXTERNAL_CLUSTER_SETTINGS.items():
            session.conf.set(key, value)
    return run_selected(request, lambda name: JOBS[name](session, data_dir))


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_sql_definition_runs_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    if name == "stream_health_metrics":
        assert [(row.rows_read, row.failed) for row in rows] == [(0, False)] * 4
    else:
        assert rows == []
