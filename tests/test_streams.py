"""Tests for micro-batch boundaries, restarts and failure recovery in the streaming jobs."""

from collections import Counter
from dataclasses import replace
from inspect import signature

import pytest
from pyspark.errors import StreamingQueryException

from jobstrata.definitions import has_sql_definition
from jobstrata.jobs import JOBS
from jobstrata.sources.topics import recorded_topic
from jobstrata.storage.databases import CatalogDatabase, JdbcDatabase
from jobstrata.storage.gold import LakeGold
from jobstrata.storage.lake import Lake
from jobstrata.storage.versioned import BatchLog, KeyedTable
from jobstrata.streaming.layers.feeds import skill_events_stream
from jobstrata.streaming.layers.health import HealthLog
from jobstrata.streaming.main_stream import OUTPUTS, MainStream
from tests import odd_feed
from tests.comparing import assert_same_rows, run_reference_query
from tests.side_by_side import run_selected
from tests.tables import add_file, at_hour, message, make_messages, write_tables

BATCHED_JOBS = [
    name
    for name, job in JOBS.items()
    if has_sql_definition(name) and "files_per_batch" in signature(job).parameters
]


@pytest.fixture(scope="module")
def late_dir(tmp_path_factory):
    """Write the edge-case feed as two files that each span the full time range, so half the messages arrive late."""
    tables = {
        name: rows[1::2] + rows[::2]
        for name, rows in odd_feed.generate_tables(seed=2).items()
    }
    return write_tables(tmp_path_factory.mktemp("late"), files=2, **tables)


def fail_after(monkeypatch, owner, method, call_number):
    """Patch a method so the given call completes and then raises, before the stream can checkpoint it."""
    original_method = getattr(owner, method)
    calls = []

    def wrapper(*args, **kwargs):
        result = original_method(*args, **kwargs)
        calls.append(args)
        if len(calls) == call_number:
            raise ConnectionError("application lost")
        return result

    monkeypatch.setattr(owner, method, wrapper)


def read_layers(lake):
    return [
        lake.read_bronze(),
        lake.read_dead_letters(),
        lake.read_silver(),
        lake.gold.read(),
    ]


@pytest.fixture(scope="module")
def batched_results(request, spark, late_dir):
    return run_selected(
        request, lambda name: JOBS[name](spark, late_dir, files_per_batch=1)
    )


def test_out_of_range_timestamp_falls_back_to_arrival_time(spark, tmp_path):
    min_timestamp = -62_135_078_400
    timestamps = {
        "millis": 1_775_001_600_000,
        "too early": min_timestamp - 1,
        "earliest": min_timestamp,
        "quoted": "NaN",
    }
    messages = make_messages(
        *(
            {"skills": [skill], "timestamp": timestamp}
            for skill, timestamp in timestamps.items()
        )
    )
    trending_df = JOBS["stream_trending_skills"](
        spark, write_tables(tmp_path, skill_messages=messages)
    )
    latest_windows_df = (
        trending_df.selectExpr("skill", "unix_seconds(window_start)")
        .groupBy("skill")
        .max()
    )
    assert dict(latest_windows_df.collect()) == dict.fromkeys(
        timestamps, at_hour(0).timestamp()
    ) | {"earliest": min_timestamp}


@pytest.mark.parametrize(
    ("name", "owner", "method", "call"),
    [
        ("stream_trending_skills", KeyedTable, "upsert", 2),
        ("stream_job_skill_join", BatchLog, "append", 2),
        ("skill_events_stream", JdbcDatabase, "append", 2),
    ],
)
def test_failure_between_write_and_checkpoint_does_not_double_count(
    spark, configure, odd_dir, tmp_path, monkeypatch, name, owner, method, call
):
    if owner is JdbcDatabase:
        configure(
            {"spark.jobstrata.jdbc.url": f"jdbc:derby:{tmp_path}/derby;create=true"}
        )
    fail_after(monkeypatch, owner, method, call)
    with pytest.raises(StreamingQueryException, match="application lost"):
        JOBS[name](spark, odd_dir, str(tmp_path), files_per_batch=1)
    assert_same_rows(
        JOBS[name](spark, odd_dir, str(tmp_path), files_per_batch=1),
        run_reference_query(name, odd_dir),
    )


def test_resumed_stream_matches_uninterrupted_run(spark, odd_dir):
    baseline_lake = Lake(spark)
    resumed_lake = Lake(spark)
    MainStream(recorded_topic(odd_dir, "job_messages"), baseline_lake).run()
    stream = MainStream(
        recorded_topic(odd_dir, "job_messages", files_per_batch=2), resumed_lake
    )

    stream.run_one_batch()
    assert (
        resumed_lake.read_silver().count() + resumed_lake.read_dead_letters().count()
        == 200
    )
    stream.run()
    gold_versions = resumed_lake.gold.table.versions()
    stream.run()

    assert resumed_lake.gold.table.versions() == gold_versions
    for actual, expected in zip(read_layers(resumed_lake), read_layers(baseline_lake)):
        assert_same_rows(actual, expected)


def test_backlog_is_processed_in_size_limited_batches(spark, odd_dir):
    lake = Lake(spark)
    MainStream(
        replace(recorded_topic(odd_dir, "job_messages"), bytes_per_batch=1), lake
    ).run(["gold"])
    assert len(lake.gold.table.versions()) == 3


def test_replay_with_new_checkpoint_leaves_gold_unchanged(spark, odd_dir):
    lake = Lake(spark)
    MainStream(recorded_topic(odd_dir, "job_messages"), lake).run(["gold"])
    gold_before_replay = lake.gold.read().toArrow()
    lake.checkpoints = lake.path("other_checkpoints")
    MainStream(recorded_topic(odd_dir, "job_messages", files_per_batch=2), lake).run(
        ["gold"]
    )
    assert_same_rows(lake.gold.read(), gold_before_replay)


def test_sink_failure_stops_all_queries_and_is_logged(spark, odd_dir, monkeypatch):
    fail_after(monkeypatch, LakeGold, "upsert", 1)
    stream = MainStream(recorded_topic(odd_dir, "job_messages"), Lake(spark))
    health_log = HealthLog(stream)
    with pytest.raises(StreamingQueryException):
        stream.run(interval="1 second", watch=health_log)
    assert spark.streams.active == []
    [failure] = health_log.table.read().filter("failed").collect()
    assert failure.output == "gold" and "application lost" in failure.error


def test_health_metrics_cover_every_batch_and_file(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.streaming.fileSink.log.compactInterval": 2})
    rows = JOBS["stream_health_metrics"](
        spark, odd_dir, str(tmp_path), files_per_batch=2
    ).collect()
    expected_batches = [
        (output, batch_id, size)
        for output in OUTPUTS
        for batch_id, size in enumerate([200, 100])
    ]
    assert sorted((row.output, row.batch_id, row.rows_read) for row in rows) == sorted(
        expected_batches
    )
    assert all(row.duration_ms > 0 and not row.failed for row in rows)
    file_counts = Counter(row.output for row in rows for _ in range(row.files_written))
    folders = dict(
        zip(OUTPUTS, ("bronze", "dead_letters", "silver_jobs.parquet", "gold"))
    )
    assert file_counts == {
        output: len(list((tmp_path / name).rglob("part-*")))
        for output, name in folders.items()
    }


def test_restart_keeps_original_start_time_and_skips_no_events(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    lake_dir = str(tmp_path / "lake")
    add_file(
        data_dir,
        "skill_messages",
        [message(0, {"job_id": "early"}), message(1, {"job_id": "on time"})],
    )
    skill_events_stream(spark, data_dir, lake_dir, started_at=at_hour(1))
    add_file(data_dir, "skill_messages", [message(2, {"job_id": "while down"})])
    events_df = skill_events_stream(spark, data_dir, lake_dir, started_at=at_hour(9))
    assert sorted(row.job_id for row in events_df.collect()) == [
        "on time",
        "while down",
    ]


def test_restart_with_missing_catalog_entry_writes_events_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    fail_after(monkeypatch, CatalogDatabase, "append", 2)
    with pytest.raises(StreamingQueryException):
        skill_events_stream(spark, odd_dir, str(tmp_path), files_per_batch=1)
    # Simulate a new application without a metastore: the data files exist, but the table is not registered.
    catalog = CatalogDatabase(
        spark, Lake(spark, str(tmp_path)).path("database")
    ).catalog
    spark.sql(f"DROP TABLE {catalog.qualified('skill_events')}")
    assert_same_rows(
        skill_events_stream(spark, odd_dir, str(tmp_path)),
        run_reference_query("skill_events_stream", odd_dir),
    )
