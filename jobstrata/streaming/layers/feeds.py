"""Auxiliary streams: topic archiving, and database sinks for skill events and dead letters."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.operators.parsing import (
    dead_letter_fields,
    get_dead_letter_messages,
    payload_text,
    skill_events,
)
from jobstrata.schemas import MESSAGE_KEY
from jobstrata.sources.tables import read_table
from jobstrata.sources.topics import Topic, recorded_topic
from jobstrata.storage.databases import Database, serving_database
from jobstrata.storage.lake import Lake
from jobstrata.streaming.database_sink import DatabaseSink
from jobstrata.streaming.runner import run_streams
from jobstrata.streaming.start_time import get_or_record_start_time

# Go-live time of the skill stream. Earlier events were never ingested.
SKILL_STREAM_START = datetime(2026, 3, 8, tzinfo=UTC)


def archive_topic(
    topic: Topic,
    lake: Lake,
    table: str,
    start_time: datetime | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Archive a topic to a lake table, exactly once, so that jobs can read it beyond the broker's retention period."""
    writer = (
        topic.read_stream(lake.spark, start_time)
        .writeStream.format("parquet")
        .option("path", lake.table(table))
    )
    run_streams({table: writer}, lake.checkpoints, interval)
    archived_df = read_table(lake.spark, lake.folder, table)
    return archived_df.select(*MESSAGE_KEY, "arrived_at", payload_text().alias("raw"))


def stream_skill_events(
    topic: Topic,
    database: Database,
    checkpoint_dir: str,
    started_at: datetime | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append all skill events that arrive after the stream's initial start time to a database.

    The skills array is stored as JSON text for portability across databases and parsed back into an array on read.
    """
    start_time = get_or_record_start_time(
        database.spark, f"{checkpoint_dir}/skill_events_start", started_at
    )
    df = skill_events(
        topic.read_stream(database.spark, start_time), "job_id", "title", "skills"
    )
    sink = DatabaseSink(database, "skill_events")
    sink.run(
        df.select(*MESSAGE_KEY, "job_id", "title", F.to_json("skills").alias("skills")),
        checkpoint_dir,
        interval,
    )
    return sink.read().withColumn("skills", F.from_json("skills", "array<string>"))


def stream_scan_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Archive the job topic from its earliest offset, with a configurable batch size."""
    topic = recorded_topic(data_dir, "job_messages", files_per_batch)
    return archive_topic(topic, Lake(spark, output_dir), "job_messages")


def stream_scan_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    started_at: datetime = SKILL_STREAM_START,
) -> DataFrame:
    """Archive the skill topic from its latest offset as of the job's initial start time."""
    lake = Lake(spark, output_dir)
    start_time = get_or_record_start_time(
        spark, f"{lake.checkpoints}/skill_messages_start", started_at
    )
    return archive_topic(
        recorded_topic(data_dir, "skill_messages"), lake, "skill_messages", start_time
    )


def skill_events_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    started_at: datetime = SKILL_STREAM_START,
) -> DataFrame:
    """Consume the skill topic from its latest offset and append each event, with its skills, to a database table.

    Messages from before ``started_at`` are skipped. The result reports each skills array as a count and a
    ``|``-delimited string. A malformed message produces a row of nulls.
    """
    lake = Lake(spark, output_dir)
    topic = recorded_topic(data_dir, "skill_messages", files_per_batch)
    database = serving_database(spark, lake.folder)
    return stream_skill_events(topic, database, lake.checkpoints, started_at).select(
        "job_id",
        "title",
        F.array_size("skills").alias("skill_count"),
        F.array_join("skills", "|", "").alias("skill_list"),
    )


def serve_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append dead-letter messages, with their partition and offset, to a database table for support to query."""
    lake = Lake(spark, output_dir)
    topic = recorded_topic(data_dir, "job_messages", files_per_batch)
    df = get_dead_letter_messages(topic.read_stream(spark)).select(
        *MESSAGE_KEY, "arrived_at", *dead_letter_fields()
    )
    sink = DatabaseSink(serving_database(spark, lake.folder), "dead_messages")
    sink.run(df, lake.checkpoints)
    return sink.read()
