"""Batch parsing of topic messages, for inspecting the input to the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.postings import flat_job_columns
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.parsing import (
    dead_letter_json,
    get_dead_letter_messages,
    parse_jobs,
    payload_text,
    skill_events,
    get_valid_messages,
)
from jobstrata.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from jobstrata.sources.tables import read_table


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message against the job schema, keeping its raw text and flagging whether it is valid.

    A payload that is not a single JSON object yields null in every field. A field of the wrong type is null, except
    that string fields accept any value as its JSON representation.
    """
    return parse_jobs(read_table(spark, data_dir, "job_messages")).select(
        *MESSAGE_KEY,
        payload_text().alias("raw"),
        F.col("id").isNotNull().alias("is_valid"),
        *flat_job_columns(),
    )


def valid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have a job id as typed rows."""
    return get_valid_messages(read_table(spark, data_dir, "job_messages")).select(
        *MESSAGE_KEY, *flat_job_columns()
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages without a job id, each wrapped in the dead-letter JSON envelope."""
    invalid_messages = get_dead_letter_messages(
        read_table(spark, data_dir, "job_messages")
    )
    return invalid_messages.select(*MESSAGE_KEY, dead_letter_json().alias("payload"))


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid messages by job id, keeping the entire latest record and the job's message count."""
    jobs = get_valid_messages(read_table(spark, data_dir, "job_messages")).select(
        *flat_job_columns(), *ARRIVAL_ORDER
    )
    return last_per_key(jobs, ["id"], ARRIVAL_ORDER, message_count=F.count("*"))


def parse_skill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every skill message without filtering. A malformed message yields a row of nulls."""
    return skill_events(
        read_table(spark, data_dir, "skill_messages"), "job_id", "title", "skills"
    ).select(
        *MESSAGE_KEY,
        "job_id",
        "title",
        F.array_size("skills").alias("skill_count"),
        F.array_join("skills", "|", "").alias("skill_list"),
    )
