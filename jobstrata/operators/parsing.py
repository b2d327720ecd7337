"""Parse topic messages into typed jobs, dead letters and skill events. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstrata.functions.json_text import parse_object_columns
from jobstrata.functions.times import utc_date
from jobstrata.schemas import (
    JOB,
    JOB_FIELDS,
    MESSAGE_KEY,
    SKILL_EVENT_SCHEMA,
    select_fields,
)

# Dead-letter consumers match on this exact error message.
DEAD_LETTER_ERROR = "Unable to parse job payload or missing job id"

# Leaves room for eight million partitions of a trillion messages each.
OFFSET_BITS = 40


def payload_text() -> Column:
    """Decode the payload as UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(F.col("payload").cast("string"))


def with_payload_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` to each message. All are null unless the payload is a JSON object."""
    return messages.select(
        "*", parse_object_columns(F.col("payload").cast("string"), schema)
    )


def parse_jobs(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the parsed job fields to each message. Pass ``fields`` to avoid decoding the others."""
    return with_payload_fields(messages, select_fields(JOB, *fields))


def get_valid_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the parsed messages with a non-null job id. An empty id is valid."""
    return parse_jobs(messages, *fields).filter(F.col("id").isNotNull())


def to_silver_deliveries(jobs: DataFrame) -> DataFrame:
    """Convert valid messages to Silver rows with the job fields, search country, ingestion time, partition and offset."""
    delivery_id = F.shiftleft("partition_id", OFFSET_BITS).bitwiseXOR(
        F.col("msg_offset")
    )
    return jobs.select(
        *JOB_FIELDS,
        delivery_id.alias("delivery_id"),
        F.col("arrived_at").alias("ingested_at"),
        *MESSAGE_KEY,
        "country",
        utc_date("arrived_at").alias("ingestion_date"),
    )


def get_dead_letter_messages(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by :func:`get_valid_messages`, unchanged."""
    return parse_jobs(messages, "id").filter(F.col("id").isNull()).drop("id")


def dead_letter_fields() -> list[Column]:
    """Return the columns of a dead-letter record: the ``raw`` payload text and the ``error``."""
    return [payload_text().alias("raw"), F.lit(DEAD_LETTER_ERROR).alias("error")]


def dead_letter_json() -> Column:
    """Serialize :func:`dead_letter_fields` as one line of JSON."""
    return F.to_json(F.struct(*dead_letter_fields()), {"ignoreNullFields": "false"})


def skill_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the parsed skill event fields to each message, limited to ``fields`` if given."""
    return with_payload_fields(messages, select_fields(SKILL_EVENT_SCHEMA, *fields))
