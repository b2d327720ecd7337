"""Republishing stored postings to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.json_text import compact_object, object_keys
from jobstrata.functions.postings import job_json
from jobstrata.operators.ordered import KeyOrder, row_number
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.json_files import is_json_file
from jobstrata.sources.tables import read_table
from jobstrata.sources.topics import FolderTopic, Topic
from jobstrata.storage.workspace import job_folder


def republish_deliveries(
    silver: DataFrame, topic: Topic, num_partitions: int = 64
) -> None:
    """Publish each distinct delivery once, keyed by job id and with a per-key sequence number, ``key_seq``."""
    order = KeyOrder(silver, ["id"], DELIVERY_ORDER)
    numbered = order.scan(order.without_copies(silver), key_seq=row_number())
    messages = numbered.select(
        F.pmod(F.xxhash64("id"), F.lit(num_partitions)).alias("partition_id"),
        F.col("delivery_id").alias("msg_offset"),
        F.col("ingested_at").alias("arrived_at"),
        job_json().alias("payload"),
        F.col("id").alias("msg_key"),
        "key_seq",
    )
    topic.publish(messages, key_order=["key_seq"])


def publish_keyed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish Silver's deliveries keyed by job id, so that each job's updates stay in one partition and in order.

    Duplicate deliveries in Silver are published once. ``key_seq`` numbers each job's messages from 1.
    """
    topic = FolderTopic(f"{job_folder(spark, output_dir)}/keyed_topic")
    republish_deliveries(read_table(spark, data_dir, "silver_jobs"), topic)
    return topic.read(spark).select(
        F.col("msg_offset").alias("delivery_id"),
        "msg_key",
        "key_seq",
        F.col("payload").cast("string"),
    )


def publish_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each record of the local dumps, with all its source fields, as one compact JSON message."""
    lines = read_table(spark, data_dir, "dump_lines")
    topic = FolderTopic(f"{job_folder(spark, output_dir)}/dump_topic")
    topic.publish(
        lines.filter(
            is_json_file() & object_keys(F.col("line_text")).isNotNull()
        ).select(
            F.xxhash64("file_name").alias("partition_id"),
            F.col("line_no").alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            compact_object(F.col("line_text")).alias("payload"),
            "file_name",
        )
    )
    return topic.read(spark).select(
        "file_name",
        F.col("msg_offset").alias("line_no"),
        F.col("payload").cast("string"),
    )
