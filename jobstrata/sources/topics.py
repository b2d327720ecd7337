"""Message topics backed by Kafka or by a Parquet directory with the same columns.

Both are read as ``partition_id``, ``msg_offset``, ``arrived_at`` and a binary ``payload``, so every
streaming job can run on live or recorded traffic. A message may also include the ``country`` of the
search that produced it, which is sent as a header on Kafka.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, merge_schemas, build_struct
from jobstrata.sources.tables import table_path
from jobstrata.storage import files
from jobstrata.storage.appending import find_missing_rows


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` such as security settings."""

    servers: str
    name: str
    messages_per_batch: int | None = 1000
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, since: datetime | None = None) -> dict[str, str]:
        """Return source options that start at the earliest offset or at ``since`` and tolerate expired offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options | self.options

    def writer_options(self) -> dict[str, str]:
        """Return sink options with ``acks=all`` and idempotence, so the broker deduplicates producer retries."""
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return (
            {"kafka.bootstrap.servers": self.servers, "topic": self.name}
            | producer_options
            | self.options
        )

    def read_stream(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        with_country: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream, from the beginning or from the ``since`` timestamp."""
        reader = spark.readStream.format("kafka").option("includeHeaders", with_country)
        return from_kafka_records(reader.options(**self.reader_options(since)).load())

    def publish(self, df: DataFrame, key_order: Sequence[str] = ()) -> None:
        """Publish each ``payload``, keyed by ``msg_key`` if present. A delivery error fails the job.

        Kafka only preserves order per producer, so with ``key_order`` each key is written by a single task.
        """
        if key_order:
            null_key_salt = F.when(F.col("msg_key").isNull(), F.xxhash64(*key_order))
            df = df.repartition("msg_key", null_key_salt).sortWithinPartitions(
                "msg_key", *key_order
            )
        to_kafka_records(df).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each ``payload`` with at-least-once delivery."""
        return (
            to_kafka_records(df)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. There is no broker, so the publisher assigns offsets.

    Each micro-batch reads the oldest unprocessed files, limited by ``files_per_batch`` if set and otherwise by
    ``bytes_per_batch``, so that a failure late in a large backlog does not lose all progress.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 1 << 40

    def read_stream(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        with_country: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream, from the beginning or from the ``since`` timestamp."""
        reader = spark.readStream.schema(
            merge_schemas(build_struct(country="string"), MESSAGE_SCHEMA)
            if with_country
            else MESSAGE_SCHEMA
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        source_path = self.path
        if files.is_file(spark, source_path):
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            parent_dir, file_name = source_path.rsplit("/", 1)
            source_path = f"{files.escape_glob(parent_dir)}/{{{file_name}}}"
        messages_df = reader.parquet(source_path)
        return (
            messages_df
            if since is None
            else messages_df.filter(F.col("arrived_at") >= F.lit(since))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far, with all their original columns."""
        return spark.read.parquet(self.path)

    def publish(self, df: DataFrame, key_order: Sequence[str] = ()) -> None:
        """Append messages idempotently, skipping those whose partition and offset already exist.

        With ``key_order``, each key's messages are stored contiguously and sorted. A large key may span adjacent files.
        """
        df = find_missing_rows(self.path, df, MESSAGE_KEY)
        if key_order:
            sort_columns = ["msg_key", *key_order]
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        df.withColumn("payload", F.col("payload").cast("binary")).write.mode(
            "append"
        ).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def recorded_topic(
    data_dir: str, table: str, files_per_batch: int | None = None
) -> FolderTopic:
    """Return a topic backed by the messages recorded in an input table."""
    return FolderTopic(table_path(data_dir, table), files_per_batch)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    country = F.get(F.filter("headers", lambda header: header["key"] == "country"), 0)[
        "value"
    ]
    return records_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
        *(
            [country.cast("string").alias("country")]
            if "headers" in records_df.columns
            else []
        ),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Map messages to the ``key``, ``value`` and ``headers`` columns that the Kafka connector expects."""
    key = F.col("msg_key") if "msg_key" in messages_df.columns else F.lit(None)
    country_header = F.struct(
        F.lit("country").alias("key"), F.col("country").cast("binary").alias("value")
    )
    return messages_df.select(
        key.cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        *(
            [F.array(country_header).alias("headers")]
            if "country" in messages_df.columns
            else []
        ),
    )
