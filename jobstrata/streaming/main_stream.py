"""The main stream: writes one topic to the Bronze, dead-letter, Silver and Gold sinks.

Each sink runs as a separate query with its own checkpoint, so the file sinks get Spark's exactly-once
guarantee and a slow sink does not block the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.gold import is_valid_for_gold
from jobstrata.operators.parsing import (
    to_silver_deliveries,
    dead_letter_json,
    get_dead_letter_messages,
    get_valid_messages,
)
from jobstrata.schemas import SILVER_PARTITION_COLUMNS
from jobstrata.sources.bronze import bronze_text
from jobstrata.sources.topics import KafkaTopic, Topic
from jobstrata.storage.gold import GoldStore, changes_from_messages
from jobstrata.storage.lake import Lake
from jobstrata.streaming.runner import Watcher, cached, run_one_batch, run_streams

OUTPUTS = ("bronze", "dead_letters", "silver", "gold")


class MainStream:
    """Streams a topic into a lake, optionally using a separate Gold store and a dead-letter topic.

    With ``strict``, a job without a title fails the stream instead of being quarantined.
    """

    def __init__(
        self,
        topic: Topic,
        lake: Lake,
        gold: GoldStore | None = None,
        dead_letter_topic: KafkaTopic | None = None,
        strict: bool = False,
    ):
        self.topic = topic
        self.lake = lake
        self.gold = gold or lake.gold
        self.dead_letter_topic = dead_letter_topic
        self.strict = strict
        self.gold_files: dict[int, int] | None = None

    def run(
        self,
        outputs: Sequence[str] = OUTPUTS,
        interval: str | None = None,
        watch: Watcher | None = None,
    ) -> None:
        """Run the ``outputs``, resuming from their checkpoints or starting from the beginning of the topic."""
        run_streams(self._writers(outputs), self.lake.checkpoints, interval, watch)
        self.lake.refresh_names()

    def run_one_batch(self) -> None:
        """Commit one micro-batch per sink and stop, regardless of the remaining backlog."""
        run_one_batch(self._writers(OUTPUTS), self.lake.checkpoints)

    def upsert_gold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch by id and upsert it into Gold. An empty batch commits nothing.

        Messages that fail Gold validation are quarantined. Each has its own deduplication key, so a
        single pass produces both the valid and the rejected rows.
        """
        rejected_message = F.when(
            ~is_valid_for_gold(self.strict), F.struct(*batch_df.columns)
        )
        changes_df = changes_from_messages(
            get_valid_messages(batch_df).withColumn("rejected", rejected_message),
            "rejected",
        )
        latest_df = last_per_key(
            changes_df, ["id", "rejected"], list(map(F.expr, self.gold.precedence))
        )
        counts = {"id": 0, "rejected": 0}
        with cached(latest_df, counts) as cached_df:
            if counts["rejected"]:
                self.lake.gold_rejects.upsert(
                    cached_df.filter(F.col("rejected").isNotNull()).select("rejected.*")
                )
            staged_df = cached_df.filter(F.col("rejected").isNull()).drop("rejected")
            files_written = (
                self.gold.upsert(staged_df) if counts["id"] > counts["rejected"] else 0
            )
        if self.gold_files is not None:
            self.gold_files[batch_id] = files_written

    def _writers(self, outputs: Sequence[str]) -> dict[str, DataStreamWriter]:
        messages = self.topic.read_stream(self.lake.spark, with_country=True)
        builders = dict(
            zip(OUTPUTS, (self._bronze, self._dead_letters, self._silver, self._gold))
        )
        return {name: builders[name](messages) for name in outputs}

    def _bronze(self, messages: DataFrame) -> DataStreamWriter:
        return (
            bronze_text(messages)
            .writeStream.format("text")
            .option("path", self.lake.bronze)
        )

    def _dead_letters(self, messages: DataFrame) -> DataStreamWriter:
        dead_letters_df = get_dead_letter_messages(messages).select(
            dead_letter_json().alias("payload")
        )
        if self.dead_letter_topic:
            return self.dead_letter_topic.stream_writer(dead_letters_df)
        return dead_letters_df.writeStream.format("text").option(
            "path", self.lake.dead_letters
        )

    def _silver(self, messages: DataFrame) -> DataStreamWriter:
        writer = to_silver_deliveries(
            get_valid_messages(messages)
        ).writeStream.partitionBy(*SILVER_PARTITION_COLUMNS)
        return writer.format("parquet").option("path", self.lake.silver)

    def _gold(self, messages: DataFrame) -> DataStreamWriter:
        return messages.drop("country").writeStream.foreachBatch(self.upsert_gold)
