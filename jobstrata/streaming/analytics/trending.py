"""Top skills by mention count over a seven-day sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.skills import normalize_skills
from jobstrata.functions.times import from_epoch_seconds
from jobstrata.operators.parsing import skill_events
from jobstrata.operators.ranking import top_n_per_group
from jobstrata.session import STATE_STORE_DEFAULTS, set_defaults
from jobstrata.sources.topics import Topic, recorded_topic
from jobstrata.storage.versioned import KeyedTable
from jobstrata.storage.workspace import job_folder
from jobstrata.streaming.runner import run_streams


class TrendingSkills:
    """Counts mentions per skill in seven-day sliding windows that start daily at midnight UTC.

    Event time falls back to arrival time if the timestamp is missing or out of range (e.g. epoch milliseconds).
    Window state is kept indefinitely unless ``watermark_delay`` is set, which allows late events to be dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watermark_delay: str | None = None
    ):
        self.spark = spark
        self.folder = f"{folder}/trending_skills"
        self.lateness = watermark_delay
        schema = "window_start timestamp, skill string, mentions long"
        self.counts = KeyedTable(
            spark, f"{self.folder}/counts", schema, ["window_start", "skill"]
        )

    def run(self, topic: Topic, interval: str | None = None) -> None:
        """Run the streaming aggregation, resuming from the checkpoint."""
        set_defaults(self.spark, STATE_STORE_DEFAULTS)
        mentions_df = skill_events(
            topic.read_stream(self.spark), "skills", "timestamp"
        ).select(
            F.coalesce(from_epoch_seconds(F.col("timestamp")), "arrived_at").alias(
                "event_time"
            ),
            F.explode(normalize_skills("skills")).alias("skill"),
        )
        if self.lateness:
            mentions_df = mentions_df.withWatermark("event_time", self.lateness)
        counts_df = (
            mentions_df.groupBy(F.window("event_time", "7 days", "1 day"), "skill")
            .agg(F.count("*").alias("mentions"))
            .withColumn("window_start", F.col("window.start"))
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(self._store)
        run_streams({"checkpoint": writer}, self.folder, interval)

    def leaders(self, top_n: int = 10) -> DataFrame:
        """Return the ``top_n`` most mentioned skills in each window."""
        ranked_df = top_n_per_group(
            self.counts.read(), ["window_start"], [F.desc("mentions"), "skill"], top_n
        )
        return ranked_df.select("window_start", "place", "skill", "mentions")

    def _store(self, counts_df: DataFrame, batch_id: int) -> None:
        """Upsert counts, writing at most one file per window. They are running totals, so replays are idempotent."""
        self.counts.upsert(counts_df.repartition("window_start"))


def stream_trending_skills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the ten most mentioned skills in each seven-day sliding window, by event time.

    Skills are deduplicated per event, ignoring case and surrounding whitespace. Ties are broken by skill name.
    """
    trending = TrendingSkills(spark, job_folder(spark, output_dir))
    trending.run(recorded_topic(data_dir, "skill_messages", files_per_batch))
    return trending.leaders()
