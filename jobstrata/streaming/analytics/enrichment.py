"""Enrich the job topic by joining it with the skill topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.skills import normalize_skills
from jobstrata.functions.times import micros_between
from jobstrata.operators.parsing import skill_events, get_valid_messages
from jobstrata.operators.salting import lookup
from jobstrata.sources.topics import Topic, recorded_topic
from jobstrata.storage.versioned import COMPACTION_FAN_IN, BatchLog, KeyedTable
from jobstrata.storage.workspace import job_folder
from jobstrata.streaming.runner import cached, run_streams

_EVENTS_SCHEMA = (
    "id string, arrived_at timestamp, msg_offset long, skills array<string>"
)
_JOBS_SCHEMA = "id string, first_seen timestamp, event_count long, skill_list string"


class SkillEnrichment:
    """Enriches each job with the skill events that arrive within ``join_window`` of its first message.

    A stream-stream join needs a watermark, which drops data from a lagging topic. Instead, events are
    persisted in a table, and each micro-batch recomputes only the jobs it may have affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        join_window: timedelta = timedelta(hours=24),
    ):
        self.spark = spark
        self.folder = f"{folder}/skill_enrichment"
        self.reach = join_window // timedelta(microseconds=1)
        self.events = BatchLog(
            spark, f"{self.folder}/events", _EVENTS_SCHEMA, index=["id"]
        )
        self.jobs = KeyedTable(
            spark, f"{self.folder}/jobs", _JOBS_SCHEMA, ["id"], indexed=True
        )

    def run(
        self, job_topic: Topic, skill_topic: Topic, interval: str | None = None
    ) -> None:
        """Process both topics, resuming from a single checkpoint."""
        jobs_df = get_valid_messages(job_topic.read_stream(self.spark), "id").select(
            F.lit(True).alias("is_job"), "id", "arrived_at"
        )
        events_df = skill_events(
            skill_topic.read_stream(self.spark), "job_id", "skills"
        ).select(
            F.lit(False).alias("is_job"),
            F.col("job_id").alias("id"),
            "arrived_at",
            "msg_offset",
            normalize_skills("skills").alias("skills"),
        )
        combined_df = jobs_df.unionByName(
            events_df.filter(F.col("id").isNotNull()), allowMissingColumns=True
        )
        run_streams(
            {"checkpoint": combined_df.writeStream.foreachBatch(self._take_batch)},
            self.folder,
            interval,
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages_df, cached(
            self._affected_jobs(messages_df)
        ) as jobs_df:
            self.events.append(
                messages_df.filter(~F.col("is_job")).drop("is_job"),
                batch_id,
                COMPACTION_FAN_IN,
            )
            earliest_micros = jobs_df.agg(F.unix_micros(F.min("first_seen"))).first()[0]
            if earliest_micros is not None:
                is_recent = F.col("arrived_at") >= F.timestamp_micros(
                    F.lit(earliest_micros - self.reach)
                )
                self.jobs.upsert(
                    self._enriched(
                        jobs_df,
                        self.events.read(jobs_df.select("id")).filter(is_recent),
                    ),
                    batch_id,
                )

    def _affected_jobs(self, messages_df: DataFrame) -> DataFrame:
        """Return jobs that are new, have an earlier ``first_seen``, or may match a new event."""
        arrivals_df = messages_df.groupBy("id").agg(
            F.min(F.when(F.col("is_job"), F.col("arrived_at"))).alias("job_at"),
            F.min(F.when(~F.col("is_job"), F.col("arrived_at"))).alias("event_at"),
        )
        existing_df = self.jobs.read(arrivals_df.select("id")).select(
            "id", F.col("first_seen").alias("known_at")
        )
        jobs_df = arrivals_df.join(existing_df, "id", "left").withColumn(
            "first_seen", F.least("job_at", "known_at")
        )
        is_changed = ~F.col("first_seen").eqNullSafe(F.col("known_at"))
        return jobs_df.filter(
            is_changed | (micros_between("first_seen", "event_at") <= self.reach)
        ).select("id", "first_seen")

    def _enriched(self, jobs_df: DataFrame, events_df: DataFrame) -> DataFrame:
        joined_df = lookup(events_df, jobs_df, ["id"], spread_by="msg_offset")
        in_window_df = joined_df.filter(
            F.abs(micros_between("first_seen", "arrived_at")) <= self.reach
        )
        job_skills_df = (
            in_window_df.select(
                "id", F.posexplode_outer("skills").alias("index", "skill")
            )
            .groupBy("id")
            .agg(
                F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("event_count"),
                F.array_join(F.sort_array(F.collect_set("skill")), "|").alias(
                    "skill_list"
                ),
            )
        )
        return jobs_df.join(job_skills_df, "id", "left").fillna(
            {"event_count": 0, "skill_list": ""}
        )


def stream_job_skill_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich each job with the skill events that arrive within a day of its first message.

    Return one row per job, with the number of matching events and their distinct skills joined by ``|``.
    """
    enrichment = SkillEnrichment(spark, job_folder(spark, output_dir))
    enrichment.run(
        recorded_topic(data_dir, "job_messages", files_per_batch),
        recorded_topic(data_dir, "skill_messages", files_per_batch),
    )
    return enrichment.jobs.read()
