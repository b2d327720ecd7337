"""Per-batch health metrics for the main stream."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from jobstrata.schemas import build_struct
from jobstrata.sources.topics import recorded_topic
from jobstrata.storage import files
from jobstrata.storage.lake import Lake
from jobstrata.storage.versioned import KeyedTable
from jobstrata.streaming.main_stream import MainStream

METRICS_SCHEMA = build_struct(
    output="string",
    run_id="string",
    batch_id="long",
    started_at="timestamp",
    rows_read="long",
    files_written="long",
    duration_ms="long",
    failed="boolean",
    error="string",
)


class HealthLog:
    """Monitors the main stream and writes metrics to its lake: one row per sink and batch, and one per failure."""

    def __init__(self, stream: MainStream):
        self.lake = stream.lake
        self.table = KeyedTable(
            self.lake.spark,
            self.lake.path("health"),
            METRICS_SCHEMA,
            ["run_id", "batch_id"],
        )
        self._gold_files = stream.gold_files = {}
        self._recorded: dict[str, int] = {}

    def __call__(self, queries: dict[str, StreamingQuery]) -> None:
        """Record query progress and failures since the last call."""
        if rows := [
            row
            for sink_name, query in queries.items()
            for row in self._news(sink_name, query)
        ]:
            metrics_df = self.lake.spark.createDataFrame(
                pa.Table.from_pylist(rows, to_arrow_schema(METRICS_SCHEMA))
            )
            self.table.upsert(metrics_df.hint("rebalance"))

    def _news(self, sink_name: str, query: StreamingQuery) -> Iterator[dict]:
        run_fields = {"output": sink_name, "run_id": query.runId}
        for progress in query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._recorded.get(query.runId, -1)
            ):
                self._recorded[query.runId] = progress.batchId
                yield run_fields | {
                    "batch_id": progress.batchId,
                    "started_at": datetime.fromisoformat(progress.timestamp),
                    "rows_read": progress.numInputRows,
                    "files_written": self._files_written(sink_name, progress.batchId),
                    "duration_ms": progress.durationMs["triggerExecution"],
                    "failed": False,
                }
        if error := query.exception():
            yield run_fields | {"failed": True, "error": str(error)}

    def _files_written(self, sink_name: str, batch_id: int) -> int:
        """Count a batch's files. File sink logs have a header plus one line per file; compacted logs are cumulative."""
        if sink_name == "gold":
            return self._gold_files.pop(batch_id, 0)

        def count_log_entries(log_name: int | str) -> int | None:
            log_path = f"{getattr(self.lake, sink_name)}/_spark_metadata/{log_name}"
            return (
                files.count_lines(self.lake.spark, log_path) - 1
                if files.exists(self.lake.spark, log_path)
                else None
            )

        def count_files_up_to(batch: int) -> int:
            count = count_log_entries(batch)
            return (
                (count_log_entries(f"{batch}.compact") or 0)
                if count is None
                else count + count_files_up_to(batch - 1)
            )

        count = count_log_entries(batch_id)
        return (
            count_files_up_to(batch_id) - count_files_up_to(batch_id - 1)
            if count is None
            else count
        )


def stream_health_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the main stream and record each sink's rows read, files written, duration and failures per batch."""
    stream = MainStream(
        recorded_topic(data_dir, "job_messages", files_per_batch),
        Lake(spark, output_dir),
    )
    health_log = HealthLog(stream)
    stream.run(watch=health_log)
    return health_log.table.read().drop("run_id")
