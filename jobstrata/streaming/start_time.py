"""Persist a stream's start time so it can start at the end of its topic without losing messages on restart."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from jobstrata.session import create_single_row_df
from jobstrata.storage.versioned import SnapshotTable


def get_or_record_start_time(
    spark: SparkSession, path: str, started_at: datetime | None = None
) -> datetime:
    """Return the start time stored at ``path``. On the first run, record ``started_at`` (default: now)."""
    table = SnapshotTable(spark, path, "started_at string")
    if table.versions():
        return datetime.fromisoformat(table.read().first().started_at)
    start_time = (started_at or datetime.now(UTC)).astimezone(UTC)
    table.replace(create_single_row_df(spark, started_at=start_time.isoformat()))
    return start_time
