"""Helpers for building small test input tables from Python rows."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobstrata.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2026, 4, 1, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp that is ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def message(
    offset: int, payload: object, hours: float | None = None, partition: int = 0
) -> dict:
    """Build a topic message.

    The payload is JSON-encoded unless it is a string, bytes or None. The arrival hour defaults to the offset.
    """
    if not isinstance(payload, str | bytes | None):
        payload = json.dumps(payload)
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": at_hour(offset if hours is None else hours),
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_messages(*payloads: object) -> list[dict]:
    """Build one message per payload, with arrival times one hour apart."""
    return [message(offset, payload) for offset, payload in enumerate(payloads)]


def make_delivery(
    delivery_number: int, job_id: str, hours: float | None = None, **fields: object
) -> dict:
    """Build a Silver row for one delivery of a job."""
    return {
        "delivery_id": delivery_number,
        "ingested_at": at_hour(delivery_number if hours is None else hours),
        "id": job_id,
    } | fields


def add_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, setting its mtime so that a file stream reads it after earlier files."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )
    os.utime(path, (at_hour(file_index).timestamp(),) * 2)


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every input table, splitting its rows in order across ``files`` files. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for part in range(files):
            add_file(
                data_dir,
                name,
                rows[part * len(rows) // files : (part + 1) * len(rows) // files],
            )
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    )


def make_message_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a micro-batch DataFrame of topic messages."""
    return make_table_df(spark, "job_messages", rows)
