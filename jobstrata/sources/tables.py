"""The feed's input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory.

A lake written by the live pipeline is also a valid data directory, so reports can run on it directly.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobstrata.schemas import (
    DELIVERY_SCHEMA,
    GOLD_SCHEMA,
    JOB,
    MESSAGE_SCHEMA,
    merge_schemas,
    build_struct,
)
from jobstrata.storage import files
from jobstrata.storage.gold import LakeGold

# Readers of a streaming file sink only see files the stream committed, so batch jobs append to a separate directory.
SILVER_ADDITIONS = "silver_additions"
# Marker file with the path of an existing Silver table that the lake extends without copying.
SILVER_ORIGIN = "silver_origin"

TABLE_SCHEMAS = {
    "job_messages": MESSAGE_SCHEMA,
    "skill_messages": MESSAGE_SCHEMA,
    "silver_jobs": merge_schemas(JOB, DELIVERY_SCHEMA),
    "jobs_gold": GOLD_SCHEMA,
    "poll_runs": build_struct(
        run_id="long",
        started_at="timestamp",
        search_title="string",
        countries="string",
        max_pages="integer",
        page_limit="integer",
    ),
    "api_responses": build_struct(
        response_id="long",
        run_id="long",
        country="string",
        page_cursor="string",
        requested_at="timestamp",
        elapsed_ms="integer",
        status="integer",
        body="string",
    ),
    "sink_commits": build_struct(
        sink="string", partition_id="long", committed_at="timestamp", next_offset="long"
    ),
    "dump_lines": build_struct(file_name="string", line_no="long", line_text="string"),
    "legacy_files": build_struct(file_name="string", file_text="string"),
    "skill_terms": build_struct(term="string", skill="string"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the Parquet footers.

    In a lake, Gold is resolved from its versions, and Silver includes its origin table and batch additions.
    """
    path = table_path(data_dir, name)
    lake_gold_path = f"{data_dir}/{LakeGold.FOLDER}"
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if (
        name == "jobs_gold"
        and files.exists(spark, lake_gold_path)
        and not files.exists(spark, path)
    ):
        return LakeGold(spark, lake_gold_path).read()
    if name == "silver_jobs":
        origin_path = files.read_marker_file(spark, f"{data_dir}/{SILVER_ORIGIN}")
        extra_paths = [
            *filter(None, [origin_path]),
            *files.glob_paths(spark, data_dir, f"{SILVER_ADDITIONS}/*"),
        ]
        sources = (
            extra_paths
            if extra_paths and not files.exists(spark, path)
            else [path, *extra_paths]
        )
        return reduce(
            DataFrame.union,
            (reader.parquet(source).select(*schema.fieldNames()) for source in sources),
        )
    return reader.parquet(path)
