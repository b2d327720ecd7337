"""Querying the lake's layers, by path or through the catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.postings import company_name, flat_job_columns
from jobstrata.operators.ranking import top_n
from jobstrata.schemas import DELIVERY_FIELDS, DELIVERY_ORDER
from jobstrata.sources.tables import read_table, table_path
from jobstrata.sources.topics import recorded_topic
from jobstrata.storage.catalog import (
    BRONZE_TABLE,
    BRONZE_VIEW,
    COMPANY_VIEW,
    FLAT_VIEW,
    SILVER_TABLE,
    LakeCatalog,
)
from jobstrata.storage.lake import Lake, has_live_silver
from jobstrata.storage.workspace import job_folder
from jobstrata.streaming.main_stream import MainStream


def register_lake(catalog: LakeCatalog, bronze_path: str, data_dir: str) -> DataFrame:
    """Register a Bronze folder, Silver from ``data_dir`` and both views, and summarise each through the catalog."""
    catalog.register_bronze(bronze_path)
    _register_silver(catalog, data_dir)
    catalog.register_views()

    def describe_object(name: str) -> DataFrame:
        df = catalog.read(name)
        is_view = (
            catalog.spark.catalog.getTable(catalog.qualified(name)).tableType == "VIEW"
        )
        return df.agg(
            F.lit(name).alias("object_name"),
            F.lit("view" if is_view else "table").alias("kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return reduce(
        DataFrame.union,
        map(describe_object, (BRONZE_TABLE, SILVER_TABLE, FLAT_VIEW, COMPANY_VIEW)),
    )


def lake_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the lake in the SQL catalog without copying data, and check each table and view with a row count."""
    lake = _lake_with_bronze(spark, data_dir, output_dir)
    return register_lake(LakeCatalog(spark, lake.folder), lake.bronze, data_dir)


def bronze_external_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query raw Bronze lines as a typed table, in which a malformed line is a row of nulls.

    Spark's JSON reader returns partial results for some malformed lines, so this reads a view over the raw lines.
    """
    lake = _lake_with_bronze(spark, data_dir, output_dir)
    catalog = LakeCatalog(spark, lake.folder)
    catalog.register_checked_bronze(lake.bronze)
    return catalog.read(BRONZE_VIEW).select(flat_job_columns())


def silver_external_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query Silver's Parquet files through an external table."""
    return (
        _silver_catalog(spark, data_dir, output_dir)
        .read(SILVER_TABLE)
        .select(flat_job_columns())
    )


def silver_flat_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose Silver as a flattened SQL view with renamed columns and a parsed publication timestamp."""
    catalog = _silver_catalog(spark, data_dir, output_dir)
    catalog.register_views()
    return catalog.read(FLAT_VIEW)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver directly from Parquet, with each delivery's id, ingestion time and country."""
    return read_table(spark, data_dir, "silver_jobs").select(
        *DELIVERY_FIELDS, *flat_job_columns()
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return a deterministic preview of Silver's earliest deliveries."""
    silver = read_table(spark, data_dir, "silver_jobs")
    projected = silver.select(
        "delivery_id", "ingested_at", "id", "title", "location", company_name()
    )
    return top_n(projected, [F.asc(name) for name in DELIVERY_ORDER], count)


def layer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the lines in Bronze and the rows in Silver and Gold."""
    layers = {
        "bronze": _lake_with_bronze(spark, data_dir, output_dir).read_bronze(),
        "silver": read_table(spark, data_dir, "silver_jobs"),
        "gold": read_table(spark, data_dir, "jobs_gold"),
    }
    counts = (
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )
    return reduce(DataFrame.union, counts)


def _lake_with_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    lake = Lake(spark, output_dir)
    MainStream(recorded_topic(data_dir, "job_messages"), lake).run(["bronze"])
    return lake


def _silver_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LakeCatalog:
    catalog = LakeCatalog(spark, job_folder(spark, output_dir))
    _register_silver(catalog, data_dir)
    return catalog


def _register_silver(catalog: LakeCatalog, data_dir: str) -> None:
    """Register Silver as one external table or, if ``data_dir`` is a lake, as a view over its component tables."""
    if has_live_silver(catalog.spark, data_dir):
        Lake(catalog.spark, data_dir).show_silver_in(catalog)
    else:
        catalog.register_silver(table_path(data_dir, "silver_jobs"))
