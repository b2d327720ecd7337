"""Directory layout of a data lake, and readers for its layers."""

from pyspark.sql import DataFrame, SparkSession

from jobstrata.schemas import MESSAGE_SCHEMA, MESSAGE_KEY
from jobstrata.sources.bronze import read_bronze
from jobstrata.sources.tables import (
    SILVER_ADDITIONS,
    SILVER_ORIGIN,
    read_table,
    table_path,
)
from jobstrata.storage import files
from jobstrata.storage.catalog import LakeCatalog
from jobstrata.storage.gold import LakeGold
from jobstrata.storage.versioned import KeyedTable
from jobstrata.storage.workspace import job_folder

# Marker file that records the catalog database in which the lake is registered.
_SQL_DATABASE = "sql_database"


def has_live_silver(spark: SparkSession, folder: str) -> bool:
    """Return whether Silver in ``folder`` uses the lake layout rather than a single plain Parquet table."""
    metadata_path = f"{table_path(folder, 'silver_jobs')}/_spark_metadata"
    marker_paths = (
        metadata_path,
        f"{folder}/{SILVER_ADDITIONS}",
        f"{folder}/{SILVER_ORIGIN}",
    )
    return any(files.exists(spark, path) for path in marker_paths)


class Lake:
    """Bronze, dead letters, Silver, Gold and streaming checkpoints under one root directory.

    If ``folder`` is omitted, the lake uses a temporary directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = job_folder(spark, folder)
        self.bronze = self.path("bronze")
        self.dead_letters = self.path("dead_letters")
        self.silver = self.table("silver_jobs")
        self.checkpoints = self.path("checkpoints")
        self.gold = LakeGold(
            spark, self.path(LakeGold.FOLDER), on_commit=self.refresh_names
        )
        self.gold_rejects = KeyedTable(
            spark, self.path("gold_rejects"), MESSAGE_SCHEMA, MESSAGE_KEY
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        """Return the path of a job input table in the lake."""
        return table_path(self.folder, name)

    def silver_addition(self, source_name: str) -> str:
        """Return the path where a batch job writes additional Silver rows."""
        return self.path(f"{SILVER_ADDITIONS}/{source_name}")

    def continue_silver(self, path: str) -> None:
        """Use the deliveries at ``path`` as this lake's base Silver data without copying them."""
        if (source_uri := files.full_uri(self.spark, path)) != self.silver:
            files.write_marker_file(self.spark, self.path(SILVER_ORIGIN), source_uri)
            self.refresh_names()

    def register(self, database: str | None = None) -> LakeCatalog:
        """Register all layers in the catalog and persist the database name so that writers can refresh them."""
        catalog = LakeCatalog(self.spark, self.folder, database)
        self.show_silver_in(catalog)
        self.gold.show_in(catalog)
        catalog.register_views()
        catalog.register_bronze(files.make_folder(self.spark, self.bronze))
        catalog.register_checked_bronze(self.bronze)
        files.write_marker_file(self.spark, self.path(_SQL_DATABASE), catalog.name)
        return catalog

    def refresh_names(self) -> None:
        """Refresh the Silver and Gold catalog entries to the latest commit, if the lake is registered."""
        if database := files.read_marker_file(self.spark, self.path(_SQL_DATABASE)):
            catalog = LakeCatalog(self.spark, self.folder, database)
            self.show_silver_in(catalog)
            self.gold.show_in(catalog)

    def show_silver_in(self, catalog: LakeCatalog) -> None:
        """Register ``silver_jobs`` over the same data that :meth:`read_silver` reads."""
        silver_dirs = (
            files.make_folder(self.spark, path)
            for path in (self.silver, self.path(SILVER_ADDITIONS))
        )
        catalog.register_live_silver(
            *silver_dirs, files.read_marker_file(self.spark, self.path(SILVER_ORIGIN))
        )

    def read_bronze(self) -> DataFrame:
        """Read each Bronze line into a ``payload`` column."""
        return read_bronze(self.spark, self.bronze)

    def read_dead_letters(self) -> DataFrame:
        """Read the ``raw`` text and ``error`` of each dead-letter record."""
        return self.spark.read.schema("raw string, error string").json(
            self.dead_letters, lineSep="\n"
        )

    def read_silver(self) -> DataFrame:
        """Read all of Silver: the base data, the streaming output and the rows added by batch jobs."""
        return read_table(self.spark, self.folder, "silver_jobs")
