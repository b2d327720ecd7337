"""Registration of lake directories in the Spark catalog, so that they can be queried with SQL."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobstrata.functions.json_text import parse_object_sql
from jobstrata.functions.quoting import quote_literal
from jobstrata.functions.times import parse_iso_sql
from jobstrata.schemas import (
    DELIVERY_SCHEMA,
    DELIVERY_FIELDS,
    JOB,
    JOB_FIELDS,
    STREAM_METADATA_SCHEMA,
    merge_schemas,
    build_struct,
)

BRONZE_TABLE = "bronze_jobs"
BRONZE_LINES_TABLE = "bronze_lines"
BRONZE_VIEW = "bronze_jobs_checked"
SILVER_TABLE = "silver_jobs"
STREAMED_SILVER_TABLE = "silver_jobs_streamed"
FLAT_VIEW = "silver_jobs_flat"
COMPANY_VIEW = "jobs_by_company"
GOLD_NAME = "jobs_gold"


class LakeCatalog:
    """A catalog database of external tables and views. Registration is idempotent.

    If ``name`` is omitted, it is derived from a hash of ``folder`` to avoid collisions between lakes.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.name = (
            name or f"job_lake_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.name, "location": f"{folder}/warehouse"},
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.qualified(name))

    def register_bronze(self, location: str) -> None:
        """Register a typed table over raw JSON lines. Malformed lines never fail a read but may be partially parsed."""
        self._register(
            BRONZE_TABLE,
            JOB,
            r"USING json OPTIONS (mode 'PERMISSIVE', lineSep '\n')",
            location,
        )

    def register_checked_bronze(self, location: str) -> None:
        """Register a raw text table and a typed view that parses like the stream: malformed lines become null rows."""
        self._register(
            BRONZE_LINES_TABLE,
            build_struct(value="string"),
            r"USING text OPTIONS (lineSep '\n')",
            location,
        )
        self.register_view(
            BRONZE_VIEW,
            rf"""
            SELECT inline(array({parse_object_sql("item", JOB)}))
            FROM (
                SELECT explode(if(
                    value RLIKE r'\A\s*\[' AND forall(from_json(value, 'array<struct<>>'), item -> item IS NOT NULL),
                    from_json(value, 'array<string>'),
                    array(value)
                )) AS item
                FROM {self.qualified(BRONZE_LINES_TABLE)}
                WHERE value RLIKE r'\S'
            )
            """,
        )

    def register_silver(self, location: str) -> None:
        """Register a table with the job schema over the Silver Parquet files."""
        self.register_parquet(SILVER_TABLE, JOB, location)

    def register_streamed_silver(self, location: str) -> None:
        """Register a table over the stream's output. Spark lists files and partitions from the sink's metadata log."""
        self.register_parquet(
            STREAMED_SILVER_TABLE,
            merge_schemas(STREAM_METADATA_SCHEMA, merge_schemas(DELIVERY_SCHEMA, JOB)),
            location,
        )

    def register_live_silver(
        self, stream_path: str, additions_path: str, origin_path: str | None
    ) -> None:
        """Register Silver as a view that unions the streaming output, batch additions and optional origin table."""
        schema = merge_schemas(DELIVERY_SCHEMA, JOB)
        tables = [STREAMED_SILVER_TABLE, f"{SILVER_TABLE}_added"]
        self.register_streamed_silver(stream_path)
        self._register(
            tables[-1],
            schema,
            "USING parquet OPTIONS (recursiveFileLookup true)",
            additions_path,
        )
        if origin_path:
            tables.append(f"{SILVER_TABLE}_origin")
            self.register_parquet(tables[-1], schema, origin_path)
        columns = ", ".join((*JOB_FIELDS, *DELIVERY_FIELDS))
        selects = (f"SELECT {columns} FROM {self.qualified(table)}" for table in tables)
        self.register_view(SILVER_TABLE, " UNION ALL ".join(selects))

    def register_parquet(self, name: str, schema: StructType, location: str) -> None:
        """Register an external table over a Parquet directory."""
        self._register(name, schema, "USING parquet", location)

    def register_partitioned(
        self, name: str, schema: StructType, partition_by: Sequence[str], location: str
    ) -> None:
        """Register a Parquet table with Hive-style ``column=value`` partitioning and recover existing partitions."""
        self._register(
            name,
            schema,
            f"USING parquet PARTITIONED BY ({', '.join(partition_by)})",
            location,
        )
        self.spark.catalog.recoverPartitions(self.qualified(name))

    def add_partitions(self, name: str, column: str, locations: dict[int, str]) -> None:
        """Add partitions with custom locations to a table partitioned by a single integer column."""
        clauses = [
            f"PARTITION ({column} = {value}) LOCATION {quote_literal(path)}"
            for value, path in locations.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
            self.spark.catalog.refreshTable(self.qualified(name))

    def register_view(self, name: str, query: str) -> None:
        """Create a view or alter its query. Replacing the view would leave it briefly undefined."""
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.qualified(name))
            else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def register_views(self) -> None:
        """Register the flattened Silver view and the view of delivery counts per company."""
        flat_query = f"""
            SELECT id, title AS job_title, location AS location_name, {parse_iso_sql("published")} AS published_at,
                   description AS job_description, application_url, has_remote,
                   salary_min, salary_max, salary_currency, company.name AS company_name
            FROM {self.qualified(SILVER_TABLE)}
        """
        company_query = f"""
            SELECT company_name, count(*) AS job_count
            FROM {self.qualified(FLAT_VIEW)}
            WHERE company_name IS NOT NULL
            GROUP BY company_name
        """
        self.register_view(FLAT_VIEW, flat_query)
        self.register_view(COMPANY_VIEW, company_query)

    def _register(
        self, name: str, schema: StructType, using_clause: str, location: str
    ) -> None:
        """Creates the table, or points it at ``location``. One with other columns is left for its owner to drop."""
        table = self.qualified(name)
        args = {"location": location}
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) {using_clause} LOCATION :location",
                args,
            )
        elif set(self.read(name).columns) == set(schema.fieldNames()):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :location", args)
        else:
            raise ValueError(
                f"{table} exists with other columns than {schema.fieldNames()}"
            )
