"""The Gold serving table, stored in the lake or in a database.

Each row records its source position in the feed and can only be overwritten by a row with a later position.
The result is therefore independent of batch boundaries, batch order and replays from a new checkpoint.
Restored rows have no source position, so any delivery overwrites them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from jobstrata.operators.gold import to_gold_columns, with_decimal_salaries
from jobstrata.schemas import (
    ARRIVAL_ORDER,
    GOLD_SCHEMA,
    GOLD_FIELDS,
    MONEY_TYPE,
    merge_schemas,
    build_struct,
)
from jobstrata.storage import files
from jobstrata.storage.catalog import GOLD_NAME, LakeCatalog
from jobstrata.storage.databases import CatalogDatabase, JdbcDatabase
from jobstrata.storage.versioned import KeyedTable

_SOURCE_COLUMNS = ("source_partition", "source_offset")
_FEED_ORDER = ["source_offset IS NOT NULL", "updated_at", *_SOURCE_COLUMNS]
_STORED_SCHEMA = merge_schemas(
    build_struct(**dict.fromkeys(_SOURCE_COLUMNS, "long")), GOLD_SCHEMA
)


def changes_from_messages(jobs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert parsed topic messages to Gold change records, timestamped by arrival time."""
    return to_gold_columns(
        jobs_df, *_lineage_columns(*map(F.col, ARRIVAL_ORDER)), *extra_cols
    )


def changes_from_deliveries(df: DataFrame) -> DataFrame:
    """Convert Silver deliveries to Gold change records, timestamped by ingestion time."""
    return to_gold_columns(
        df,
        *_lineage_columns(
            F.col("ingested_at"), F.lit(0).cast("long"), F.col("delivery_id")
        ),
    )


class LakeGold:
    """Parquet-backed Gold table. With ``newest_wins``, publication date takes precedence over arrival order."""

    FOLDER = "gold"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        newest_wins: bool = False,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.precedence = ["published", *_FEED_ORDER] if newest_wins else _FEED_ORDER
        self.table = KeyedTable(spark, path, _STORED_SCHEMA, ["id"], self.precedence)
        self._on_commit = on_commit

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the table from a Gold snapshot if it has no commits yet."""
        if not self.table.versions():
            self.replace(snapshot_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have the Gold columns."""
        self.table.replace(_with_null_source(df))
        self._on_commit()

    def upsert(self, changes_df: DataFrame) -> int:
        """Atomically upsert one change per id and return the number of files written."""
        version = self.table.upsert(with_decimal_salaries(changes_df))
        self._on_commit()
        return len(files.glob_paths(self.table.spark, version.path, "part-*"))

    def read(self, *extra_cols: Column) -> DataFrame:
        """Return the current rows."""
        return self.table.read().select(*GOLD_FIELDS, *extra_cols)

    def compact(self) -> str | None:
        """Compact the table into a single plain Parquet directory and return its path."""
        path = self.table.compact()
        self._on_commit()
        return path

    def show_in(self, catalog: LakeCatalog) -> None:
        """Register the ``jobs_gold`` view over the currently committed data."""
        catalog.register_view(
            GOLD_NAME, f"SELECT {', '.join(GOLD_FIELDS)} FROM ({self.table.as_sql()})"
        )


class CatalogGold(LakeGold):
    """Gold table registered in a catalog database, updated with one staging load and merge per batch."""

    STAGE = f"{GOLD_NAME}_changes"

    def __init__(self, database: CatalogDatabase):
        super().__init__(
            database.spark,
            f"{database.folder}/{GOLD_NAME}",
            on_commit=lambda: self.show_in(database.catalog),
        )
        self.database = database
        self.show_in(database.catalog)

    def upsert(self, changes_df: DataFrame) -> int:
        """Overwrite the staging table with one change per id, then upsert its rows atomically."""
        self.database.replace(self.STAGE, changes_df)
        return super().upsert(self.database.catalog.read(self.STAGE))

    def read(self, *extra_cols: Column) -> DataFrame:
        """Return the current rows from the catalog view that SQL users query."""
        return self.database.catalog.read(GOLD_NAME).select("*", *extra_cols)


class DatabaseGold:
    """JDBC-backed Gold table, updated with one staging load and MERGE per batch.

    The primary key is a hash of the id, because some databases ignore case or trailing spaces when
    comparing strings, and none can index unbounded text.
    """

    KEY = "id_digest"
    # These databases don't support Gold's full decimal precision.
    NARROW_DECIMALS = ("jdbc:derby:", "jdbc:db2:")

    def __init__(self, database: JdbcDatabase, table: str = GOLD_NAME):
        self.database = database
        self.table = table
        self.precedence = _FEED_ORDER
        self._salary = (
            DecimalType(31, 6)
            if database.url.startswith(self.NARROW_DECIMALS)
            else MONEY_TYPE
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Insert the rows of a Gold snapshot whose ids are not yet in the table."""
        self._merge(_with_null_source(snapshot_df), replace_if="1 = 0")

    def upsert(self, changes_df: DataFrame) -> int:
        """Merge one change per id in a single transaction. Return 0, since no files are written."""
        is_newer = 's."source_offset" > t."source_offset"'
        for column in ("source_partition", "updated_at"):
            is_newer = f's."{column}" > t."{column}" OR (s."{column}" = t."{column}" AND ({is_newer}))'
        self._merge(changes_df, f't."source_offset" IS NULL OR {is_newer}')
        return 0

    def read(self) -> DataFrame:
        """Return the current rows."""
        return with_decimal_salaries(
            self.database.read(self.table, split_by="updated_at")
        ).select(*GOLD_FIELDS)

    def _merge(self, df: DataFrame, replace_if: str) -> None:
        df = with_decimal_salaries(df, self._salary).withColumn(
            self.KEY, F.sha2("id", 256)
        )
        jdbc_options = {"createTableColumnTypes": f"{self.KEY} CHAR(64)"}
        self.database.prepare_keyed(
            self.table,
            df.schema,
            self.KEY,
            required=["id", "job_title"],
            **jdbc_options,
        )
        # Use a unique staging table per merge to isolate concurrent writers.
        staging_table = f"{self.table}_changes_{uuid.uuid4().hex[:12]}"
        try:
            self.database.replace(staging_table, df, **jdbc_options)
            self.database.merge(
                self.table, staging_table, self.KEY, df.columns, replace_if
            )
        finally:
            if self.database.has_table(staging_table):
                self.database.execute(f"DROP TABLE {staging_table}")


GoldStore = LakeGold | DatabaseGold


def is_from_feed() -> Column:
    """Return a predicate for rows that came from a delivery rather than a restored snapshot."""
    return F.col("source_offset").isNotNull()


def _lineage_columns(
    timestamp: Column, partition: Column, offset: Column
) -> list[Column]:
    return [
        timestamp.alias("updated_at"),
        partition.alias("source_partition"),
        offset.alias("source_offset"),
    ]


def _with_null_source(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_SOURCE_COLUMNS, F.lit(None).cast("long")))
