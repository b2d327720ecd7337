"""Serving databases for dashboards, backed by JDBC or the Spark catalog."""

from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstrata.session import create_empty_df, get_setting
from jobstrata.storage import files
from jobstrata.storage.catalog import LakeCatalog
from jobstrata.storage.versioned import BatchLog, SnapshotTable
from jobstrata.storage.workspace import materialise

MAX_CONNECTIONS = 8
JDBC_BATCH_SIZE = 5_000
MAX_LOAD_ATTEMPTS = 3

_BATCH_COLUMN = "batch_no"


class JdbcDatabase:
    """A JDBC database whose reads and writes use at most ``connections`` concurrent connections."""

    appends_exactly_once = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.connections = connections

    def replace(self, table: str, df: DataFrame, **options: str) -> None:
        """Overwrite a table in a single write.

        A task that fails just after committing is retried and writes duplicate rows. A row count
        check detects this, and the load is then retried.
        """
        df = materialise(df)
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._writer(table, df, options).mode("overwrite").save()
            if (
                self._query(f"SELECT COUNT(*) AS stored FROM {table}").first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(f"{table} does not hold the rows that were sent to it")

    def prepare(self, table: str, schema: StructType, **options: str) -> None:
        """Create a table if it does not exist."""
        self._writer(table, create_empty_df(self.spark, schema), options).mode(
            "append"
        ).save()

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch with at-least-once semantics. The database cannot deduplicate by ``batch_id``."""
        self._writer(table, df, {}).mode("append").save()

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric, date or timestamp column ``split_by``."""
        bounds_df = self._query(
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
        )
        lower_bound, upper_bound = bounds_df.select(
            *(F.col(name).cast("string") for name in bounds_df.columns)
        ).first()
        reader = self._reader().option("dbtable", table)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load()

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._is_listed(
            table, lambda metadata, *identifier: metadata.getTables(*identifier, None)
        )

    def prepare_keyed(
        self,
        table: str,
        schema: StructType,
        key: str,
        required: Sequence[str],
        **options: str,
    ) -> None:
        """Create a table with NOT NULL columns and a primary key. The key is added last to mark setup as complete."""
        if not self._is_listed(
            table, lambda metadata, *identifier: metadata.getPrimaryKeys(*identifier)
        ):
            self.prepare(table, schema, **options)
            for column in (key, *required):
                self.execute(
                    f'ALTER TABLE {table} ALTER COLUMN "{column}" SET NOT NULL'
                )
            self.execute(f'ALTER TABLE {table} ADD PRIMARY KEY ("{key}")')

    def execute(self, sql: str) -> None:
        """Execute a single SQL statement in the database."""
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def merge(
        self,
        target: str,
        source: str,
        key: str,
        columns: Sequence[str],
        update_condition: str,
    ) -> None:
        """Upsert ``source`` (alias ``s``) into ``target`` (alias ``t``) with a single standard SQL MERGE."""
        quoted_names = [f'"{name}"' for name in columns]
        assignments = ", ".join(
            f"{name} = s.{name}" for name in quoted_names if name != f'"{key}"'
        )
        self.execute(
            f'MERGE INTO {target} t USING {source} s ON t."{key}" = s."{key}" '
            f"WHEN MATCHED AND ({update_condition}) THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_names)}) VALUES ({', '.join('s.' + n for n in quoted_names)})"
        )

    def _is_listed(self, table: str, lookup: Callable) -> bool:
        """Return whether a metadata lookup finds the table, allowing for the database's identifier case folding."""
        with closing(self._connect()) as connection:
            for table_name in {table, table.upper(), table.lower()}:
                with closing(
                    lookup(
                        connection.getMetaData(),
                        None,
                        connection.getSchema(),
                        table_name,
                    )
                ) as result_set:
                    if result_set.next():
                        return True
        return False

    def _connect(self):
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # A driver loaded with --jars or --packages is not visible to DriverManager until Spark registers it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=JDBC_BATCH_SIZE, **self.properties
        )

    def _query(self, query: str) -> DataFrame:
        return self._reader().option("query", query).load()

    def _writer(
        self, table: str, df: DataFrame, options: dict[str, str]
    ) -> DataFrameWriter:
        base_options = {
            "url": self.url,
            "dbtable": table,
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
        }
        # Force a shuffle so that upstream parallelism is not limited to the number of JDBC connections.
        return (
            df.repartition(self.connections)
            .write.format("jdbc")
            .options(**base_options, **self.properties, **options)
        )


class CatalogDatabase:
    """Serving tables stored as Parquet in a Spark catalog database, for clusters without a database server."""

    appends_exactly_once = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.catalog = LakeCatalog(spark, folder)
        self._snapshots: dict[str, SnapshotTable] = {}

    def replace(self, table: str, df: DataFrame) -> None:
        """Write a new snapshot, then point the catalog table at it."""
        snapshot_table = self._snapshots.setdefault(
            table, SnapshotTable(self.spark, f"{self.folder}/{table}")
        )
        snapshot_table.replace(df)
        self.catalog.register_parquet(
            table, df.schema, snapshot_table.versions()[-1].path
        )

    def prepare(self, table: str, schema: StructType) -> None:
        """Register a table for batch appends, adding a partition for each existing batch."""
        log = BatchLog(
            self.spark, files.make_folder(self.spark, f"{self.folder}/{table}")
        )
        self.catalog.register_partitioned(
            table,
            StructType(list(schema)).add(_BATCH_COLUMN, "long"),
            [_BATCH_COLUMN],
            log.path,
        )
        self.catalog.add_partitions(
            table,
            _BATCH_COLUMN,
            {version.first: version.path for version in log.versions()},
        )

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically, unless ``batch_id`` has already been written."""
        version = BatchLog(self.spark, f"{self.folder}/{table}").store(df, batch_id)
        self.catalog.add_partitions(table, _BATCH_COLUMN, {batch_id: version.path})

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table. ``split_by`` is ignored because Parquet is already splittable."""
        return self.catalog.read(table).drop(_BATCH_COLUMN)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in storage, even if the catalog it was registered in no longer does."""
        return files.exists(self.spark, f"{self.folder}/{table}")


Database = JdbcDatabase | CatalogDatabase


def configured_database(spark: SparkSession) -> JdbcDatabase | None:
    """The database that ``spark.jobstrata.jdbc.url`` and its sibling settings name, if any."""
    if not (url := get_setting(spark, "jdbc.url")):
        return None
    properties = {
        name: value
        for name in ("user", "password", "driver")
        if (value := get_setting(spark, f"jdbc.{name}"))
    }
    return JdbcDatabase(
        spark,
        url,
        properties,
        int(get_setting(spark, "jdbc.connections") or MAX_CONNECTIONS),
    )


def serving_database(spark: SparkSession, folder: str) -> Database:
    """Return the configured JDBC database, falling back to a catalog database under ``folder``."""
    return configured_database(spark) or CatalogDatabase(spark, f"{folder}/database")
