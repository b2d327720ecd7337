"""Versioned Parquet tables with atomic commits, without a table format.

Each write goes to a new directory, ``<first>-<last>-<token>``, named after the range of commit numbers
it covers, and is committed only once Spark writes the ``_SUCCESS`` marker. Failed writes are therefore
invisible to readers, and no file is overwritten. Each table assumes a single writer at a time.

A table with an ``index`` stores a hash bucket of those columns and is sorted by it, in small row groups.
Selective key lookups push down a bucket filter, so Parquet skips row groups with no matching bucket.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstrata.functions.quoting import quote_identifier
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.salting import fits_broadcast
from jobstrata.session import create_empty_df
from jobstrata.storage import files

COMPACTION_FAN_IN = 8
NUM_BUCKETS = 1 << 16
# Filtering on more buckets than this would prune almost no row groups.
MAX_FILTER_BUCKETS = NUM_BUCKETS // 8
INDEXED_ROW_GROUP = 50_000

_COMMIT, _BUCKET = "commit_no", "key_bucket"


@dataclass(frozen=True)
class Version:
    """A committed directory and the commit range it covers."""

    first: int
    last: int
    path: str

    @property
    def commits(self) -> int:
        """Size of this version's commit range."""
        return self.last - self.first + 1


class _VersionedFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        index: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.index = list(index)
        self._written: dict[str, files.OwnFolder] = {}
        self._superseded: list[files.OwnFolder] = []

    def versions(self) -> list[Version]:
        """Return the table's active versions, oldest first."""
        active_versions: list[Version] = []
        for version in sorted(
            self._committed("[0-9]*"), key=lambda v: (-v.last, v.first, v.path)
        ):
            if not active_versions or version.last < active_versions[-1].first:
                active_versions.append(version)
        return active_versions[::-1]

    def superseded(self) -> list[Version]:
        """Return the versions superseded by later ones. Only in-flight reads may still need them."""
        committed = list(self._committed("[0-9]*"))
        return sorted(
            set(committed) - set(self.versions()), key=lambda version: version.path
        )

    def next_commit(self) -> int:
        """Return the next commit number, or 0 for a new table."""
        return max((version.last + 1 for version in self.versions()), default=0)

    def _committed(self, first_commit_glob: str) -> Iterator[Version]:
        for marker in files.glob_paths(
            self.spark, self.path, f"{first_commit_glob}-[0-9]*-*/_SUCCESS"
        ):
            dir_name = marker.split("/")[-2]
            first, last, _ = dir_name.split("-")
            yield Version(int(first), int(last), f"{self.path}/{dir_name}")

    def _scan(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given versions, optionally filtered to rows that match ``keys_df``."""
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No committed table at {self.path}")
            return create_empty_df(self.spark, self.schema)
        paths = [version.path for version in versions]
        if keys_df is None:
            return (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            ).parquet(*paths)
        df = self.spark.read.schema(
            StructType(list(self.schema)).add(_BUCKET, "integer")
        ).parquet(*paths)
        if (
            self.index
            and len(buckets := keys_df.agg(F.collect_set(self._bucket())).first()[0])
            <= MAX_FILTER_BUCKETS
        ):
            df = df.filter(f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
        matched_df = df.join(
            F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
            keys_df.columns,
            "left_semi",
        )
        return matched_df.select(*self.schema.fieldNames())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.index), F.lit(NUM_BUCKETS)).cast("int")

    def _commit(
        self, df: DataFrame, first: int, last: int, partition_by: Sequence[str] = ()
    ) -> Version:
        version = Version(
            first, last, f"{self.path}/{first:010d}-{last:010d}-{uuid.uuid4().hex[:12]}"
        )
        self._written[version.path] = files.OwnFolder(self.spark, version.path)
        output_df = df
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.index:
            output_df = df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            output_df = output_df.sortWithinPartitions(_BUCKET, *self.index)
            options["parquet.block.row.count.limit"] = INDEXED_ROW_GROUP
        output_df.write.options(**options).mode("append").parquet(
            version.path, partitionBy=list(partition_by)
        )
        self.schema = self.schema or df.schema
        return version

    def _merge_piled_up(self, fan_in: int) -> None:
        """Compact ``fan_in`` versions of similar age, keeping version count and write amplification logarithmic."""
        versions = self.versions()
        for start in range(len(versions) - fan_in + 1):
            oldest, *newer = versions[start:]
            if sum(version.commits for version in newer) >= oldest.commits * (
                fan_in - 1
            ):
                self._merge(versions[start:])
                return

    def _merge(self, versions: Sequence[Version]) -> None:
        self._commit(
            self._resolve(self._scan(versions)), versions[0].first, versions[-1].last
        )
        self._retire(versions)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df

    def _retire(self, versions: Sequence[Version]) -> None:
        """Delete superseded versions written by this instance, deferred by one call to protect in-flight reads."""
        for folder in self._superseded:
            folder.remove()
        self._superseded = [
            self._written.pop(v.path) for v in versions if v.path in self._written
        ]


class SnapshotTable(_VersionedFolder):
    """A table that is fully overwritten on each run."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        previous_versions = self.versions()
        version = self._commit(df, 0, self.next_commit(), partition_by)
        self._retire(previous_versions)
        return self._scan([version])

    def read(self) -> DataFrame:
        """Return the latest committed snapshot."""
        return self._scan(self.versions())


class BatchLog(_VersionedFolder):
    """An append-only streaming sink that writes each micro-batch exactly once."""

    def store(self, df: DataFrame, batch_id: int, fan_in: int | None = None) -> Version:
        """Write a batch unless it is already committed.

        Each batch keeps its own directory for incremental consumers, unless ``fan_in`` enables compacting older ones.
        """
        if existing_version := next(self._committed(f"{batch_id:010d}"), None):
            return existing_version
        if fan_in:
            self._merge_piled_up(fan_in)
        return self._commit(df, batch_id, batch_id)

    def append(
        self, df: DataFrame, batch_id: int, fan_in: int | None = None
    ) -> DataFrame:
        """Write a batch with :meth:`store` and return the stored rows."""
        return self._scan([self.store(df, batch_id, fan_in)])

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all batches, optionally filtered to rows that match ``keys_df``."""
        return self._scan(self.versions(), keys_df)


class KeyedTable(_VersionedFolder):
    """A merge-on-read table with one row per key. Upsert cost scales with the change set, not the table.

    Changes are stored as deltas and deduplicated on read, keeping the row with the highest ``precedence``
    (a list of SQL expressions) and breaking ties by latest commit. Deltas are compacted as they accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
        indexed: bool = False,
    ):
        super().__init__(spark, path, schema, keys if indexed else ())
        self.columns = self.schema.fieldNames()
        self.schema = StructType(list(self.schema)).add(_COMMIT, "long")
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.fan_in = fan_in

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> Version | None:
        """Upsert ``df``, which must contain one row per key.

        If the table belongs to a single streaming checkpoint, pass ``batch_id`` to skip replayed batches.
        """
        commit_no = self.next_commit()
        if batch_id is not None:
            if batch_id < commit_no:
                return None
            commit_no = batch_id
        self._merge_piled_up(self.fan_in)
        return self._commit(self._stamped(df, commit_no), commit_no, commit_no)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must contain one row per key."""
        previous_versions = self.versions()
        commit_no = self.next_commit()
        self._commit(self._stamped(df, commit_no), 0, commit_no)
        self._retire(previous_versions)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``.

        If the keys changed since the base version are small enough to broadcast, unchanged rows are not shuffled.
        """
        versions = self.versions()
        df = self._scan(versions, keys_df)
        if len(versions) < 2:
            return df.select(*self.columns)
        base_df = self._scan(versions[:1])
        delta_df = self._scan(versions[1:])
        delta_keys = delta_df.select(F.struct(*self.keys).alias("_changed"))
        if keys_df is not None or not fits_broadcast(delta_keys):
            return self._resolve(df).select(*self.columns)
        unchanged_df, matched_df = (
            base_df.join(
                F.broadcast(delta_keys), F.struct(*self.keys) == F.col("_changed"), how
            )
            for how in ("anti", "semi")
        )
        return unchanged_df.union(self._resolve(matched_df.union(delta_df))).select(
            *self.columns
        )

    def as_sql(self) -> str:
        """Return view SQL for the current rows. It references file paths, so the next commit makes it stale."""
        columns = ", ".join(self.schema.fieldNames())
        keys = ", ".join(self.keys)
        sources = [
            f"parquet.{quote_identifier(files.escape_glob(version.path))}"
            for version in self.versions()
        ]
        if not sources:
            return (
                f"SELECT inline(cast(array() AS array<{self.schema.simpleString()}>))"
            )
        base_query, *delta_queries = (
            f"SELECT {columns} FROM {source}" for source in sources
        )
        if not delta_queries:
            return base_query
        order = ", ".join(f"{expr} DESC" for expr in (*self.precedence, _COMMIT))
        return f"""
            WITH changes AS ({" UNION ALL ".join(delta_queries)}),
                 contested AS ({base_query} SEMI JOIN changes USING ({keys}) UNION ALL TABLE changes),
                 ranked AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS place FROM contested)
            {base_query} ANTI JOIN changes USING ({keys}) UNION ALL SELECT {columns} FROM ranked WHERE place = 1
        """

    def compact(self) -> str | None:
        """Compact the table into a single directory that any Parquet reader can read, and return its path."""
        if len(versions := self.versions()) > 1:
            self._merge(versions)
        return self.versions()[0].path if versions else None

    def _stamped(self, df: DataFrame, commit_no: int) -> DataFrame:
        return df.select(*self.columns, F.lit(commit_no).cast("long").alias(_COMMIT))

    def _resolve(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [*map(F.expr, self.precedence), _COMMIT])


def superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the superseded version directories of all tables up to two levels below ``folder``."""
    markers = (
        marker
        for level in ("*", "*/*")
        for marker in files.glob_paths(spark, folder, f"{level}/*-*-*/_SUCCESS")
    )
    table_paths = sorted({marker.rsplit("/", 2)[0] for marker in markers})
    return [
        version.path
        for table_path in table_paths
        for version in _VersionedFolder(spark, table_path).superseded()
    ]
