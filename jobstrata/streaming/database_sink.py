"""Streaming sink that appends topic messages to a database table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.schemas import MESSAGE_KEY
from jobstrata.storage.databases import Database
from jobstrata.streaming.runner import run_streams


class DatabaseSink:
    """Writes one row per message to a table, including the message's partition and offset.

    Catalog writes are exactly-once. A JDBC write cannot commit atomically with the checkpoint, so the
    first batch after a restart may be a replay and is deduplicated against the table. A task that is
    lost right after its commit can still produce duplicates, which :meth:`read` removes.
    """

    def __init__(self, database: Database, table: str):
        self.database = database
        self.table = table
        self._may_be_replay = False

    def run(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> None:
        """Append ``stream_df`` to the table, resuming from the table's checkpoint."""
        self._may_be_replay = (
            not self.database.appends_exactly_once
            and self.database.has_table(self.table)
        )
        self.database.prepare(self.table, stream_df.schema)
        run_streams(
            {self.table: stream_df.writeStream.foreachBatch(self._append)},
            checkpoint_dir,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per appended message."""
        df = self.database.read(self.table, split_by="msg_offset")
        return df if self.database.appends_exactly_once else df.distinct()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._may_be_replay:
            min_offset = batch_df.agg(F.min("msg_offset")).first()[0]
            existing_keys_df = (
                self.read()
                .filter(F.col("msg_offset") >= min_offset)
                .select(*MESSAGE_KEY)
            )
            batch_df = batch_df.join(existing_keys_df, list(MESSAGE_KEY), "left_anti")
        self.database.append(self.table, batch_df, batch_id)
        self._may_be_replay = False
