"""SparkSession defaults and library settings under the ``spark.jobstrata`` prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstrata.functions.sharing import expand_struct

MIN_BLOCK_ROWS = 10_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Applied unless overridden by the cluster configuration. RocksDB keeps unbounded streaming state off the heap.
SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also run unchanged in a session built elsewhere."""
    builder = SparkSession.builder.appName("jobstrata").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply defaults for settings that are not explicitly configured in the session."""
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, value))


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return the value of ``spark.jobstrata.<name>``, or None if it is not set."""
    return spark.conf.get(f"spark.jobstrata.{name}", None)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def smallest_block(spark: SparkSession) -> int:
    """Return the minimum number of rows per block when splitting a skewed key."""
    return int(get_setting(spark, "smallestBlock") or MIN_BLOCK_ROWS)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return spark.range(0).limit(0).select(expand_struct(F.lit(None).cast(schema)))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
