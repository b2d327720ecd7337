"""Bronze layer: raw topic payloads stored as text, before any validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bronze_text(messages_df: DataFrame) -> DataFrame:
    """Convert payloads to Bronze text with their bytes unchanged. A null payload becomes an empty line."""
    return messages_df.select(
        F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("value")
    )


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read each Bronze line as a binary ``payload``, using line feed as the only line separator."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("value").cast("binary").alias("payload")
    )
