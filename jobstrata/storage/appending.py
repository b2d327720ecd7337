"""Idempotent appends to plain Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.storage import files


def find_missing_rows(path: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys are not yet stored at ``path``, skipping files outside the input's first-key range."""
    spark = df.sparkSession
    if not files.exists(spark, path):
        return df
    in_range = F.col(keys[0]).between(*df.agg(F.min(keys[0]), F.max(keys[0])).first())
    existing_keys_df = (
        spark.read.schema(df.select(*keys).schema)
        .parquet(path)
        .filter(in_range)
        .distinct()
    )
    return df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)


def append_missing(path: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append rows with new keys and return the full dataset at ``path``, read with the input schema."""
    find_missing_rows(path, df, keys).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
