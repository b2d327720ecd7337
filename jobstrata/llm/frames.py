"""DataFrame helpers for passing input columns through an operator and joining results back to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.salting import fits_broadcast, lookup
from jobstrata.storage.workspace import materialise_as_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_columns(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the added working ``columns``."""
    return input_df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_columns(packed_df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns, overwriting input columns of the same name."""
    results = {name: F.col(name) for name in names} | results
    fields = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name in results or name.lower() not in results
    )
    columns = {name: F.col("row")[name] for name in fields} | results
    return packed_df.select(*(value.alias(name) for name, value in columns.items()))


def get_struct_fields(df: DataFrame, struct_col: str) -> dict[str, Column]:
    """Return the fields of a struct column, keyed by name."""
    return {
        name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }


def document_key() -> Column:
    """Build a non-null key that sorts documents by ID (nulls last) and distinguishes texts that share an ID.

    Its type exactly matches the type read back from Parquet. Otherwise, a join with materialised keys would need a
    cast and an extra shuffle.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<lacks_id boolean, doc_id long, text_hash long>")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a materialised table with one row per key, using a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return lookup(df, lookup_df, keys, spread_by)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared workspace and have Spark clean up the now-unused shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_as_parquet(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
