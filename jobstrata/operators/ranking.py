"""Top-N ranking for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task applies the limit locally before ranking."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
