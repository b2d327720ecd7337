"""Health metrics for the search API and the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.times import utc_date
from jobstrata.operators.ordered import KeyOrder, lag, running_max, scan_in_order
from jobstrata.operators.quantiles import nearest_rank_percentile, rank_values
from jobstrata.sources.tables import read_table


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API errors, rate-limited requests and p95 latency per day and country.

    All attempts are counted, including retries. ``p95_ms`` is a nearest-rank percentile, not an interpolated one.
    """
    status = F.col("status")
    error_conditions = {
        "no_answer": status.isNull(),
        "rate_limited": status == 429,
        "client_errors": status.between(400, 499) & (status != 429),
        "server_errors": status >= 500,
    }
    attempts = read_table(spark, data_dir, "api_responses").withColumn(
        "request_date", utc_date("requested_at")
    )
    group_keys = ["request_date", "country"]
    return (
        rank_values(
            attempts,
            group_keys,
            "elapsed_ms",
            **{name: F.count_if(cond) for name, cond in error_conditions.items()},
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("attempts"),
            *(F.sum(name).alias(name) for name in error_conditions),
            (sum(map(F.sum, error_conditions)) / F.sum("copies")).alias("error_share"),
            nearest_rank_percentile(95).alias("p95_ms"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's offset lag at every commit.

    Commits and messages are unioned into one timeline per partition, where a running maximum gives the end
    offset at each commit. This avoids joining each commit to every earlier message.
    """
    commits = read_table(spark, data_dir, "sink_commits").withColumnRenamed(
        "committed_at", "instant"
    )
    max_offsets = commits.groupBy("sink", "partition_id", "instant").agg(
        F.max("next_offset").alias("next_offset")
    )
    messages = (
        read_table(spark, data_dir, "job_messages")
        .drop("payload")
        .withColumnRenamed("arrived_at", "instant")
    )

    def union_messages(df: DataFrame) -> DataFrame:
        return df.unionByName(messages, allowMissingColumns=True)

    # Messages have a null sink, so they sort before commits with the same timestamp.
    order = KeyOrder(
        union_messages(commits), ["partition_id"], ["instant", "sink", "msg_offset"]
    )
    timeline = order.scan(
        union_messages(max_offsets), end_offset=running_max(F.col("msg_offset") + 1)
    )
    return timeline.filter(F.col("sink").isNotNull()).select(
        "sink",
        "partition_id",
        F.col("instant").alias("committed_at"),
        "next_offset",
        "end_offset",
        F.greatest(F.col("end_offset") - F.col("next_offset"), F.lit(0)).alias(
            "offset_lag"
        ),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the topic, which the streaming queries silently skip.

    Each row describes a gap between two consecutive messages in a partition, with their arrival times.
    """
    messages = read_table(spark, data_dir, "job_messages").drop("payload")
    message = F.struct("msg_offset", "arrived_at")
    with_previous = scan_in_order(
        messages, ["partition_id"], ["msg_offset"], lower=lag(message)
    )
    missing_count = F.col("msg_offset") - F.col("lower.msg_offset") - 1
    return with_previous.filter(missing_count > 0).select(
        "partition_id",
        (F.col("lower.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        F.col("lower.arrived_at").alias("before_at"),
        F.col("arrived_at").alias("after_at"),
    )
