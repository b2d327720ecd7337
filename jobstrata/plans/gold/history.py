"""Change history for the Gold table, and reconciliation of Gold against Silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.postings import STATE_FIELDS
from jobstrata.functions.text import join_matching_names
from jobstrata.functions.times import utc_date
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.gold import (
    gold_state,
    split_by_gold_rules,
    to_gold_columns,
    with_decimal_salaries,
)
from jobstrata.operators.ordered import KeyOrder, lead, key_total, lag, row_number
from jobstrata.schemas import DELIVERY_ORDER, GOLD_ATTRIBUTES, JOB_FIELDS
from jobstrata.sources.tables import read_table
from jobstrata.storage.versioned import SnapshotTable
from jobstrata.storage.workspace import job_folder


def job_versions(silver: DataFrame) -> DataFrame:
    """Return every version of each job, with all its fields and its validity period."""
    order = KeyOrder(silver, ["id"], DELIVERY_ORDER)
    deliveries = order.without_copies(
        silver.select("id", *DELIVERY_ORDER, F.struct(*STATE_FIELDS).alias("job"))
    )
    with_previous = order.scan(
        deliveries,
        before=lag(F.col("job")),
        delivery_no=row_number(),
        delivery_count=key_total(F.lit(1)),
    )
    paths = ["company.name" if name == "company" else name for name in STATE_FIELDS]
    changed_fields = F.when(
        F.col("before").isNotNull(), _changed_fields("job", "before", paths)
    )
    changes = with_previous.withColumn("changed_fields", changed_fields).filter(
        ~F.col("changed_fields").eqNullSafe("")
    )
    versions = order.scan(
        changes,
        version_no=row_number(),
        successor=lead(F.struct("ingested_at", "delivery_no")),
    )
    end_delivery_no = F.coalesce("successor.delivery_no", F.col("delivery_count") + 1)
    return versions.select("*", "job.*").select(
        *JOB_FIELDS,
        "version_no",
        F.col("ingested_at").alias("valid_from"),
        F.col("successor.ingested_at").alias("valid_to"),
        (end_delivery_no - F.col("delivery_no")).alias("deliveries"),
        "changed_fields",
    )


def job_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history that Gold overwrites as an SCD Type 2 table: each job's versions and their changed fields.

    A version is valid from ``valid_from`` until the next one starts; ``deliveries`` counts the identical deliveries
    it covers. Reverting to an earlier state creates a new version.
    """
    table = SnapshotTable(spark, f"{job_folder(spark, output_dir)}/job_history")
    history = table.replace(job_versions(read_table(spark, data_dir, "silver_jobs")))
    version_columns = (
        "version_no",
        "valid_from",
        "valid_to",
        "deliveries",
        "changed_fields",
    )
    return history.select("id", *version_columns, "title", "salary_min", "salary_max")


def gold_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed, unchanged and rejected rows from merging each day's deliveries into Gold.

    No merge is run. A job's prior state is its state on the previous day it was delivered, so a single
    window over at most one row per job and day computes all days at once.
    """
    deliveries = read_table(spark, data_dir, "silver_jobs").withColumn(
        "ingestion_date", utc_date("ingested_at")
    )
    accepted, rejected = split_by_gold_rules(deliveries)
    restored = read_table(spark, data_dir, "jobs_gold").select(
        "id", gold_state().alias("state")
    )
    # Restored rows have a null date, so they sort first and count as Gold's initial inserts.
    states = _last_states(accepted, "ingestion_date").unionByName(
        restored, allowMissingColumns=True
    )
    previous = F.lag("state").over(Window.partitionBy("id").orderBy("ingestion_date"))
    effect = (
        F.when(previous.isNull(), "inserted")
        .when(previous == F.col("state"), "unchanged")
        .otherwise("changed")
    )
    rejects = (
        rejected.select("ingestion_date", "delivery_id")
        .distinct()
        .select("ingestion_date", F.lit("rejected"))
    )
    effects = ("inserted", "changed", "unchanged", "rejected")
    daily_counts = (
        states.select("ingestion_date", effect.alias("effect"))
        .union(rejects)
        .groupBy("ingestion_date")
        .agg(*(F.count_if(F.col("effect") == name).alias(name) for name in effects))
    )
    with_running_total = daily_counts.withColumn(
        "gold_rows", F.sum("inserted").over(Window.orderBy("ingestion_date"))
    )
    return with_running_total.filter(F.col("ingestion_date").isNotNull())


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold with Silver's latest valid deliveries, flagging missing, different and Gold-only jobs.

    Returns one row per id in either table. When ``status`` is ``different``, ``differing`` lists the columns.
    """
    accepted, _ = split_by_gold_rules(read_table(spark, data_dir, "silver_jobs"))
    gold = read_table(spark, data_dir, "jobs_gold").select(
        "id", gold_state().alias("served")
    )
    is_different = F.col("state") != F.col("served")
    status = (
        F.when(F.col("served").isNull(), "missing_in_gold")
        .when(F.col("state").isNull(), "only_in_gold")
        .when(is_different, "different")
        .otherwise("same")
    )
    differing_fields = F.when(
        is_different, _changed_fields("state", "served", sorted(GOLD_ATTRIBUTES))
    )
    joined = _last_states(accepted).join(gold, "id", "full")
    return joined.select(
        "id", status.alias("status"), differing_fields.alias("differing")
    )


def _last_states(accepted: DataFrame, *group_columns: str) -> DataFrame:
    """Return the Gold ``state`` of the latest delivery per job and ``group_columns``. Descriptions are not shuffled."""
    projected = with_decimal_salaries(
        to_gold_columns(accepted, *group_columns, *DELIVERY_ORDER)
    )
    states = projected.select(
        "id", *group_columns, *DELIVERY_ORDER, gold_state().alias("state")
    )
    return last_per_key(states, ["id", *group_columns], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )


def _changed_fields(left: str, right: str, paths: Sequence[str]) -> Column:
    """Compare two structs at each of ``paths`` and return the names of the top-level fields that differ."""
    return join_matching_names(
        {
            path.split(".")[0]: ~F.col(f"{left}.{path}").eqNullSafe(
                F.col(f"{right}.{path}")
            )
            for path in paths
        }
    )
