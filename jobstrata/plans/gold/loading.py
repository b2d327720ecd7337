"""Batch load from Silver to Gold: projection, validation, staging and upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.text import join_matching_names
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.gold import (
    is_valid_for_gold,
    get_latest_deliveries,
    split_by_gold_rules,
    to_gold_columns,
    with_decimal_salaries,
    with_double_salaries,
)
from jobstrata.operators.ranking import top_n
from jobstrata.schemas import DELIVERY_ORDER, GOLD_ATTRIBUTES, MONEY_TYPE, SALARY_FIELDS
from jobstrata.sources.tables import read_table
from jobstrata.storage.databases import serving_database
from jobstrata.storage.gold import changes_from_deliveries, is_from_feed
from jobstrata.storage.lake import Lake
from jobstrata.storage.versioned import SnapshotTable

STAGE_TABLE = "jobs_gold_stage"


def gold_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every Silver delivery to the Gold schema: rename and flatten columns and parse the publication time."""
    return to_gold_columns(read_table(spark, data_dir, "silver_jobs"), "delivery_id")


def gold_rule_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each delivery passes Gold validation, the salaries Gold would store, and any that fail the cast.

    With ``strict``, an invalid delivery raises an error.
    """
    bad_casts = {
        name: F.col(name).isNotNull() & F.col(name).try_cast(MONEY_TYPE).isNull()
        for name in SALARY_FIELDS
    }
    check_columns = {
        "is_accepted": is_valid_for_gold(strict),
        "lost_salaries": join_matching_names(bad_casts),
    }
    checked = with_decimal_salaries(
        read_table(spark, data_dir, "silver_jobs").withColumns(check_columns)
    )
    return with_double_salaries(checked).select(
        "delivery_id", "id", "is_accepted", *SALARY_FIELDS, "lost_salaries"
    )


def gold_stage_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the database's staging table with each job's latest valid delivery.

    Deliveries without a title are first quarantined in the ``rejected_deliveries`` folder, so they cannot supersede
    an earlier valid one. The result is read back from the database.
    """
    lake = Lake(spark, output_dir)
    silver = read_table(spark, data_dir, "silver_jobs")
    _quarantine_rejects(lake, silver)
    database = serving_database(spark, lake.folder)
    database.replace(STAGE_TABLE, get_latest_deliveries(silver))
    return database.read(STAGE_TABLE, split_by="delivery_id").select(
        "id", *GOLD_ATTRIBUTES
    )


def gold_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert Silver into a restored Gold table and label each row as inserted, updated or kept.

    A job's latest delivery with a title overwrites its entire row, including nulls; nothing is deleted. Deliveries
    without a title are quarantined in the ``rejected_deliveries`` folder, or fail the job with ``strict``. The merge
    is committed atomically.
    """
    lake = Lake(spark, output_dir)
    restored = read_table(spark, data_dir, "jobs_gold")
    silver = read_table(spark, data_dir, "silver_jobs")
    lake.gold.start_from(restored)
    accepted = _quarantine_rejects(lake, silver, strict)
    lake.gold.upsert(
        changes_from_deliveries(last_per_key(accepted, ["id"], DELIVERY_ORDER))
    )

    merged = lake.gold.read(is_from_feed().alias("is_merged"))
    joined = merged.join(
        restored.select("id", F.lit(True).alias("was_there")), "id", "left"
    )
    action = (
        F.when(~F.col("is_merged"), "kept")
        .when(F.col("was_there"), "updated")
        .otherwise("inserted")
    )
    return with_double_salaries(
        joined.withColumn("action", action).drop("is_merged", "was_there")
    )


def recent_gold(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recently upserted Gold rows."""
    latest = top_n(
        read_table(spark, data_dir, "jobs_gold"),
        [F.desc_nulls_last("updated_at"), F.asc("id")],
        count,
    )
    return latest.select(
        "place", "id", "job_title", "company_name", "location_name", "published"
    )


def _quarantine_rejects(
    lake: Lake, silver: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine the deliveries that fail Gold validation and return the valid ones."""
    accepted, rejected = split_by_gold_rules(silver, strict)
    SnapshotTable(lake.spark, lake.path("rejected_deliveries")).replace(rejected)
    return accepted
