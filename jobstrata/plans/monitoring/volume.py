"""Ingestion volume and data freshness metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.postings import country_or_unknown
from jobstrata.functions.times import (
    MICROS_PER_HOUR,
    explode_date_range,
    micros_between,
    month_start,
    parse_iso,
    utc_date,
    week_start,
)
from jobstrata.operators.dedupe import first_per_key
from jobstrata.operators.quantiles import interpolated_percentile, rank_values
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.tables import read_table
from jobstrata.storage.versioned import SnapshotTable
from jobstrata.storage.workspace import job_folder, materialise

BASELINE_DAYS = 7

# 2**14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_LG_K = 14

# A heavy hitter accounts for more than 0.5% of all rows. The frequent-items sketch never undercounts and,
# at this size, overcounts by less than 0.1% of the rows.
HEAVY_HITTER_SHARE = 0.005
MAX_TRACKED_VALUES = 4_096
SKETCHES_PER_MERGE = 1_000


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the lag in hours from publication to first delivery, per country and week.

    Jobs whose publication date is missing, unparseable or later than their delivery are counted separately and
    excluded from the percentiles.
    """
    silver = read_table(spark, data_dir, "silver_jobs").select(
        "id", "country", "published", *DELIVERY_ORDER
    )
    jobs = first_per_key(silver, ["id"], DELIVERY_ORDER).select(
        country_or_unknown(),
        week_start(utc_date("ingested_at")).alias("week_start"),
        (micros_between(parse_iso("published"), "ingested_at") / MICROS_PER_HOUR).alias(
            "lag"
        ),
    )
    lag_hours = F.col("lag")
    group_keys = ["country", "week_start"]
    ranked = rank_values(
        jobs.withColumn("hours", F.when(lag_hours >= 0, lag_hours)),
        group_keys,
        "hours",
        undated=F.count_if(lag_hours.isNull()),
        future_dated=F.count_if(lag_hours < 0),
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("copies").alias("job_count"),
        F.sum("undated").alias("undated"),
        F.sum("future_dated").alias("future_dated"),
        interpolated_percentile(50).alias("median_hours"),
        interpolated_percentile(95).alias("p95_hours"),
    )


def ingest_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a country's delivery count is zero, below half its baseline or above twice its baseline.

    Missing dates are zero-filled for every country so that outages are detected. ``baseline`` is the median of the
    previous seven days, which is robust to a single outage. No alert is raised if it is null or zero.
    """
    daily_counts = materialise(
        read_table(spark, data_dir, "silver_jobs")
        .groupBy(country_or_unknown(), utc_date("ingested_at").alias("ingestion_date"))
        .agg(F.count_distinct("delivery_id").alias("deliveries"))
    )
    date_range = daily_counts.agg(
        F.struct(
            F.min("ingestion_date").alias("first"),
            F.max("ingestion_date").alias("last"),
        )
    )
    countries = (
        daily_counts.select("country")
        .distinct()
        .withColumn("span", date_range.scalar())
    )
    date_spine = countries.select(
        "country", explode_date_range("span.first", "span.last").alias("ingestion_date")
    )
    gap_filled = date_spine.join(
        daily_counts, ["country", "ingestion_date"], "left"
    ).fillna({"deliveries": 0})

    baseline_window = (
        Window.partitionBy("country")
        .orderBy("ingestion_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = F.sort_array(F.collect_list("deliveries").over(baseline_window))
    median = F.when(
        F.size(prior_counts) == BASELINE_DAYS, prior_counts[BASELINE_DAYS // 2]
    )
    deliveries = F.col("deliveries")
    baseline = F.col("baseline")
    alert = (
        F.when(F.coalesce(baseline, F.lit(0)) == 0, "none")
        .when(deliveries == 0, "silent")
        .when(deliveries * 2 < baseline, "low")
        .when(deliveries > baseline * 2, "high")
        .otherwise("none")
    )
    return gap_filled.withColumn("baseline", median).withColumn("alert", alert)


def daily_job_sketches(silver: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of job ids per country and day.

    Ids are hashed first because the sketch ignores empty strings.
    """
    return silver.groupBy(
        country_or_unknown(), utc_date("ingested_at").alias("day")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg(F.xxhash64("id"), SKETCH_LG_K).alias("sketch"),
    )


def merge_job_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into delivery counts and distinct job estimates per country by day, week and month."""
    periods = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    exploded_periods = F.explode(
        F.create_map(
            *(
                part
                for grain, start in periods.items()
                for part in (F.lit(grain), start)
            )
        )
    )
    distinct_jobs = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.select("*", exploded_periods.alias("grain", "period_start"))
        .groupBy("country", "grain", "period_start")
        .agg(
            F.sum("deliveries").alias("deliveries"), distinct_jobs.alias("approx_jobs")
        )
    )


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate distinct jobs per country by day, week and month.

    A job delivered on several days is counted once per week and month. ``deliveries`` is exact.
    """
    table = SnapshotTable(spark, f"{job_folder(spark, output_dir)}/daily_job_sketches")
    return merge_job_sketches(
        table.replace(daily_job_sketches(read_table(spark, data_dir, "silver_jobs")))
    )


def approx_top_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter jobs and companies in a single pass, without counting every key.

    Each task builds a frequent-items sketch. Sketches are merged in two stages so that no task receives them all.
    The final stage groups by a constant because a global aggregate fails on empty input, with no sketches to merge.
    """
    key_columns = {"job": F.col("id"), "company": F.col("company.name")}
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    top_k = F.lit(2 * int(1 / HEAVY_HITTER_SHARE))

    def build_sketch(kind: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", key_columns[kind], max_tracked
        ).alias(kind)

    def estimate_top_k(kind: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(kind), max_tracked)
        return F.call_function("approx_top_k_estimate", merged, top_k).alias(kind)

    return (
        read_table(spark, data_dir, "silver_jobs")
        .groupBy(F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(F.count("*").alias("rows"), *map(build_sketch, key_columns))
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("all_rows"), *map(estimate_top_k, key_columns))
        .unpivot("all_rows", list(key_columns), "kind", "frequent")
        .select(
            "all_rows", "kind", F.inline("frequent").alias("key_value", "approx_rows")
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") > F.col("all_rows") * HEAVY_HITTER_SHARE)
        )
        .drop("all_rows")
    )
