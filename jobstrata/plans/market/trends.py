"""Job market time series reports.

Every report first aggregates its input by date or week, so the window functions that follow scale
with the date range rather than the number of jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.times import utc_date, week_start
from jobstrata.sources.tables import read_table


def posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Gold jobs per publication date, with rolling seven-day totals, week-on-week growth and a running total.

    Only dates with jobs have a row, but the windows span calendar days. ``growth`` is null after an empty week.
    """
    daily_counts = (
        read_table(spark, data_dir, "jobs_gold")
        .filter(F.col("published").isNotNull())
        .groupBy(utc_date("published").alias("published_date"))
        .agg(F.count("*").alias("job_count"))
    )

    def sum_jobs_between(start_offset: int, end_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("published_date")).rangeBetween(
            start_offset, end_offset
        )
        return F.coalesce(F.sum("job_count").over(window), F.lit(0))

    current_week = sum_jobs_between(-6, 0)
    previous_week = sum_jobs_between(-13, -7)
    return daily_counts.withColumns(
        {
            "last_7_days": current_week,
            "previous_7_days": previous_week,
            "growth": F.try_divide(current_week - previous_week, previous_week),
            "running_total": sum_jobs_between(Window.unboundedPreceding, 0),
        }
    )


def open_jobs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and mean age of open jobs, based on each job's first-seen and last-seen dates.

    Each job is added to two running sums when it opens and subtracted when it closes, which avoids
    exploding it into one row per day.
    """
    first_day = F.unix_date("first_date")
    last_day = F.unix_date("last_date")
    cohorts = (
        _listing_spans(spark, data_dir)
        .groupBy(first_day.alias("first"), last_day.alias("last"))
        .count()
    )
    job_count = F.col("count")
    zero = F.lit(0).cast("long")
    open_close_events = F.stack(
        F.lit(2), "first", job_count, zero, "last", zero, job_count
    )
    daily_changes = (
        cohorts.select("first", open_close_events.alias("day", "opened", "closed"))
        .groupBy("day")
        .agg(
            F.sum("opened").alias("new_jobs"),
            F.sum("closed").alias("last_seen_jobs"),
            F.sum(F.col("closed") * F.col("first")).alias("closed_starts"),
        )
    )
    day_window = Window.orderBy("day")
    date_spine = daily_changes.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))
    gap_filled = date_spine.join(daily_changes, "day", "left").fillna(0)

    def sum_over_open_jobs(added: Column, removed: Column) -> Column:
        return F.sum(added - removed).over(day_window) + removed

    open_jobs = sum_over_open_jobs(F.col("new_jobs"), F.col("last_seen_jobs"))
    start_day_sum = sum_over_open_jobs(
        F.col("new_jobs") * F.col("day"), F.col("closed_starts")
    )
    return gap_filled.select(
        F.date_from_unix_date("day").alias("report_date"),
        "new_jobs",
        "last_seen_jobs",
        open_jobs.alias("open_jobs"),
        F.try_divide(open_jobs * F.col("day") - start_day_sum, open_jobs).alias(
            "mean_age_days"
        ),
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly job cohort that is still listed in each subsequent week.

    A job's cohort is the week of its first delivery. It counts as listed through the week of its last delivery,
    so a missed poll does not close the listing. Weeks start on Monday.
    """
    closure_counts = (
        _listing_spans(spark, data_dir)
        .groupBy(
            week_start("first_date").alias("cohort_week"),
            week_start("last_date").alias("last_week"),
        )
        .count()
    )

    def to_week_offset(week: Column) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    cohorts = (
        closure_counts.groupBy("cohort_week")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.max("last_week").alias("last_week"),
            F.map_from_entries(
                F.collect_list(F.struct(to_week_offset(F.col("last_week")), "count"))
            ).alias("endings"),
        )
        .withColumn(
            "weeks", to_week_offset(F.max("last_week").over(Window.partitionBy()))
        )
        .withColumn("weeks_after", F.explode(F.sequence(F.lit(0), "weeks")))
    )
    closed_in_week = F.coalesce(F.try_element_at("endings", "weeks_after"), F.lit(0))
    still_listed = F.sum(closed_in_week).over(
        Window.partitionBy("cohort_week").orderBy(F.desc("weeks_after"))
    )
    survival_counts = cohorts.select(
        "cohort_week", "weeks_after", "cohort_size", still_listed.alias("still_listed")
    )
    return survival_counts.withColumn(
        "listed_share", F.col("still_listed") / F.col("cohort_size")
    )


def _listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last delivery date of each job."""
    return (
        read_table(spark, data_dir, "silver_jobs")
        .groupBy("id")
        .agg(
            utc_date(F.min("ingested_at")).alias("first_date"),
            utc_date(F.max("ingested_at")).alias("last_date"),
        )
    )
