"""Salary statistics. Currencies are never mixed or converted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions import pay
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.quantiles import interpolated_percentile, rank_values
from jobstrata.schemas import DELIVERY_ORDER, SALARY_FIELDS
from jobstrata.sources.tables import read_table

DASHBOARD_PERCENTILES = (10, 25, 50, 75, 90)


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the salary range, mean and exact quartiles of each job title per currency.

    A job's pay is the midpoint of its salary range. Only Gold jobs with a positive, ordered range and a currency
    are included. Outliers are not removed.
    """
    jobs = (
        read_table(spark, data_dir, "jobs_gold")
        .filter(pay.is_priced())
        .withColumns(
            {
                "currency": pay.currency(),
                "title": F.lower(F.trim("job_title")),
                "pay": pay.midpoint(),
            }
        )
    )
    group_keys = ["currency", "title"]
    return (
        rank_values(
            jobs,
            group_keys,
            "pay",
            lowest=F.min("salary_min"),
            highest=F.max("salary_max"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("job_count"),
            F.min("lowest").cast("double").alias("lowest"),
            F.max("highest").cast("double").alias("highest"),
            (F.sum(F.col("pay") * F.col("copies")) / F.sum("copies")).alias("mean_pay"),
            interpolated_percentile(25).alias("p25_pay"),
            interpolated_percentile(50).alias("median_pay"),
            interpolated_percentile(75).alias("p75_pay"),
        )
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per currency from each job's latest delivery, using a bounded-size sketch."""
    silver = read_table(spark, data_dir, "silver_jobs")
    deliveries = silver.select("id", *SALARY_FIELDS, "salary_currency", *DELIVERY_ORDER)
    estimates = F.percentile_approx(
        pay.midpoint(), [percent / 100 for percent in DASHBOARD_PERCENTILES]
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(DASHBOARD_PERCENTILES)), "estimates")
    )
    return (
        last_per_key(deliveries, ["id"], DELIVERY_ORDER)
        .filter(pay.is_priced())
        .groupBy(pay.currency().alias("currency"))
        .agg(F.count("*").alias("job_count"), estimates.alias("estimates"))
        .select("*", exploded_percentiles.alias("pct", "approx_pay"))
        .select("currency", "pct", "job_count", "approx_pay")
    )
