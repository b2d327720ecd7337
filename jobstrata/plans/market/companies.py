"""Company-level hiring reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.postings import company_name
from jobstrata.functions.text import is_blank
from jobstrata.functions.times import month_start, utc_date
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.ranking import top_n, top_n_per_group
from jobstrata.schemas import DELIVERY_ORDER, SALARY_FIELDS
from jobstrata.sources.tables import read_table
from jobstrata.storage.databases import serving_database
from jobstrata.storage.versioned import SnapshotTable
from jobstrata.storage.workspace import job_folder

SERVING_TABLE = "company_jobs"


def jobs_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver deliveries per company name, including redeliveries of the same job."""
    names = (
        read_table(spark, data_dir, "silver_jobs")
        .select(company_name())
        .filter(F.col("company_name").isNotNull())
    )
    return names.groupBy("company_name").agg(F.count("*").alias("job_count"))


def top_companies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the companies with the most deliveries in Silver."""
    return top_n(
        jobs_by_company(spark, data_dir),
        [F.desc("job_count"), F.asc("company_name")],
        count,
    )


def distinct_jobs_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct jobs and deliveries per job for each company, using each job's latest company name."""
    deliveries = (
        read_table(spark, data_dir, "silver_jobs")
        .select("id", company_name(), *DELIVERY_ORDER)
        .distinct()
    )
    jobs = last_per_key(
        deliveries,
        ["id"],
        DELIVERY_ORDER,
        deliveries=F.count("*"),
        first_seen=F.min("ingested_at"),
    )
    return (
        jobs.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count("*").alias("job_count"),
            F.sum("deliveries").alias("deliveries"),
            F.avg("deliveries").alias("deliveries_per_job"),
            F.min("first_seen").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def serve_company_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard serving table with job and delivery counts per company."""
    database = serving_database(spark, job_folder(spark, output_dir))
    database.replace(SERVING_TABLE, distinct_jobs_by_company(spark, data_dir))
    return database.read(SERVING_TABLE, split_by="first_seen")


def top_companies_by_location(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top companies by job count for each location in Gold, with their share of its jobs."""
    company_counts = (
        read_table(spark, data_dir, "jobs_gold")
        .filter(~is_blank("location_name") & ~is_blank("company_name"))
        .groupBy("location_name", "company_name")
        .agg(F.count("*").alias("job_count"))
    )
    location_totals = company_counts.groupBy("location_name").agg(
        F.sum("job_count").alias("location_jobs")
    )
    top_ranked = top_n_per_group(
        company_counts, ["location_name"], [F.desc("job_count"), "company_name"], count
    )
    share = F.col("job_count") / F.col("location_jobs")
    return top_ranked.join(location_totals, "location_name").select(
        "location_name",
        "place",
        "company_name",
        "job_count",
        share.alias("location_share"),
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's aggregate cube over company, location and publication month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: company (4), location (2) and month (1). Rows are
    pre-aggregated at the finest grain so that the cube does not expand every Gold row eightfold.
    """
    dimensions = ("company_name", "location_name", "month_start")
    pre_aggregated = (
        read_table(spark, data_dir, "jobs_gold")
        .withColumn("month_start", month_start(utc_date("published")))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("jobs"),
            F.count(F.coalesce(*SALARY_FIELDS)).alias("salaried"),
            F.max("published").alias("latest"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("jobs").alias("job_count"),
        F.sum("salaried").alias("with_salary"),
        F.max("latest").alias("latest_published"),
    )
    table = SnapshotTable(spark, f"{job_folder(spark, output_dir)}/dashboard_cube")
    return table.replace(
        cube.select(
            "rolled_up", *dimensions, "job_count", "with_salary", "latest_published"
        )
    )
