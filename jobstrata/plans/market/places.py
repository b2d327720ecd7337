"""Reports on the geographic distribution of jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.postings import company_name, country_or_unknown
from jobstrata.functions.text import trim_to_null
from jobstrata.functions.times import month_start, utc_date
from jobstrata.operators.dedupe import last_per_key
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.json_files import latest_adverts
from jobstrata.sources.tables import read_table


def jobs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct jobs, companies and jobs also listed in other countries, per searched country.

    Remote jobs appear under several countries, so the ``job_share`` values can add up to more than 1.
    """
    deliveries = (
        read_table(spark, data_dir, "silver_jobs")
        .select("id", F.lower(trim_to_null("country")).alias("country"), company_name())
        .filter(F.col("country").isNotNull())
    )
    jobs = deliveries.groupBy("id").agg(F.collect_set("country").alias("countries"))
    job_counts = (
        jobs.select(
            (F.size("countries") > 1).alias("is_shared"),
            F.posexplode("countries").alias("index", "country"),
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if("is_shared").alias("shared_jobs"),
            F.count_if(F.col("index") == 0).alias("counted_once"),
        )
        .withColumn(
            "job_share",
            F.col("job_count") / F.sum("counted_once").over(Window.partitionBy()),
        )
    )
    company_counts = deliveries.groupBy("country").agg(
        F.count_distinct("company_name").alias("company_count")
    )
    report = job_counts.join(company_counts, "country")
    return report.select(
        "country", "job_count", "company_count", "shared_jobs", "job_share"
    )


def remote_vs_onsite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote and on-site jobs per country and first-seen month, using each job's latest delivery.

    ``remote_share`` excludes jobs where ``has_remote`` is null.
    """
    deliveries = read_table(spark, data_dir, "silver_jobs").select(
        "id", "country", "has_remote", *DELIVERY_ORDER
    )
    jobs = last_per_key(
        deliveries, ["id"], DELIVERY_ORDER, first_seen=F.min("ingested_at")
    )
    is_remote = F.col("has_remote")
    return jobs.groupBy(
        country_or_unknown(), month_start(utc_date("first_seen")).alias("month_start")
    ).agg(
        F.count_if(is_remote).alias("remote_jobs"),
        F.count_if(~is_remote).alias("onsite_jobs"),
        F.count_if(is_remote.isNull()).alias("unstated_jobs"),
        F.avg(is_remote.cast("int")).alias("remote_share"),
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legacy feed adverts and companies at every level of the location hierarchy, with centroids.

    The latest record of each advert counts towards every prefix of its area path: country, country and region, and
    so on. A centroid is the mean position of the adverts that have both coordinates.
    """
    legacy_files = read_table(spark, data_dir, "legacy_files")
    area_levels = (
        latest_adverts(legacy_files, "location", "company", "latitude", "longitude")
        .withColumn("area", F.array_compact("location.area"))
        .select("*", F.posexplode("area").alias("index", "name"))
    )
    depth = F.col("index") + 1
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return area_levels.groupBy(
        depth.alias("depth"),
        F.array_join(F.slice("area", 1, depth), " > ").alias("area_path"),
    ).agg(
        F.count("*").alias("advert_count"),
        F.count_distinct("company.display_name").alias("company_count"),
        F.avg(F.when(has_coordinates, F.col("latitude"))).alias("mean_latitude"),
        F.avg(F.when(has_coordinates, F.col("longitude"))).alias("mean_longitude"),
    )
