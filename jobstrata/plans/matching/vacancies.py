"""Detection of duplicate vacancies with different ids, within Gold and across the two feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.text import normalize_name, trim_to_null
from jobstrata.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    parse_iso,
)
from jobstrata.operators.components import connected_components, build_star_edges
from jobstrata.operators.ordered import remaining_min, running_max, scan_in_order
from jobstrata.operators.salting import with_skew_aware_totals
from jobstrata.sources.json_files import latest_adverts
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Gold rows that are reposts of the same vacancy under new ids.

    Rows match on application URL, or on company, title and location. Each cluster is a
    connected component of the match graph.
    """
    gold = read_table(spark, data_dir, "jobs_gold")
    url_key = F.array(trim_to_null("application_url"))
    name_key = F.array(
        *(
            F.lower(trim_to_null(name))
            for name in ("company_name", "job_title", "location_name")
        )
    )
    match_keys = gold.select("id", F.explode(F.array(url_key, name_key)).alias("trait"))
    non_null_keys = match_keys.filter(F.forall("trait", lambda part: part.isNotNull()))
    components = connected_components(
        build_star_edges(non_null_keys, "trait", "id")
    ).withColumnRenamed("node", "id")

    jobs = gold.select("id", "published").join(components, "id", "left")
    return with_skew_aware_totals(
        materialise(jobs.withColumn("component", F.coalesce("component", "id"))),
        ["component"],
        spread_by="id",
        cluster_id=(F.min, "id"),
        cluster_size=(F.sum, F.lit(1)),
        first_published=(F.min, "published"),
    ).select("id", "cluster_id", "cluster_size", "first_published")


def cross_feed_matches(
    spark: SparkSession, data_dir: str, within_hours: int = 72
) -> DataFrame:
    """Match each legacy feed advert to the Gold job with the same company and title that is nearest in time.

    This is a nearest as-of join over one timeline per company and title. Each advert is compared only with the
    previous and next job, which avoids a join explosion when a company posts the same title many times.
    """
    gold = read_table(spark, data_dir, "jobs_gold")
    jobs = (
        gold.select(
            *_normalised_match_columns("company_name", "job_title"),
            F.col("published").alias("instant"),
            "id"
        )
        .filter(
            (F.col("company") != "")
            & (F.col("title") != "")
            & F.col("instant").isNotNull()
        )
        .groupBy("company", "title", "instant")
        .agg(F.struct("instant", F.min("id").alias("id")).alias("job"))
    )
    adverts = latest_adverts(
        read_table(spark, data_dir, "legacy_files"), "title", "company", "created"
    ).select(
        *_normalised_match_columns("company.display_name", "title"),
        parse_iso("created").alias("instant"),
        F.col("id").alias("advert_id")
    )
    timeline = scan_in_order(
        materialise(jobs.unionByName(adverts, allowMissingColumns=True)),
        ["company", "title"],
        ["instant", "advert_id"],
        earlier=running_max(F.col("job")),
        later=remaining_min(F.col("job")),
    )

    def build_candidate(job: Column) -> Column:
        gap = F.abs(micros_between(job["instant"], "instant"))
        return F.when(
            gap <= within_hours * MICROS_PER_HOUR,
            F.struct(gap.alias("gap"), job["id"].alias("id")),
        )

    nearest = F.least(
        build_candidate(F.col("earlier")), build_candidate(F.col("later"))
    )
    return timeline.filter(F.col("advert_id").isNotNull()).select(
        "advert_id",
        nearest["id"].alias("job_id"),
        F.floor(nearest["gap"] / MICROS_PER_SECOND).alias("gap_seconds"),
    )


def _normalised_match_columns(company_col: str, title_col: str) -> list[Column]:
    return [
        normalize_name(company_col).alias("company"),
        normalize_name(title_col).alias("title"),
    ]
