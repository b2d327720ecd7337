"""Skill co-occurrence analysis based on each job's skill events."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.operators.set_similarity import nearest_sets
from jobstrata.operators.skill_sets import count_pairs, job_skill_sets
from jobstrata.schemas import build_struct
from jobstrata.session import create_empty_df, shuffle_partitions
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job count and lift (observed over expected co-occurrence) of each skill pair.

    Skills are collected from all of a job's events, trimmed and lower-cased. Pairs are generated once per distinct set.
    """
    jobs = job_skill_sets(read_table(spark, data_dir, "skill_messages"))
    skill_sets = materialise(jobs.groupBy("skills").agg(F.count("*").alias("jobs")))
    skill_counts = (
        skill_sets.select(F.explode("skills").alias("skill"), "jobs")
        .groupBy("skill")
        .agg(F.sum("jobs"))
    )
    total_jobs = skill_sets.agg(F.sum("jobs")).scalar()
    lift = (
        F.col("pair_jobs").cast("double")
        * total_jobs
        / (F.col("jobs_a").cast("double") * F.col("jobs_b"))
    )
    return (
        count_pairs(skill_sets)
        .join(skill_counts.toDF("skill_a", "jobs_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "jobs_b"), "skill_b")
        .select(
            "skill_a", "skill_b", "pair_jobs", "jobs_a", "jobs_b", lift.alias("lift")
        )
    )


def skill_bundles(
    spark: SparkSession, data_dir: str, min_percent: int = 1, min_jobs: int = 5
) -> DataFrame:
    """Mine frequent skill itemsets of any size found in at least ``min_jobs`` jobs and ``min_percent``% of all jobs."""
    skill_sets = materialise(
        job_skill_sets(read_table(spark, data_dir, "skill_messages")).select("skills")
    )
    total_jobs = skill_sets.count()
    min_count = max(min_jobs, -(-total_jobs * min_percent // 100))
    if total_jobs < min_count:
        return create_empty_df(
            spark,
            build_struct(
                bundle="string",
                skill_count="integer",
                job_count="long",
                support="double",
            ),
        )
    # FP-growth uses ceil(minSupport * total_jobs). Subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(
        itemsCol="skills",
        minSupport=(min_count - 0.5) / total_jobs,
        numPartitions=shuffle_partitions(spark),
    )
    return fp_growth.fit(skill_sets).freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("bundle"),
        F.size("items").alias("skill_count"),
        F.col("freq").alias("job_count"),
        (F.col("freq") / total_jobs).alias("support"),
    )


def similar_jobs(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    threshold: float = 0.5,
    miss_chance: float = 0.005,
) -> DataFrame:
    """Return up to ``count`` nearest neighbours per job with a skill Jaccard similarity of at least ``threshold``.

    The search is approximate: the false negative probability for a neighbour is at most ``miss_chance``, and much
    lower when its similarity is well above the threshold.
    """
    skill_sets = job_skill_sets(read_table(spark, data_dir, "skill_messages")).toDF(
        "id", "members"
    )
    neighbours = nearest_sets(skill_sets, count, threshold, miss_chance)
    return neighbours.toDF("job_id", "place", "similar_job_id", "similarity")
