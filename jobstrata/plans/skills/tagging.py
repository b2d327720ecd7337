"""Skill tagging for job descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.postings import flat_job_columns
from jobstrata.functions.skills import CORE_SKILLS, skill_flag_columns
from jobstrata.operators.term_search import find_terms
from jobstrata.schemas import DELIVERY_FIELDS
from jobstrata.sources.tables import read_table
from jobstrata.storage.databases import serving_database
from jobstrata.storage.workspace import job_folder

SERVED_TABLE = "gold_job_skills"


def skill_flags(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = CORE_SKILLS,
    show: int = 20,
) -> DataFrame:
    """Flag the skills that appear as whole words in each delivery's description, and print a sample.

    "PL/SQL" matches SQL, while "NoSQL" and "JavaScript" match nothing. A null description produces null flags.
    """
    flag_columns = skill_flag_columns("description", skills)
    flagged_df = read_table(spark, data_dir, "silver_jobs").withColumns(flag_columns)
    result_df = flagged_df.select(
        "delivery_id", "id", F.col("title").alias("job_title"), *flag_columns
    )
    if show:
        result_df.show(show, truncate=60)
    return result_df


def skill_serving_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skills: Sequence[str] = CORE_SKILLS,
) -> DataFrame:
    """Overwrite the serving table with the Silver records, adding skill flags and dropping descriptions."""
    silver_df = read_table(spark, data_dir, "silver_jobs").select(
        *DELIVERY_FIELDS, *flat_job_columns()
    )
    database = serving_database(spark, job_folder(spark, output_dir))
    database.replace(
        SERVED_TABLE,
        silver_df.withColumns(skill_flag_columns("description", skills)).drop(
            "description"
        ),
    )
    return database.read(SERVED_TABLE, split_by="delivery_id")


def skill_term_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each Gold job with skills from the curated term list, including aliases and names with symbols.

    Returns one row per job and matched skill. ``term_count`` is the number of the skill's terms that matched.
    """
    descriptions_df = read_table(spark, data_dir, "jobs_gold").select(
        "id", F.col("job_description").alias("text")
    )
    matches_df = find_terms(descriptions_df, read_table(spark, data_dir, "skill_terms"))
    return matches_df.groupBy("id", "skill").agg(F.count("*").alias("term_count"))
