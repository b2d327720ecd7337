"""Demand reports for the core skills: weekly trends, salary premiums and agreement with skill events."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions import pay
from jobstrata.functions.skills import CORE_SKILLS, normalize_skills, match_skills
from jobstrata.functions.times import utc_date, week_start
from jobstrata.operators.parsing import skill_events
from jobstrata.operators.quantiles import interpolated_percentile, rank_values
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.tables import read_table


def skill_demand_trend(
    spark: SparkSession, data_dir: str, skills: Sequence[str] = CORE_SKILLS
) -> DataFrame:
    """Compute the weekly share of new jobs that mention each skill, along with the previous week's share.

    Each job is assigned to the week of its first delivery, and skills are matched against its latest description.
    """
    weekly_df = (
        _latest_verdicts(spark, data_dir, skills)
        .select(
            week_start(utc_date("first_seen")).alias("week_start"),
            F.inline_outer("verdicts"),
        )
        .groupBy("week_start", "skill")
        .agg(
            F.count("*").alias("job_count"), F.count_if("is_asked").alias("skill_jobs")
        )
        .withColumn("skill_share", F.col("skill_jobs") / F.col("job_count"))
    )
    previous_week_window = (
        Window.partitionBy("skill")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "previous_share", F.max("skill_share").over(previous_week_window)
    )


def skill_salary_premium(
    spark: SparkSession, data_dir: str, skills: Sequence[str] = CORE_SKILLS
) -> DataFrame:
    """Compare the exact median salary of jobs with and without each skill, per currency.

    A ``pay_ratio`` above 1 means that jobs mentioning the skill pay more. It is not adjusted for seniority or role.
    """
    jobs_df = (
        read_table(spark, data_dir, "jobs_gold")
        .filter(F.col("job_description").isNotNull() & pay.is_priced())
        .withColumn("verdicts", match_skills("job_description", skills))
        .withColumns({"currency": pay.currency(), "pay": pay.midpoint()})
        .select("currency", "pay", F.inline_outer("verdicts"))
    )
    group_keys = ["currency", "skill", "is_asked"]
    has_skill = F.col("is_asked")
    return (
        rank_values(jobs_df, group_keys, "pay")
        .groupBy(*group_keys)
        .agg(F.sum("copies").alias("jobs"), interpolated_percentile(50).alias("median"))
        .groupBy("currency", "skill")
        .agg(
            F.sum(F.when(has_skill, F.col("jobs")).otherwise(0)).alias("jobs_with"),
            F.sum(F.when(~has_skill, F.col("jobs")).otherwise(0)).alias("jobs_without"),
            F.max(F.when(has_skill, F.col("median"))).alias("median_with"),
            F.max(F.when(~has_skill, F.col("median"))).alias("median_without"),
        )
        .withColumn("pay_ratio", F.col("median_with") / F.col("median_without"))
    )


def skill_source_agreement(
    spark: SparkSession, data_dir: str, skills: Sequence[str] = CORE_SKILLS
) -> DataFrame:
    """Count, per skill, the jobs on which descriptions and skill events agree and disagree.

    Only jobs with both a description and an event with a non-null skill list are included. A high ``declared_only``
    count suggests that description matching is missing a spelling of the skill.
    """
    events_df = skill_events(
        read_table(spark, data_dir, "skill_messages"), "job_id", "skills"
    )
    declared_df = (
        events_df.filter(F.col("skills").isNotNull())
        .select(F.col("job_id").alias("id"), normalize_skills("skills").alias("skills"))
        .groupBy("id")
        .agg(
            F.array(
                *(
                    F.bool_or(F.array_contains("skills", skill.lower()))
                    for skill in skills
                )
            ).alias("declared")
        )
    )
    flags_df = (
        _latest_verdicts(spark, data_dir, skills)
        .select("id", "verdicts.is_asked")
        .join(declared_df, "id")
    )

    def count_agreement(index: int, skill: str) -> Column:
        is_described = F.col("is_asked")[index]
        is_declared = F.col("declared")[index]
        return F.struct(
            F.lit(skill).alias("skill"),
            F.count_if(is_described & is_declared).alias("in_both"),
            F.count_if(is_described & ~is_declared).alias("described_only"),
            F.count_if(~is_described & is_declared).alias("declared_only"),
            F.count_if(~is_described & ~is_declared).alias("in_neither"),
        )

    return flags_df.agg(
        F.array(*starmap(count_agreement, enumerate(skills))).alias("skills")
    ).select(F.inline("skills"))


def _latest_verdicts(
    spark: SparkSession, data_dir: str, skills: Sequence[str]
) -> DataFrame:
    """Return ``first_seen`` and the skill matches in the latest non-null description for each job that has one."""
    description_order = F.when(
        F.col("description").isNotNull(), F.struct(*DELIVERY_ORDER)
    )
    return (
        read_table(spark, data_dir, "silver_jobs")
        .groupBy("id")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max_by("description", description_order).alias("text"),
        )
        .filter(F.col("text").isNotNull())
        .select("id", "first_seen", match_skills("text", skills).alias("verdicts"))
    )
