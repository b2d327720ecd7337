"""Per-job skill sets and skill co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.skills import normalize_skills
from jobstrata.operators.parsing import skill_events
from jobstrata.session import shuffle_partitions

PAIR_BLOCK_SIZE = 32


def job_skill_sets(messages: DataFrame) -> DataFrame:
    """Return each ``job_id`` with the sorted union of its events' ``skills``. Jobs without skills are excluded.

    Partial aggregation deduplicates within each task, so a job's group grows with its distinct skills rather than
    with its event count.
    """
    events = skill_events(messages, "job_id", "skills").filter(
        F.col("job_id").isNotNull()
    )
    mentions = events.select(
        "job_id", F.explode(normalize_skills("skills")).alias("skill")
    )
    return mentions.groupBy("job_id").agg(
        F.sort_array(F.collect_set("skill")).alias("skills")
    )


def count_pairs(skill_sets: DataFrame) -> DataFrame:
    """Count ``pair_jobs`` for each pair ``skill_a`` < ``skill_b``, from sorted ``skills`` weighted by ``jobs``.

    Every generated pair contributes to the result, so there is nothing to prune. Pairs are partially aggregated
    before the shuffle. Large sets are split into blocks that are distributed across tasks.
    """
    is_large = F.size("skills") > PAIR_BLOCK_SIZE
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("skills"), F.lit(PAIR_BLOCK_SIZE))
    )
    blocks = (
        skill_sets.filter(is_large)
        .withColumn("start", block_starts)
        .select(
            F.slice("skills", F.col("start"), F.size("skills")).alias("skills"), "jobs"
        )
        .repartition(shuffle_partitions(skill_sets.sparkSession), "skills")
    )
    left_skills = (
        skill_sets.filter(~is_large)
        .unionByName(blocks)
        .select(
            "*",
            F.posexplode(F.slice("skills", 1, PAIR_BLOCK_SIZE)).alias(
                "index", "skill_a"
            ),
        )
    )
    pairs = left_skills.withColumn(
        "skill_b", F.explode(F.slice("skills", F.col("index") + 2, F.size("skills")))
    )
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("jobs").alias("pair_jobs"))
