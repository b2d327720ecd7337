"""Clustering of jobs into role families by required skills, regardless of title."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.operators.skill_sets import job_skill_sets
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise

# Feature hashing avoids building a vocabulary and keeps the model size fixed.
NUM_SKILL_FEATURES = 1 << 13


def role_clusters(
    spark: SparkSession, data_dir: str, families: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster jobs into role families with k-means on their skill sets, and label each family with its top skill."""
    hasher = HashingTF(
        inputCol="skills",
        outputCol="features",
        numFeatures=NUM_SKILL_FEATURES,
        binary=True,
    )
    jobs = materialise(
        hasher.transform(job_skill_sets(read_table(spark, data_dir, "skill_messages")))
    )
    # Spark's k-means fails with fewer than two distinct feature vectors.
    vector_hash = F.xxhash64("features")
    if jobs.agg(F.min(vector_hash) < F.max(vector_hash)).first()[0]:
        clustered = (
            KMeans(k=families, seed=seed, predictionCol="cluster_no")
            .fit(jobs)
            .transform(jobs)
        )
    else:
        clustered = jobs.withColumn("cluster_no", F.lit(0))
    top_skills = (
        clustered.select("cluster_no", F.explode("skills").alias("skill"))
        .groupBy("cluster_no", "skill")
        .count()
        .groupBy("cluster_no")
        .agg(F.min_by("skill", F.struct(-F.col("count"), "skill")).alias("top_skill"))
    )
    # top_skills has one row per cluster, so it is safe to broadcast.
    return clustered.join(F.broadcast(top_skills), "cluster_no").select(
        "job_id", F.size("skills").alias("skill_count"), "cluster_no", "top_skill"
    )
