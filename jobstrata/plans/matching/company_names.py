"""Fuzzy matching and canonicalisation of company names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstrata.functions.postings import company_name
from jobstrata.functions.text import normalize_name, digest
from jobstrata.operators.components import connected_components
from jobstrata.operators.salting import lookup, with_group_totals
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise

# Shorter names are too often one edit away from a different company's name.
MIN_FUZZY_MATCH_LENGTH = 8


def build_single_edit_edges(normalised_names: DataFrame) -> DataFrame:
    """Build edges that connect all distinct ``form`` values at Levenshtein distance 1.

    Blocking keys are generated by substituting or inserting a wildcard at each position. Two values are one
    edit apart if and only if they share a key, so block size is bounded by the size of the alphabet.
    """
    name = F.col("form")

    def build_blocking_keys(replace_len: int) -> Column:
        positions = F.sequence(F.lit(1), F.length(name) + 1 - replace_len)
        return F.transform(
            positions, lambda pos: digest(F.overlay(name, F.lit("*"), pos, replace_len))
        )

    keyed_names = normalised_names.select(
        name,
        F.explode(F.concat(build_blocking_keys(1), build_blocking_keys(0))).alias(
            "spelling"
        ),
    )
    edges = keyed_names.select(
        F.min(name).over(Window.partitionBy("spelling")).alias("a"), name.alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to a canonical name: the most frequent of its case, punctuation and typo variants.

    Names are normalised to lower-case letters and digits. Those with at least eight characters also match at edit
    distance 1, and matches are clustered transitively.
    """
    names = materialise(
        read_table(spark, data_dir, "silver_jobs")
        .select(company_name(), "id")
        .filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count_distinct("id").alias("job_count"))
        .withColumn("form", normalize_name("company_name"))
    )
    fuzzy_candidates = (
        names.select("form")
        .filter(F.length("form") >= MIN_FUZZY_MATCH_LENGTH)
        .distinct()
    )
    components = connected_components(
        build_single_edit_edges(fuzzy_candidates)
    ).withColumnRenamed("node", "form")
    # A name without letters or digits is its own cluster key, which cannot collide with a normalised name.
    cluster_key = F.coalesce("component", F.nullif("form", F.lit("")), "company_name")
    return with_group_totals(
        lookup(names, components, ["form"], spread_by="company_name").withColumn(
            "cluster", cluster_key
        ),
        ["cluster"],
        spread_by="company_name",
        most_used=(
            F.min,
            F.struct((-F.col("job_count")).alias("rank"), "company_name"),
        ),
        cluster_size=(F.sum, F.lit(1)),
    ).select(
        "company_name",
        "job_count",
        F.col("most_used.company_name").alias("canonical_name"),
        "cluster_size",
    )
