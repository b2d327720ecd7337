"""Connected components by graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
step relabels every node with the lowest-ranked node among itself and its neighbours, then drops
self-loops. Under a random ordering the graph shrinks by a constant factor per step, so even a long
chain needs only logarithmically many steps, each cheaper than the one before.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.operators.salting import lookup, with_skew_aware_totals
from jobstrata.storage.workspace import materialise


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Connect each group with edges (``a``, ``b``) from its minimum node to the rest, avoiding quadratic all-pairs edges."""
    with_centre = with_skew_aware_totals(
        members, [group_col], node_col, centre=(F.min, node_col)
    )
    return with_centre.select(
        F.col("centre").alias("a"), F.col(node_col).alias("b")
    ).filter(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, which is identified by one of its nodes."""
    label_mappings = []
    edges = materialise(edges.filter(F.col("a") != F.col("b")))
    while not label_mappings or not edges.isEmpty():
        endpoints = _explode_endpoints(edges, step=len(label_mappings))
        label_mappings.append(
            endpoints.groupBy("node").agg(F.min("choice")["name"].alias("name"))
        )
        edges = materialise(_contract_edges(endpoints))

    components = label_mappings.pop().withColumnRenamed("name", "component")
    for mapping in reversed(label_mappings):
        resolved = lookup(
            mapping,
            components.withColumnRenamed("node", "name"),
            ["name"],
            spread_by="node",
        )
        components = resolved.select(
            "node", F.coalesce("component", "name").alias("component")
        )
    return components


def _explode_endpoints(edges: DataFrame, step: int) -> DataFrame:
    """Return one row per edge endpoint, with the edge's lower-ranked node as its ``choice``.

    The natural ordering comes first because it collapses star edges in one step. Each ordering is used twice
    in a row: the first pass moves a star's centre to its lowest-ranked node, and the second collapses it.
    """

    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(step // 2), node_col) if step > 1 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("name"))

    with_choice = edges.withColumn("choice", F.least(sort_key("a"), sort_key("b")))
    return with_choice.select(
        F.struct("a", "b").alias("link"),
        "choice",
        F.explode(F.array("a", "b")).alias("node"),
    )


def _contract_edges(endpoints: DataFrame) -> DataFrame:
    relabelled = with_skew_aware_totals(
        endpoints, ["node"], "link", chosen=(F.min, "choice")
    )
    edges = relabelled.groupBy("link").agg(
        F.min("chosen.name").alias("a"), F.max("chosen.name").alias("b")
    )
    return edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
