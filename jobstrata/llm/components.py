"""Connected components over integer node IDs, computed by contracting a bounded range of edges in each task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.frames import join_lookup, stored
from jobstrata.llm.tasks import Batches

EDGES_PER_TASK = 1_000_000


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[root]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``high`` > ``low``) with the smallest node ID in its ``component``.

    Edges are range-partitioned evenly, so high-degree nodes are split across tasks and cause no skew. A node assigned
    different roots in different tasks adds edges between those roots, and that smaller graph is solved recursively.
    """
    edges = stored(edges.distinct())
    num_tasks = math.ceil(edges.count() / links_per_task)
    if not num_tasks:
        return edges.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        )
    contracted = edges.repartitionByRange(num_tasks, "high", "low").mapInArrow(
        _contract_edges, "node long, root long"
    )
    labels = stored(
        contracted.groupBy("node").agg(
            F.min("root").alias("low"), F.collect_set("root").alias("roots")
        )
    )
    root_edges = labels.select(F.explode("roots").alias("high"), "low").filter(
        F.col("high") > F.col("low")
    )
    root_components = connected_components(
        root_edges, links_per_task
    ).withColumnRenamed("node", "low")
    resolved = join_lookup(labels, root_components, ["low"], spread_by="node")
    return stored(
        resolved.select("node", F.coalesce("component", "low").alias("component"))
    )


def _contract_edges(batches: Batches) -> Batches:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        nodes, roots = local_components(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
