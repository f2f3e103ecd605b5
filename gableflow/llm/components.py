"""Distributed connected components for graphs with 64-bit node ids. The graph is never collected to the driver."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from gableflow.llm.batches import Batches, map_batches
from gableflow.storage import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `roots`, a union-find array mapping each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its component. Root nodes themselves are omitted.

    `links` is an undirected edge list with columns `node` and `other`, and may contain duplicates. Each iteration
    contracts bounded-size partitions of the edges into stars, then merges stars across partitions with the
    large-star and small-star steps of Kiveris et al. (2014). Each iteration is materialized to truncate lineage.
    """
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("root"),
    ]
    edges = stars = materialize(
        links.filter(col("node") != col("other")).select(*endpoints)
    )
    while num_edges := stars.count():  # The star steps preserve the edge count.
        partitioned = edges.repartitionByRange(
            math.ceil(num_edges / links_per_task), "root", "node"
        )
        stars = materialize(
            map_batches(partitioned, _contract_edges, "node long, root long")
        )
        if _has_converged(stars):
            return stars
        edges = _small_star(materialize(_large_star(stars)))
    return stars


def _contract_edges(batches: Batches) -> Batches:
    if edge_arrays := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    node_roles = edges.select("node", lit(1).alias("roots"), lit(0).alias("is_root"))
    roles = node_roles.union(edges.select("root", lit(0), lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root, materialized because AQE splits skewed joins only if neither side aggregates."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.select(new_node.alias("node"), col("smallest").alias("root"))
