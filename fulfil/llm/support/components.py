"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.llm.support.tables import (
    num_partitions_for,
    materialize,
    join_group_summary,
)
from fulfil.sources.storage import Location


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src`` with ``dst`` in ``roots``, which maps nodes to their component's minimum."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(node_indices, 2))
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _large_star(edges: DataFrame, scratch: Location) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_group_summary(edges, min_neighbors, ["root"], scratch, "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame, scratch: Location) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = join_group_summary(edges, min_neighbors, ["node"], scratch)
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False))
    )
    leaf_count = F.count_if("is_leaf")
    degree = F.count("*")
    flags = (
        endpoints.toDF("node", "is_leaf")
        .groupBy("node")
        .agg((leaf_count > 0) & (degree > 1))
    )
    return flags.toDF("node", "tangled").filter("tangled").isEmpty()


def connected_components(
    links: DataFrame, scratch: Location, links_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``links`` is a materialized edge list with two long columns. Tasks first contract bounded-size
    partitions of it into stars, which large-star and small-star iterations (Kiveris et al., 2014)
    then merge. Each iteration is materialized under ``scratch``.
    """
    links = links.toDF("a", "b")
    num_tasks = num_partitions_for(links.count(), links_per_task)
    grouped = links.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(num_tasks))
    ).groupBy("share")
    edges = materialize(
        grouped.applyInArrow(_contract, "node long, root long"), scratch.fresh("stars")
    )
    while num_tasks > 1 and not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges, scratch), scratch.fresh("stars"))
    return edges


def with_root(
    df: DataFrame, roots: DataFrame, key_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` with the component root of ``key_col``, defaulting to the key itself."""
    joined_df = df.join(roots.toDF(key_col, root_col), key_col, "left")
    return joined_df.withColumn(root_col, F.coalesce(root_col, key_col))
