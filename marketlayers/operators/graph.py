"""Connected components and spanning forests over edge tables with columns `id_a` and `id_b`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marketlayers.operators.skew import join_totals
from marketlayers.runtime import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its component's minimum node, `root`. Roots have no row.

    Most nodes in a large component are leaves attached to a single smaller node. They are
    excluded from the contraction iterations and then assigned their neighbour's root.
    """
    directed_edges = edges.filter(col("id_a") != col("id_b")).select(
        greatest("id_a", "id_b").alias("node"), least("id_a", "id_b").alias("root")
    )
    unique_edges = staged(directed_edges.distinct(), "links")
    inner_nodes = staged(_find_inner_nodes(unique_edges), "inner-nodes")
    if inner_nodes.isEmpty():
        return unique_edges
    stars = _contract_to_stars(
        staged(unique_edges.join(inner_nodes, "node", "left_semi"), "links")
    )
    leaves = unique_edges.join(inner_nodes, "node", "left_anti").join(
        stars.toDF("root", "top"), "root", "left"
    )
    return stars.unionByName(
        leaves.select("node", coalesce("top", "root").alias("root"))
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until every node points directly to its component's minimum node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Long chains shrink geometrically. Each step is a min aggregation and a
    join, so no task collects an adjacency list. Each iteration is materialised to truncate lineage.
    """
    while not _find_inner_nodes(edges).isEmpty():
        edges = staged(_small_star(_large_star(edges)).distinct(), "links")
    return edges


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return join_totals(
        edges, _get_min_neighbours(edges, "root"), ["root"], "left"
    ).select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_totals(edges, _get_min_neighbours(edges, "node"), ["node"]).select(
        source_node.alias("node"), col("least").alias("root")
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with an outgoing edge and a degree above one. Stars have no such nodes."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).select("node")


def _drop_cycle_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run Kruskal's algorithm on pre-sorted edges, keeping those that connect two trees."""
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while node in parents:
            node = parents[node]
        return node

    def try_union(a: str, b: str) -> bool:
        a, b = find_root(a), find_root(b)
        if a != b:
            parents[a] = b
        return a != b

    for batch in batches:
        mask = map(try_union, batch["id_a"].to_pylist(), batch["id_b"].to_pylist())
        yield batch.filter(pa.array(mask, pa.bool_()))


def spanning_forest(edges: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Compute the minimum spanning forest under `order_by`, a total order of the edges.

    An edge that sorts last in a cycle of any subset cannot be in the minimum forest (Lattanzi et
    al., "Filtering", 2011). Each partition is therefore reduced to its local forest, which has
    fewer edges than nodes, before the results are merged.
    """

    def build_local_forests(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*order_by).mapInArrow(
            _drop_cycle_edges, edges.schema
        )

    return build_local_forests(build_local_forests(edges).repartition(1))
