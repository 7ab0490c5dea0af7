"""Connected components and shortest distances of graphs given by their edges.

Both work in steps over all nodes at once. Each step's rows go to the shared checkpoint
folder, so that plans stay short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.workspace import workspace_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b): root is the smallest node reachable.

    Each step ties the neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star around its smallest
    node. That takes a number of steps that grows with the logarithm of a component's
    length. Only minima are gathered by node, so a node with very many neighbours is no
    burden to one task. Edges from a node to itself are ignored.
    """
    workspace_root(edges.sparkSession)  # names a checkpoint folder where the session has none
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := _mark(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _tie(both).where("v > a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        smaller = _tie(larger.where("a <> b").distinct())
        edges = (smaller.select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(smaller.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _tie(edges: DataFrame) -> DataFrame:
    """(a, v, m): each edge with m, the smallest of node a and all its neighbours v."""
    edges = edges.select("a", F.col("b").alias("v"))
    return edges.join(edges.groupBy("a").agg(F.least("a", F.min("v")).alias("m")), "a")


def _mark(edges: DataFrame) -> tuple:
    """A value that changes when the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def distances(starts: DataFrame, edges: DataFrame, graph: str) -> DataFrame:
    """Fewest steps from each start to every node it reaches, in many graphs at once.

    `starts` has (graph, start) and `edges` (graph, source, target), with `graph` the name of the
    column that tells the graphs apart. Returns (graph, start, node, distance), the start itself
    at distance 0. Each step follows the edges of the nodes found last and drops those
    found before, so circles end by themselves.
    """
    workspace_root(starts.sparkSession)
    edges = edges.distinct().checkpoint()
    key = [graph, "start", "node"]
    last = starts.select(graph, "start", F.col("start").alias("node"), F.lit(0).alias("distance"))
    last = last.distinct().checkpoint()
    found = last
    while not last.isEmpty():
        on = edges.select(graph, F.col("source").alias("node"), "target")
        next_ones = (last.join(on, [graph, "node"])
                     .select(graph, "start", F.col("target").alias("node"), (F.col("distance") + 1).alias("distance")))
        last = next_ones.distinct().join(found, key, "left_anti").checkpoint()
        found = found.union(last)
    return found
