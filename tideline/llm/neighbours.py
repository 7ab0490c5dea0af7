"""Nearest vectors by inner product, with vantage-point trees.

Vectors are dealt into shards, and each shard is searched through a tree of its own: a node
splits its points by their distance to one of them. The triangle inequality tells which
branches cannot hold anything nearer than what has been found. Inner products become
distances by one more coordinate that gives all points of a shard the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.arrow import ship_package

#: Vectors, and queries, that one task holds at a time.
SHARD = 10_000
LEAF = 256
#: Branches are left out if they lie further away than this share of the distance of the
#: last neighbour found. 1 misses nothing; smaller numbers search less.
FACTOR = 0.8


@dataclass
class Node:
    """Points of a leaf, or a vantage point with the branches within and beyond `radius`."""

    points: np.ndarray
    radius: float = 0.0
    within: Node | None = None
    beyond: Node | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    if len(rows) > LEAF:
        away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
        radius = float(np.median(away))
        near = away <= radius
        if not near.all():
            return Node(rows[:1], radius, build(points, rows[near]), build(points, rows[~near]))
    return Node(rows)


class Search:
    """The `k` best points for each of a block of queries."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, factor: float):
        squares = (vectors ** 2).sum(axis=1)
        self.square = squares.max()
        last = np.sqrt(np.maximum(self.square - squares, 0))
        self.points, self.vectors, self.k, self.factor = np.c_[vectors, last], vectors, k, factor
        self.queries, self.lengths = queries, (queries ** 2).sum(axis=1)
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), -1)
        self.visit(build(self.points, np.arange(len(vectors))), np.arange(len(queries)))

    def visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.within is None:
            return self.compare(node.points, who)
        ahead = np.c_[self.queries[who], np.zeros(len(who))] - self.points[node.points]
        gap = np.linalg.norm(ahead, axis=1) - node.radius
        for first, second, mine in ((node.within, node.beyond, gap <= 0), (node.beyond, node.within, gap > 0)):
            self.visit(first, who[mine])
            worst = np.sqrt(np.maximum(self.lengths[who] + self.square - 2 * self.score[who, -1], 0))
            self.visit(second, who[mine & (np.abs(gap) <= self.factor * worst + 1e-9)])

    def compare(self, points: np.ndarray, who: np.ndarray) -> None:
        score = self.queries[who] @ self.vectors[points].T
        q, p = np.nonzero(score >= self.score[who, -1:])
        query = np.r_[np.repeat(np.arange(len(who)), self.k), q]
        value, row = np.r_[self.score[who].ravel(), score[q, p]], np.r_[self.row[who].ravel(), points[p]]
        order = np.lexsort((row, -value, query))
        start = np.searchsorted(query[order], np.arange(len(who)))
        best = order[start[:, None] + np.arange(self.k)]
        self.score[who], self.row[who] = value[best], row[best]


def search(table: pa.Table, k: int, factor: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, key, score) of the best of a shard's points for each query; vectors of equal size only.

    Equal points are searched as one, which stands for its k + 1 smallest keys.
    """
    for size in pc.unique(pc.list_value_length(table["vector"])).to_pylist():
        part = table.filter(pc.equal(pc.list_value_length(table["vector"]), size)).combine_chunks()
        vectors = pc.list_flatten(part["vector"]).to_numpy().astype(np.float64).reshape(-1, size)
        keys, asks = part["key"].to_numpy(), part["asks"].to_numpy().astype(bool)
        if asks.all() or not asks.any():
            continue
        points, names = vectors[~asks], keys[~asks]
        order = np.lexsort((names, *points.T))
        points, names = points[order], names[order]
        first = np.flatnonzero(np.r_[True, (points[1:] != points[:-1]).any(axis=1)])
        copies = np.diff(np.r_[first, len(points)])
        by_key = np.argsort(names[first])  # of equal scores the search keeps the first rows
        first, copies = first[by_key], copies[by_key]
        queries, query_keys = vectors[asks], keys[asks]
        found = Search(points[first], queries, min(k + 1, len(first)), factor)
        q, place = np.nonzero(found.row >= 0)
        row = found.row[q, place]
        many = np.minimum(copies[row], k + 1)
        q, row = np.repeat(q, many), np.repeat(row, many)
        name = names[first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)]
        other = name != query_keys[q]
        q, row, name = q[other], row[other], name[other]
        yield query_keys[q], name, (queries[q] * points[first[row]]).sum(axis=1)


def nearest(df: DataFrame, key: str, vector: str, queries: Column, k: int = 20, factor: float = FACTOR,
            shard: int = SHARD) -> DataFrame:
    """(query, rank, key, score): the `k` nearest other rows of each row where `queries` holds.

    Nearest means the largest inner product, ties going to the smaller key. Rows without a
    key (a whole number), and vectors that are null, zero or hold null or non-finite
    numbers, take no part. Vectors of different sizes are no neighbours.
    """
    content, spark = F.col(f"`{vector}`"), df.sparkSession
    sound = F.forall(content, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = df.where(F.col(key).isNotNull() & sound & F.exists(content, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("key"), content.cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, blocks = -(-sizes["rows"] // shard) or 1, -(-sizes["queries"] // shard) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    points = rows.withColumn("asks", F.lit(False)).withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asking = rows.where("asks").withColumn("shard", every(shards)).withColumn("block", dealt(blocks))

    def searched(table: pa.Table) -> pa.Table:
        found = list(search(table, k, factor))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in (np.int64, np.int64, float)]
        return pa.table(dict(zip(("query", "key", "score"), columns)))

    ship_package(spark)
    found = (points.unionByName(asking).groupBy("shard", "block")
             .applyInArrow(searched, "query long, key long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", F.col("key").alias(key), "score"))
