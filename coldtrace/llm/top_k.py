"""Exact top-k search by inner product with cover trees.

Vectors are grouped around centres, and each group's radius bounds the products
that a query can reach in it.  A query first visits one group; its kth score
there tells which other groups can still improve its result, and only to these
is it sent.  Where a query meets a group, both sides get a cover tree: children
lie within a fixed share of their parent's radius and apart from each other.
Pairs of nodes are searched together; a pair is left once even the largest
product that the two radii allow is below the worst kth score of the queries in it.

The centres are a bounded sample; they decide only where a vector is searched.
Vectors that are spread evenly in many dimensions allow no such bound to bite:
then every query visits every group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.session import materialize

CENTRES = 1024  # groups at most
GROUP = 1024  # vectors in a group, about, while there are fewer groups
VECTORS, QUERIES = 16_384, 4096  # about so many meet in a task; larger groups are split
LEAF, SHRINK = 256, 0.85


@dataclass
class Node:
    """Rows of a tree: their centre, the radius around it that holds them, and finer nodes."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, first: int | None = None) -> Node:
    """A cover tree over ``points[rows]``; each node's first child keeps its centre."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0] if first is None else first]
    away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max()) * (1 + 1e-9), float(np.sqrt(centre @ centre)), [])
    if len(rows) <= LEAF or node.radius == 0:
        return node
    # Farthest points become centres until every point is within reach of one.
    reach, owner, centres, nearest = node.radius * SHRINK, np.zeros(len(rows), int), [rows[0] if first is None else first], away
    while nearest.max() > reach:
        far = int(nearest.argmax())
        to_new = np.sqrt(((points[rows] - points[rows[far]]) ** 2).sum(axis=1))
        closer = to_new < nearest
        owner[closer], nearest = len(centres), np.minimum(nearest, to_new)
        centres.append(rows[far])
    node.children = [cover_tree(points, rows[owner == k], c) for k, c in enumerate(centres) if (owner == k).any()]
    return node


class Best:
    """The k best rows of each query so far; ties go to the smaller id.

    ``floors`` are kth scores that the queries have reached elsewhere.
    """

    def __init__(self, floors: np.ndarray, k: int):
        queries, self.floors = len(floors), floors
        self.scores, self.ids = np.full((queries, k), -np.inf), np.full((queries, k), np.iinfo(np.int64).max)

    def worst(self, queries: np.ndarray) -> float:
        """The score below which no product matters to any of the queries."""
        return float(np.maximum(self.scores[queries, -1], self.floors[queries]).min())

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        scores = np.concatenate((self.scores[queries], scores), axis=1)
        ids = np.concatenate((self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))), axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray | None = None) -> Best:
    """The k largest inner products of each query with points of another id; those below its floor may be missing."""
    best = Best(np.full(len(queries), -np.inf) if floors is None else floors, k)

    def descend(group: Node, nodes: list[Node]) -> None:
        while True:
            centres, radii, norms = np.stack([n.centre for n in nodes]), np.array([n.radius for n in nodes]), np.array([n.norm for n in nodes])
            most = centres @ group.centre + group.norm * radii + norms * group.radius + radii * group.radius
            most += 1e-9 * (np.abs(most) + 1)
            worst = best.worst(group.rows)
            order = [i for i in np.argsort(-most) if most[i] >= worst]
            if group.children:
                for child in group.children if order else ():
                    descend(child, [nodes[i] for i in order])
                return
            finer = []
            for i in order:
                if most[i] < best.worst(group.rows):
                    break
                if nodes[i].children:
                    finer += nodes[i].children
                else:
                    rows = nodes[i].rows
                    scores = queries[group.rows] @ points[rows].T
                    scores[query_ids[group.rows][:, None] == ids[rows]] = -np.inf
                    best.add(group.rows, scores, ids[rows])
            if not finer:
                return
            nodes = finer

    if len(queries) and len(points):
        descend(cover_tree(queries), [cover_tree(points)])
    return best


@dataclass
class Groups:
    """Centres, the radius around each that holds its vectors, and how many these are."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def first(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The group that each query visits first: the most similar centre with enough vectors, if any has."""
        return np.where(self.sizes > k, queries @ self.centres.T, -np.inf).argmax(axis=1)

    def hopeful(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each query and group, whether a product in the group can be as large as the query's floor."""
        most = queries @ self.centres.T + np.sqrt((queries**2).sum(axis=1))[:, None] * self.radii
        return (self.sizes > 0) & (most + 1e-9 * (np.abs(most) + 1) >= floors[:, None])


def grouped(vectors: DataFrame) -> tuple[DataFrame, Groups]:
    """``vectors`` with the ``group`` of the nearest centre, stored, and the groups."""
    wanted = min(CENTRES, -(-vectors.count() // GROUP))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    centres = np.array([r["vector"] for r in sample])

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in parts:
            if len(some):
                points = np.stack(some["vector"])
                group = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
                yield some.assign(group=group.astype(np.int32), away=np.sqrt(((points - centres[group]) ** 2).sum(axis=1)))

    placed = materialize(vectors.mapInPandas(assign, "vec_id long, vector array<double>, group int, away double"), "grouped-vectors")
    radii, sizes = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for group, radius, size in placed.groupBy("group").agg(F.max("away"), F.count("*")).collect():
        radii[group], sizes[group] = radius * (1 + 1e-9), size
    return placed.drop("away"), Groups(centres, radii, sizes)


def visits(queries: DataFrame, groups: Groups, k: int) -> DataFrame:
    """``queries`` with the ``groups`` that each is to visit, stored.

    Without a column ``floor`` that is one group each; with it, all others that
    can hold a product as large.
    """
    later = "floor" in queries.columns

    def choose(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in parts:
            if len(some):
                points = np.stack(some["vector"])
                chosen = groups.first(points, k)[:, None]
                if later:
                    hopeful = groups.hopeful(points, some["floor"].to_numpy())
                    np.put_along_axis(hopeful, chosen, False, axis=1)
                    chosen = [np.flatnonzero(h) for h in hopeful]
                yield some.assign(groups=[c.astype(np.int32) for c in chosen])

    kinds = "row long, vec_id long, vector array<double>, " + "floor double, " * later + "groups array<int>"
    return materialize(queries.mapInPandas(choose, kinds), "visits")


def _met(vectors: DataFrame, asked: DataFrame, groups: Groups, k: int) -> DataFrame:
    """The best matches of each query within the groups that it visits."""
    asked = asked.withColumn("group", F.explode("groups")).drop("groups")
    # Both sides of a large group are dealt into parts, and every part meets every other.
    shares = [(g, -(-int(groups.sizes[g]) // VECTORS), -(-n // QUERIES)) for g, n in asked.groupBy("group").count().collect()]
    in_parts = lambda rows: rows.join(F.broadcast(rows.sparkSession.createDataFrame(shares, "group int, blocks int, query_blocks int")), "group")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    points = in_parts(vectors).withColumn("block", dealt("vec_id", "blocks")).withColumn("query_block", every("query_blocks"))
    asked = in_parts(asked).withColumn("query_block", dealt("row", "query_blocks")).withColumn("block", every("blocks"))

    def best(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asked):
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, floors = asked["vec_id"].to_numpy(), asked["floor"].to_numpy() if "floor" in asked else None
        found = search(np.stack(asked["vector"]), ids, np.stack(points["vector"]), points["vec_id"].to_numpy(), k, floors)
        there = np.isfinite(found.scores)
        own = there.sum(axis=1)
        return pd.DataFrame({"row": np.repeat(asked["row"].to_numpy(), own), "query_id": np.repeat(ids, own), "vec_id": found.ids[there], "score": found.scores[there].astype(np.int64)})

    place = ["group", "block", "query_block"]
    return points.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(best, "row long, query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers, all of one
    length, with products below 2**53).  Rows with a null in either take no
    part, and a query is not compared with vectors of its own id.  Rows that
    share an id are each a query and a match of their own.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than k rows
    where there are fewer vectors; equal scores go to the smaller vec_id.
    """
    whole = lambda t: t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).dropna()
    vectors, queries = materialize(whole(vectors), "vectors"), materialize(whole(queries).withColumn("row", F.monotonically_increasing_id()), "queries")
    if vectors.isEmpty() or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors, groups = grouped(vectors)
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    ranked = lambda found: found.withColumn("rank", rank).where(F.col("rank") <= k)
    first = materialize(ranked(_met(vectors, visits(queries.select("row", "vec_id", "vector"), groups, k), groups, k)), "first-matches")
    reached = first.where(F.col("rank") == k).select("row", F.col("score").cast("double").alias("floor"))
    asked = queries.join(reached, "row", "left").select("row", "vec_id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    later = _met(vectors, visits(asked, groups, k), groups, k)
    return ranked(first.drop("rank").unionByName(later)).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, levels: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component x as floor(levels * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(F.col("x").isNotNull() & ~F.exists("x", bad))
    return usable.select("vec_id", F.transform("x", lambda x: F.floor(x * levels)).alias("vector"))
