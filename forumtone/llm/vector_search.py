"""Nearest vectors of many queries, through a tree of k-means clusters.

The tree is fitted to a bounded sample of the vectors; then every vector goes to
its leaf.  A query visits leaves best-bin-first: a priority queue holds the
nodes met so far, and the one with the nearest centre is opened next.

How many leaves are visited is calibrated: a few queries are compared with all
vectors, and visits are widened until the leaves hold the wanted share of their
true neighbours.

Queries and vectors meet in cells: a leaf's vectors times the queries that visit
it.  Where a leaf has very many of either, both are cut up and each part meets
each.  Of equal vectors, only as many as a query can return go into the tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.llm.columns import with_columns
from forumtone.llm.components import cut_lineage

#: Vectors that the tree is fitted to, about, and how many of them a leaf holds at most.
SAMPLE, LEAF = 100_000, 128
#: Clusters of a node at most, and rounds of k-means.
BRANCHES, ROUNDS = 16, 8
#: Queries that are compared with all vectors.
CALIBRATION = 200
#: Visits of queries, which a task holds in memory, and vectors, which pass by them, that meet in one cell.
QUERIES, VECTORS = 50_000, 500_000
#: Distances computed together, and neighbours that a task collects before it drops all but the nearest.
DISTANCES, COLLECTED = 1 << 21, 1 << 21


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.einsum("ij,ij->i", a, a)[:, None] - 2 * (a @ b.T) + np.einsum("ij,ij->i", b, b)


class Tree(NamedTuple):
    """Nodes by number: their centres, and where their children start and end; leaves have none."""

    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, seed: int = 5) -> Tree:
        """Splits clusters until each holds ``LEAF`` points at most, or only equal ones."""
        draw = np.random.default_rng(seed)
        centres, first, last, members = [points.mean(axis=0)], [], [], [np.arange(len(points))]
        while len(first) < len(centres):
            inside = members[len(first)]
            groups = cls._clusters(points[inside], draw) if len(inside) > LEAF else []
            first.append(len(centres))
            if len(groups) > 1:
                members += [inside[g] for g in groups]
                centres += [points[inside[g]].mean(axis=0) for g in groups]
            last.append(len(centres))
        return cls(np.array(centres), np.array(first), np.array(last))

    @staticmethod
    def _clusters(points: np.ndarray, draw: np.random.Generator) -> list[np.ndarray]:
        centres = points[draw.choice(len(points), min(BRANCHES, -(-len(points) // LEAF)), replace=False)]
        for _ in range(ROUNDS):
            nearest = _squares(points, centres).argmin(axis=1)
            groups = [g for g in (np.flatnonzero(nearest == c) for c in range(len(centres))) if len(g)]
            centres = np.array([points[g].mean(axis=0) for g in groups])
        return groups

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, always following the nearest centre."""
        node, moving = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(moving := moving[self.first[node[moving]] < self.last[node[moving]]]):
            moving = moving[np.argsort(node[moving], kind="stable")]
            for group in np.split(moving, np.flatnonzero(np.diff(node[moving])) + 1):
                a, b = self.first[node[group[0]]], self.last[node[group[0]]]
                node[group] = a + _squares(points[group], self.centres[a:b]).argmin(axis=1)
        return node

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        waiting = [(0.0, 0)]
        while waiting:
            node = heapq.heappop(waiting)[1]
            a, b = int(self.first[node]), int(self.last[node])
            if a == b:
                yield node
                continue
            gaps = self.centres[a:b] - query
            for entry in zip(np.einsum("ij,ij->i", gaps, gaps).tolist(), range(a, b)):
                heapq.heappush(waiting, entry)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(keys: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """(query row, vector row, distance) of at least the k nearest vectors whose id isn't the query's."""
    rows = max(1, DISTANCES // max(1, len(vectors)))
    for i in range(0, len(queries), rows):
        part = queries[i:i + rows]
        found = _squares(part, vectors)
        slack = 1e-9 * (found.max(axis=1, initial=0) + 1e-300)  # rounding must not decide between equal distances
        found[keys[i:i + rows, None] == ids] = np.inf
        most = np.partition(found, k - 1, axis=1)[:, k - 1] if len(vectors) > k else np.full(len(part), np.finfo(float).max)
        a, b = np.nonzero(found <= np.minimum(most + slack, np.finfo(float).max)[:, None])
        gaps = part[a] - vectors[b]
        yield a + i, b, np.sqrt(np.einsum("ij,ij->i", gaps, gaps))


def usable(vector: str, length: int) -> Column:
    """Whether a vector has ``length`` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _visits_needed(tree: Tree, queries: dict[int, np.ndarray], neighbours: list, recall: float) -> int:
    """The fewest leaves whose visit finds the wanted share of ``neighbours``, which are (query, leaf)."""
    order = {q: {leaf: i for i, leaf in enumerate(tree.visits(v))} for q, v in queries.items()}
    ranks = sorted(order[q][leaf] for q, leaf in neighbours)
    return ranks[min(len(ranks), int(np.ceil(recall * len(ranks)))) - 1] + 1 if ranks else 1


def _path(tree: Tree, query: np.ndarray, held: dict[int, int], least: int, k: int) -> list[int]:
    """The leaves that a query visits: ``least``, or more until they hold k vectors besides its own."""
    path, vectors = [], 0
    for leaf in tree.visits(query):
        path.append(leaf)
        vectors += held.get(leaf, 0)
        if len(path) >= least and vectors > k:
            break
    return path


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, recall: float = 0.96,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors of each row for which ``queries`` holds.

    ``score`` is the Euclidean distance in double precision; equal distances go
    by the smaller id.  Rows with the query's own id aren't its neighbours.
    Vectors take no part if they are null or zero, hold a component that is null or not finite, or
    differ in length from most vectors; nor do rows without an id.  Of queries
    with the same id, the one with the smallest vector counts.  At least the share
    ``recall`` of the true neighbours is found for the queries that are used to
    calibrate, and about as many for the others.  A query goes on visiting until
    its leaves hold k vectors, so it has fewer than k rows only if there are no more.
    """
    spark = vectors.sparkSession
    columns = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("query"))
    columns = columns.where("id IS NOT NULL")
    sizes = sorted(((r["count"], r["n"]) for r in columns.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().collect()), reverse=True)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sizes:
        return empty
    rows, length = sizes[0]
    good = columns.where(usable("v", length))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / rows) * (1 << 30))
    sample = good.where(share).select("v").toArrow()["v"].combine_chunks()
    if not len(sample):
        return empty
    tree = spark.sparkContext.broadcast(Tree.fit(_matrix(sample)))

    # a query returns k vectors, so k + 1 of those that are equal, itself included, answer for all of them
    order = F.dense_rank().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("id"))
    placed = cut_lineage(with_columns(
        good.select("id", "v", order.alias("copy")).where(F.col("copy") <= k + 1).drop("copy"), "leaf long",
        lambda: lambda batch: [tree.value.leaves(_matrix(batch.column("v")))]))
    asked = good.where("query").groupBy("id").agg(F.min("v").alias("v"))

    tests = {r["id"]: np.array(r["v"], np.float64) for r in asked.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION).collect()}
    if not tests:
        return empty
    tested = spark.sparkContext.broadcast((np.array(list(tests)), np.array(list(tests.values()))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, points = tested.value
        for batch in batches:
            ids, leaves = batch.column("id").to_numpy(), batch.column("leaf").to_numpy()
            for a, b, score in nearest(keys, points, ids, _matrix(batch.column("v")), k):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[a], ids[b], score, leaves[b])], ["query_id", "vec_id", "score", "leaf"])

    true = _best(placed.mapInArrow(compare, "query_id long, vec_id long, score double, leaf long"), k)
    # one row for each leaf of the tree, whose size the sample bounds
    held = spark.sparkContext.broadcast({r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()})
    limit = _visits_needed(tree.value, tests, [(r["query_id"], r["leaf"]) for r in true.select("query_id", "leaf").collect()], recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [_path(tree.value, q, held.value, limit, k) for q in _matrix(batch.column("v"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], ["id", "v", "leaves"])

    kind = asked.schema["v"].dataType
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", kind), T.StructField("leaves", T.ArrayType(T.LongType()))])
    visits = cut_lineage(asked.mapInArrow(visit, schema)).select("id", "v", F.explode("leaves").alias("leaf"))
    found = _in_cells(visits, placed).mapInArrow(lambda batches: _compare_cells(batches, k), "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _in_cells(visits: DataFrame, placed: DataFrame) -> DataFrame:
    """Both sides together, sorted by cell, with a cell's queries before its vectors."""
    parts = lambda df, size, name: df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name), F.count(F.lit(1)).alias("n"))
    vectors, queries = parts(placed, VECTORS, "n_vectors"), parts(visits, QUERIES, "n_queries").drop("n")
    # one row for each leaf of the tree, whose size the sample bounds
    cuts = F.broadcast(cut_lineage(vectors.join(queries, "leaf")))
    passing = cuts.agg(F.sum(F.col("n") * F.col("n_queries"))).first()[0] or 0

    def dealt(df: DataFrame, is_vector: bool) -> DataFrame:
        own, other = ("n_vectors", "n_queries") if is_vector else ("n_queries", "n_vectors")
        mine, theirs = F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        cell = [theirs.alias("a"), mine.alias("b")] if is_vector else [mine.alias("a"), theirs.alias("b")]
        return df.join(cuts, "leaf").select("leaf", *cell, F.lit(is_vector).alias("is_vector"), "id", "v")

    both = dealt(visits, False).union(dealt(placed, True))
    # few large tasks: each returns k vectors at most for each of its queries
    tasks = max(both.sparkSession.sparkContext.defaultParallelism, passing // VECTORS)
    return both.repartition(tasks, "leaf", "a", "b").sortWithinPartitions("leaf", "a", "b", "is_vector")


def _compare_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest vectors of each query among those of the task, or more where there are too many to hold."""
    names, found, held = ["query_id", "vec_id", "score"], [], 0
    for part in _neighbours_in_cells(batches, k):
        found.append(part)
        held += len(part[0])
        if held > COLLECTED:
            found = [_k_of_each(found, k)]
            held = len(found[0][0])
            if 2 * held > COLLECTED:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[0]], names)
                found, held = [], 0
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _k_of_each(found, k)], names)


def _k_of_each(found: list[tuple], k: int) -> tuple:
    keys, ids, scores = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, scores, keys))
    starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    kept = order[rank < k]
    return keys[kept], ids[kept], scores[kept]


def _neighbours_in_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    cell, keys, points = None, [], []
    for batch in batches:
        place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("leaf", "a", "b", "is_vector")])
        ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("v"))
        ends = [*(np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1).tolist(), len(ids)]
        for start, end in zip([0, *ends], ends):
            if start == end:
                continue
            *here, is_vector = place[:, start].tolist()
            if here != cell:
                cell, keys, points = here, [], []
            if not is_vector:
                keys.append(ids[start:end])
                points.append(vectors[start:end])
            elif keys:
                keys, points = [np.concatenate(keys)], [np.concatenate(points)]
                for a, b, score in nearest(keys[0], points[0], ids[start:end], vectors[start:end], k):
                    yield keys[0][a], ids[start:end][b], score
