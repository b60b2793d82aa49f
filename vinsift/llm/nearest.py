"""Nearest neighbours with a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample; every vector is then put into its leaf. A query
walks the tree with a priority queue and always opens the closest unopened node. How many
leaves it visits is calibrated: sample queries are answered exactly, and visits widen until
the wanted share of their true neighbours lies in the visited leaves. Distances to all
vectors of the visited leaves are exact.

Leaves with many vectors, such as copies of one vector, are split into parts by id, and so
are the queries of a leaf. Each task meets one part of both.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinsift.session import cut_lineage
from vinsift.sources.tables import read_table

SAMPLE = 20_000                 # vectors that the tree is fitted on, drawn by id hash
CALIBRATION = 200               # of them serve as calibration queries
RECALL = 0.97
BRANCHES, LEAF_SAMPLE = 12, 500
PART_VECTORS, PART_QUERIES = 8192, 1024


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed dimension by dimension so that equal vectors get equal results."""
    total = np.zeros((len(queries), len(vectors)))
    for q, v in zip(queries.T, np.ascontiguousarray(vectors.T)):
        total += (q[:, None] - v[None, :]) ** 2
    return np.sqrt(total)


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class Tree:
    """Nodes with centres; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.children: list[np.ndarray] = []
        self.centres: list[np.ndarray] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.leaf)
        self.leaf.append(-1)
        self.children.append(np.empty(0, dtype=int))
        self.centres.append(np.empty((0, points.shape[1])))
        distinct = np.unique(points, axis=0) if len(points) > LEAF_SAMPLE else points[:1]
        if len(distinct) < BRANCHES:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return node
        centres = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(10):
            own = _nearest_centre(points, centres)
            centres = np.stack([points[own == c].mean(axis=0) if (own == c).any() else centres[c]
                                for c in range(BRANCHES)])
        own = _nearest_centre(points, centres)
        full = np.unique(own)
        self.centres[node] = centres[full]
        self.children[node] = np.array([self._grow(points[own == c], rng) for c in full])
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.empty(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            own = _nearest_centre(vectors[rows], self.centres[node])
            todo += [(child, rows[own == i]) for i, child in enumerate(self.children[node]) if (own == i).any()]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, always opening the closest known node next."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            elif len(self.children[node]):
                far = ((self.centres[node] - query) ** 2).sum(axis=1)
                for distance, child in zip(far.tolist(), self.children[node].tolist()):
                    heapq.heappush(queue, (distance, child))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit until ``recall`` of the true neighbours are met, on average over sample queries."""
    places = tree.place(sample)
    queries = np.linspace(0, len(sample) - 1, min(CALIBRATION, len(sample))).astype(int)
    met = np.zeros(tree.leaves)
    wanted = 0
    for q in queries:
        far = _distances(sample[q:q + 1], sample)[0]
        far[q] = np.inf
        true = places[np.argsort(far, kind="stable")[:min(k, len(sample) - 1)]]
        wanted += len(true)
        order = np.fromiter(tree.visit(sample[q]), dtype=int, count=tree.leaves)
        rank = np.empty(tree.leaves, dtype=int)
        rank[order] = np.arange(tree.leaves)
        np.add.at(met, rank[true], 1)
    return int(np.searchsorted(np.cumsum(met), recall * wanted)) + 1 if wanted else tree.leaves


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _place(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(tree.place(_matrix(batch.column(1))))], ["id", "vector", "leaf"])
    return run


def _plan_visits(tree: Tree, visits: int, sizes: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            for i, query in enumerate(_matrix(batch.column(1)) if len(batch) else ()):
                seen = opened = 0
                for leaf in tree.visit(query):
                    if opened >= visits and seen > k:
                        break
                    opened += 1
                    seen += int(sizes[leaf])
                    if sizes[leaf]:
                        rows.append(i)
                        leaves.append(leaf)
            picked = batch.take(pa.array(rows, type=pa.int64()))
            yield pa.RecordBatch.from_arrays([picked.column(0), picked.column(1), pa.array(leaves, type=pa.int64())],
                                             ["id", "vector", "leaf"])
    return run


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(queries) and len(vectors):
            ids, matrix = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            asked, points = queries["id"].to_numpy(), _matrix(queries["vector"])
            for start in range(0, len(asked), 64):
                far = _distances(points[start:start + 64], matrix)
                for own, row in zip(asked[start:start + 64], far):
                    row[ids == own] = np.inf
                    limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                    near = np.flatnonzero((row <= limit) & (row < np.inf))
                    near = near[np.lexsort((ids[near], row[near]))][:k]
                    out[0] += [own] * len(near)
                    out[1] += ids[near].tolist()
                    out[2] += row[near].tolist()
        return pa.table({"query": pa.array(out[0], type=pa.int64()), "id": pa.array(out[1], type=pa.int64()),
                         "score": pa.array(out[2], type=pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` nearest other rows.

    ``is_query`` is a SQL condition on the input's columns. ``score`` is the Euclidean distance; ties go to the
    smaller id. With fewer than ``k`` other vectors, all are returned.

    Rows without id and vectors that are null, empty, all zero, or hold null or non-finite
    components take no part, nor do vectors of another length than most. Rows that repeat an
    id count once, by their smallest vector. Ids are integers.
    """
    spark = vectors.sparkSession
    usable = ("id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND "
              "abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)")
    clean = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.expr(f"coalesce({is_query}, false)").alias("asked"))
             .where(usable).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    clean = cut_lineage(clean)
    sizes = clean.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], empty).withColumnRenamed("vec_id", id_col)
    clean = clean.where(F.size("vector") == sizes.d)
    drawn = clean.where(f"(xxhash64(id) & 1048575L) < {1048576 * SAMPLE / sizes['count']}D").select("id", "vector").toArrow()
    sample = _matrix(drawn["vector"])[np.argsort(drawn["id"].to_numpy())] if len(drawn) else np.ones((1, sizes.d))
    tree = Tree(sample)
    visits = calibrate(tree, sample, k)

    schema = "id long, vector array<double>, leaf long"
    placed = cut_lineage(clean.select("id", "vector").mapInArrow(_place(tree), schema))
    held = np.zeros(tree.leaves, dtype=np.int64)
    for row in placed.groupBy("leaf").count().collect():        # one row per leaf of the bounded tree
        held[row.leaf] = row["count"]
    asked = cut_lineage(clean.where("asked").select("id", "vector")
                        .mapInArrow(_plan_visits(tree, visits, held, k), schema))
    waiting = np.zeros(tree.leaves, dtype=np.int64)
    for row in asked.groupBy("leaf").count().collect():
        waiting[row.leaf] = row["count"]

    def parts(counts: np.ndarray, most: int) -> str:
        return f"element_at(array({', '.join(str(max(1, -(-int(c) // most))) for c in counts)}), CAST(leaf AS INT) + 1)"

    own, other = parts(held, PART_VECTORS), parts(waiting, PART_QUERIES)
    right = (placed.withColumn("part", F.expr(f"pmod(xxhash64(id), {own})"))
             .withColumn("side", F.explode(F.expr(f"sequence(0L, {other} - 1L)"))))
    left = (asked.withColumn("side", F.expr(f"pmod(xxhash64(id), {other})"))
            .withColumn("part", F.explode(F.expr(f"sequence(0L, {own} - 1L)"))))
    keys = ["leaf", "part", "side"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(k), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, input_dir, "embeddings"), "vec_id % 100 = 0")
