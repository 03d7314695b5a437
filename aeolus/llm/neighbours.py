"""Approximate nearest neighbours by largest inner product, with a forest of random-projection trees.

Each tree halves the vectors again and again by a plane between two random ones.  A query
walks all trees through one shared priority queue, always opening the branch that it lies
deepest in or least far outside of, until it has reached enough leaves.  The vectors of
those leaves are then ranked exactly.

Trees are fitted on a bounded sample; every vector is filed in them, and leaves and the
queries that reach them meet by a shuffle on the leaf.  Equal vectors are filed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.operators.frames import cut_lineage

SHELF = 16  # neighbouring leaves that are searched together


@dataclass
class Forest:
    """Planes of all trees in one list; a child below 0 is leaf ``-child - 1``."""
    roots: list[int]
    normals: np.ndarray   # (planes, dimensions + 1): the last column is for ``lift``
    offsets: np.ndarray
    children: np.ndarray  # (planes, 2): below and above the plane
    longest: float
    parts: np.ndarray     # blocks that each leaf's vectors are dealt into

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Give all vectors one length by a further coordinate, so that near means a large inner product."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, (vectors, trees)."""
        lifted, out = self.lift(vectors), np.empty((len(vectors), len(self.roots)), dtype=np.int32)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (moving := np.nonzero(at >= 0)[0]).size:
                plane = at[moving]
                above = np.einsum("ij,ij->i", lifted[moving], self.normals[plane]) > self.offsets[plane]
                at[moving] = self.children[plane, above.astype(int)]
            out[:, tree] = -at - 1
        return out

    def search(self, queries: np.ndarray, leaves: float) -> list[list[int]]:
        """For each query, the first ``leaves`` leaves that the shared queue reaches."""
        found = []
        for query in queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300) * self.longest:
            margins = self.normals[:, :-1] @ query - self.offsets  # queries have no further coordinate
            queue, reached = [(-np.inf, root) for root in self.roots], []
            while queue and len(reached) < leaves:
                outside, at = heapq.heappop(queue)
                while at >= 0:
                    margin = margins[at]
                    heapq.heappush(queue, (max(outside, abs(margin)), int(self.children[at, int(margin <= 0)])))
                    at = int(self.children[at, int(margin > 0)])
                reached.append(-at - 1)
            found.append(reached)
        return found


def fit(sample: np.ndarray, total: int, longest: float, trees: int, leaf_size: int, block: int, seed: int) -> Forest:
    """A forest from ``sample``, a random part of ``total`` vectors; leaves hold about ``leaf_size`` of all."""
    random, share = np.random.default_rng(seed), max(1.0, total / max(1, len(sample)))
    forest = Forest([], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 2)), longest, np.zeros(0))
    lifted, normals, offsets, children, sizes = forest.lift(sample), [], [], [], []

    def grow(members: np.ndarray) -> int:
        if len(members) > max(2, leaf_size / share):
            for _ in range(5):
                a, b = lifted[random.choice(members, 2, replace=False)]
                normal = (a - b) / max(np.linalg.norm(a - b), 1e-300)
                heights = lifted[members] @ normal
                offset = float(np.median(heights))
                above = heights > offset
                if 0.1 < above.mean() < 0.9:
                    place = len(normals)
                    normals.append(normal), offsets.append(offset), children.append(None)
                    children[place] = (grow(members[~above]), grow(members[above]))
                    return place
        sizes.append(len(members) * share)
        return -len(sizes)

    roots = []
    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
        sizes += [0] * (-len(sizes) % SHELF)  # no shelf holds a vector twice
    width = lifted.shape[1]
    return Forest(roots, np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2),
                  longest, np.maximum(1, np.ceil(np.array(sizes) / block)).astype(np.int32))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, empty, zero and non-finite vectors.

    Vectors of another length than most have no inner product with these and are left out too.
    """
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as rows."""
    values = column.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def sliced(source: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, size) for batch in source for i in range(0, batch.num_rows, size))


def leaves_needed(different: DataFrame, queries: DataFrame, forest: Broadcast, k: int, recall: float) -> int:
    """The leaves a search must reach to find the share ``recall`` of the ``k`` nearest vectors of ``queries``.

    ``queries`` are few, and compared with every row of ``different`` (vector, ids).  The
    search then tells for each true neighbour how many leaves are opened until it is met.
    """
    asked = queries.select("vec_id", "vector").toArrow().combine_chunks()
    if not asked.num_rows:
        return 0
    own, points = asked["vec_id"].to_numpy(), matrix(asked["vector"].combine_chunks())

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of one task's vectors for every query."""
        scores, near = np.full((len(own), k), -np.inf), np.zeros((len(own), k, points.shape[1]))
        for rows in sliced(source, 5000):
            held = matrix(rows.column(0))
            itself = (own[:, None] == rows.column(1).to_numpy()) & (rows.column(2).to_numpy() == 1)
            both = np.concatenate([scores, np.where(itself, -np.inf, points @ held.T)], axis=1)
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            before = np.take_along_axis(near, np.minimum(best, k - 1)[:, :, None], axis=1)
            near = np.where((best < k)[:, :, None], before, held[np.maximum(best - k, 0)])
            scores = np.take_along_axis(both, best, axis=1)
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(scores[query, place]), pa.array(list(near[query, place]), pa.list_(pa.float64()))],
                                         names=["query", "score", "vector"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (different.select("vector", F.col("ids")[0].alias("first_id"), F.size("ids").alias("copies"))
             .mapInArrow(compare, "query long, score double, vector array<double>")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "vector").toArrow())
    if not found.num_rows:
        return 0
    leaves, query, needed = forest.value.leaves(matrix(found["vector"].combine_chunks())), found["query"].to_numpy(), []
    for i in np.unique(query):
        reached = np.array(forest.value.search(points[i:i + 1], np.inf)[0])
        opened = np.zeros(reached.max() + 1, dtype=np.int64)
        opened[reached] = np.arange(1, len(reached) + 1)
        needed.extend(opened[leaves[query == i]].min(axis=1))
    return int(np.quantile(needed, recall, method="higher"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, leaf_size: int = 128, reach: float = 1.5,
            recall: float = 0.95, trials: int = 100, sample: int = 50_000, block: int = 4096, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` nearest other rows of ``vectors``.

    Both hold ``vec_id`` and ``vector`` as ``usable_vectors`` gives them.  ``score`` is the inner
    product in double precision; ties go to the smaller vec_id.  A query looks into as many
    leaves as ``trials`` of the queries need to find the share ``recall`` of their true
    neighbours in this table, and into at least ``reach`` times the square root of the number
    of different vectors.  Where vectors have no clusters, that is a steady share of the table.
    The trees are fitted on ``sample`` different vectors; for leaves to keep their size, let it
    be at least a sixteenth of all.  A leaf of more than ``block`` vectors is searched in blocks.
    """
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    first = Window.partitionBy("vector").orderBy("vec_id")
    different = cut_lineage(vectors.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    figures = different.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).alias("longest")).first()
    if not figures.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = different.orderBy(F.xxhash64(F.lit(seed), F.col("ids")[0])).limit(sample).select("vector").toArrow()
    points = matrix(chosen["vector"].combine_chunks())
    forest = vectors.sparkSession.sparkContext.broadcast(fit(points, figures.n, figures.longest, trees, leaf_size, block, seed))
    tried = queries.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(trials)
    leaves = max(8 * trees, int(np.ceil(reach * figures.n ** 0.5)), leaves_needed(different, tried, forest, k, recall))
    kind = vectors.schema["vector"].dataType.simpleString()

    def file(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once for each tree, under its leaf."""
        for rows in sliced(source, 1000):
            leaf = forest.value.leaves(matrix(rows.column(0))).reshape(-1)
            owner = np.repeat(np.arange(rows.num_rows), trees)
            part = np.array([ids[0].as_py() for ids in rows.column(1)])[owner] % forest.value.parts[leaf]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (leaf // SHELF, part.astype(np.int32), leaf)), *rows.take(pa.array(owner)).columns],
                                             names=["shelf", "part", "leaf", "vector", "ids"])

    def ask(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query once for each shelf that it looks into, with the leaves it wants there."""
        for rows in sliced(source, 200):
            owner, shelf, part, wanted = [], [], [], []
            for i, reached in enumerate(forest.value.search(matrix(rows.column(1)), leaves)):
                reached = np.sort(np.array(reached, dtype=np.int32))
                for some in np.split(reached, np.nonzero(np.diff(reached // SHELF))[0] + 1):
                    for p in range(forest.value.parts[some].max()):
                        owner.append(i), shelf.append(some[0] // SHELF), part.append(p), wanted.append(some)
            yield pa.RecordBatch.from_arrays([pa.array(shelf, pa.int32()), pa.array(part, pa.int32()), pa.array(wanted, pa.list_(pa.int32())),
                                              *rows.take(pa.array(owner)).columns], names=["shelf", "part", "leaves", "vec_id", "vector"])

    def rank(key, members: pa.Table, asked: pa.Table) -> pa.Table:
        """The best of one shelf for every query that looks into it."""
        query, place, score = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if members.num_rows and asked.num_rows:
            members = members.sort_by("leaf").combine_chunks()
            held, leaf = matrix(members["vector"].combine_chunks()), members["leaf"].to_numpy()
            for i, (vector, wanted) in enumerate(zip(matrix(asked["vector"].combine_chunks()), asked["leaves"].to_pylist())):
                near = np.concatenate([np.arange(*np.searchsorted(leaf, (x, x + 1))) for x in wanted])
                scores = np.einsum("ij,j->i", held[near], vector)
                if len(near) > k + 1:  # keep all that tie at the end
                    best = scores >= np.partition(scores, -k - 1)[-k - 1]
                    near, scores = near[best], scores[best]
                query.append(np.full(len(near), i)), place.append(near), score.append(scores)
        return pa.table({"query_id": asked["vec_id"].take(pa.array(np.concatenate(query))),
                         "ids": members["ids"].take(pa.array(np.concatenate(place))), "score": np.concatenate(score)})

    index = different.mapInArrow(file, f"shelf int, part int, leaf int, vector {kind}, ids array<long>")
    reached = queries.select("vec_id", "vector").mapInArrow(ask, f"shelf int, part int, leaves array<int>, vec_id long, vector {kind}")
    ranked = index.groupBy("shelf", "part").cogroup(reached.groupBy("shelf", "part")).applyInArrow(rank, "query_id long, ids array<long>, score double")
    # A vector found in several trees counts once; the rows of a query are bounded by k and the leaves it reached.
    each = ranked.groupBy("query_id", F.col("ids")[0].alias("first_id")).agg(F.first("ids").alias("ids"), F.max("score").alias("score"))
    # The query itself aside, only the k best different vectors can hold the k best rows.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "first_id")
    each = each.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rows = each.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
