"""K-means over a vector-approximation file: most vectors are assigned from a few bits a dimension.

Every component is filed as the number of a cell, ``bits`` wide, in a table beside the
vectors.  For a set of centroids, lookup tables tell how near and how far a component in each
cell can be; summed over the dimensions they give an interval for the distance to every
centroid.  Where one interval lies below all others the vector is assigned.  Only the other
vectors, and those that change their cluster and so move two centroids, are fetched whole.

All arithmetic is on integers, so results do not depend on how the work is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from aeolus.llm.neighbours import sliced
from aeolus.session import scratch_dir

LARGEST = 1 << 27  # size of a component; squared distances of 64 dimensions then fit 64 bits
BATCH = 4096


@dataclass
class Cells:
    """The ends of each dimension's cells, both included: (dimensions, cells)."""
    low: np.ndarray
    high: np.ndarray
    bits: int

    @classmethod
    def of(cls, sample: np.ndarray, least: np.ndarray, most: np.ndarray, bits: int) -> Cells:
        """Cells of one width where all but the outermost of ``sample`` lie; two more reach from ``least`` to ``most``."""
        ends = np.quantile(sample, [0.0005, 0.9995], axis=0)
        inner = np.clip(np.ceil(np.linspace(*ends, (1 << bits) - 1, axis=1)).astype(np.int64), least[:, None], most[:, None])
        low = np.column_stack([least, inner])
        return cls(low, np.maximum(low, np.column_stack([inner - 1, most])), bits)

    def pack(self, points: np.ndarray) -> pa.Array:
        """The cells of each row of ``points``, ``bits`` for each component."""
        cells = np.column_stack([np.searchsorted(low, column, side="right") - 1 for low, column in zip(self.low, points.T)]).astype(np.uint8)
        bits = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - self.bits:]
        packed = np.packbits(bits.reshape(len(points), -1), axis=1)
        return pa.array(list(map(bytes, packed)), pa.binary())

    def unpack(self, column: pa.Array) -> np.ndarray:
        width = len(self.low)
        packed = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)
        bits = np.unpackbits(packed, axis=1, count=width * self.bits).reshape(len(column), width, self.bits)
        return np.packbits(bits, axis=2)[:, :, 0] >> (8 - self.bits)

    def intervals(self, cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest squared distance that each row of ``cells`` leaves to each centroid."""
        near, far = (np.empty((len(cells), len(centroids)), dtype=np.int64) for _ in range(2))
        dimensions = np.arange(len(self.low))
        for number, centroid in enumerate(centroids):
            below, above = self.low - centroid[:, None], self.high - centroid[:, None]
            inside = (below <= 0) & (above >= 0)
            nearest = np.where(inside, 0, np.minimum(below ** 2, above ** 2))
            near[:, number] = nearest[dimensions, cells].sum(axis=1)
            far[:, number] = np.maximum(below ** 2, above ** 2)[dimensions, cells].sum(axis=1)
        return near, far


def assign_from_cells(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The nearest centroid of each row where the intervals tell it, else -1.  Ties go to the smaller number."""
    best = far.argmin(axis=1)
    rows = np.arange(len(far))
    others = near.copy()
    others[rows, best] = np.iinfo(np.int64).max - 1
    later = np.arange(far.shape[1]) > best[:, None]  # may tie with ``best`` and still lose
    return np.where((others + later > far[rows, best][:, None]).all(axis=1), best, -1)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, (points, centroids)."""
    return np.column_stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids])


def integers(column: pa.Array) -> np.ndarray:
    """A column of integer vectors of one length as rows."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _over(rows: DataFrame, schema: str, run: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    def each(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(source, BATCH):
            yield pa.RecordBatch.from_pydict(run(batch))
    return rows.mapInArrow(each, schema)


def _file_cells(points: DataFrame, cells: Cells) -> DataFrame:
    return _over(points.select("row", "vector"), "row long, cells binary, cluster int", lambda batch: {
        "row": batch.column(0), "cells": cells.pack(integers(batch.column(1))), "cluster": pa.nulls(batch.num_rows, pa.int32())})


def _reassign(points: DataFrame, filed: DataFrame, centroids: np.ndarray, cells: Cells, folder: str) -> tuple[DataFrame, DataFrame]:
    """Assign all of ``filed`` (row, cells, cluster) to ``centroids``.

    Returns it with the new clusters, and (cluster, size, total) by which moved vectors change
    the sizes and component sums of clusters.  Both come from one table, written once.
    """
    spark = points.sparkSession

    def look(batch: pa.RecordBatch) -> dict:
        cluster = assign_from_cells(*cells.intervals(cells.unpack(batch.column(1)), centroids)).astype(np.int32)
        settled = (cluster >= 0) & (batch.column(2).fill_null(-1).to_numpy() == cluster)
        return dict(zip(("row", "cells", "before"), batch.columns)) | {"cluster": pa.array(cluster), "settled": pa.array(settled)}

    def measure(batch: pa.RecordBatch) -> dict:
        near = distances(integers(batch.column(3)), centroids).argmin(axis=1).astype(np.int32)
        return dict(zip(("row", "cells", "before", "vector"), batch.columns)) | {"cluster": pa.array(near)}

    looked = _over(filed, "row long, cells binary, before int, cluster int, settled boolean", look)
    looked.write.parquet(f"{folder}/looked")
    looked = spark.read.parquet(f"{folder}/looked")
    fetched = looked.where("NOT settled").select("row", "cells", "before").join(points.select("row", "vector"), "row")
    _over(fetched, "row long, cells binary, before int, vector array<long>, cluster int", measure).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    now = looked.where("settled").select("row", "cells", "cluster").union(measured.select("row", "cells", "cluster"))
    return now, measured.where("before IS NULL OR before <> cluster").select("before", "cluster", "vector")


def _changes(moved: DataFrame, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes (k) and component sums (k, width) that ``moved`` (before, cluster, vector) adds to the clusters."""
    def add(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((k, width + 1), dtype=np.int64)
        for batch in source:
            points = np.column_stack([np.ones(batch.num_rows, dtype=np.int64), integers(batch.column(2))])
            np.add.at(change, batch.column(1).to_numpy(), points)
            left = batch.column(0).fill_null(-1).to_numpy()
            np.subtract.at(change, left[left >= 0], points[left >= 0])
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "change": change[cluster, place]})

    total = np.zeros((k, width + 1), dtype=np.int64)
    parts = moved.mapInArrow(add, "cluster long, place long, change long").groupBy("cluster", "place").agg(F.sum("change"))
    for cluster, place, change in parts.collect():  # k * (width + 1) rows at most
        total[cluster, place] = change
    return total[:, 0], total[:, 1:]


def cluster(points: DataFrame, centroids: np.ndarray, rounds: int = 3, bits: int = 6, sample: int = 20_000) -> tuple[DataFrame, np.ndarray]:
    """Every row of ``points`` with ``cluster`` and ``distance`` in place of its vector, and the final centroids.

    ``points`` holds a unique ``row`` and an integer ``vector`` of one length, each component
    within ``LARGEST``; it should be a stored table, as every round reads it.  ``centroids`` are
    the first ones.  Each of ``rounds`` assigns every vector to its nearest centroid by squared
    distance, ties to the smaller number, and moves each centroid to the rounded-down mean of
    its vectors; one without vectors stays.  Then the vectors are assigned once more.

    ``sample`` vectors set where the cells lie, which changes the work but not the result.
    An empty table or no centroid gives no rows.
    """
    spark, folder = points.sparkSession, scratch_dir(points.sparkSession, "clusters")
    (k, width), others = centroids.shape, [name for name in points.columns if name != "vector"]
    schema = StructType([*points.select(others).schema, StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not k or points.isEmpty():
        return spark.createDataFrame([], schema), centroids
    ends = points.select(*[f(F.element_at("vector", i + 1)).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(width)]).first()
    some = points.orderBy(F.xxhash64("row")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    cells = Cells.of(integers(some), np.array(ends[:width]), np.array(ends[width:]), bits)
    filed = _file_cells(points, cells)
    sizes, totals = np.zeros(k, dtype=np.int64), np.zeros((k, width), dtype=np.int64)
    for number in range(rounds):
        filed, moved = _reassign(points, filed, centroids, cells, f"{folder}/{number}")
        more, change = _changes(moved, k, width)
        sizes, totals = sizes + more, totals + change
        centroids = np.where(sizes[:, None] > 0, totals // np.maximum(sizes, 1)[:, None], centroids)
    filed, _ = _reassign(points, filed, centroids, cells, f"{folder}/{rounds}")

    def finish(batch: pa.RecordBatch) -> dict:
        own = batch["cluster"].to_numpy()
        return {name: batch[name] for name in [*others, "cluster"]} | {"distance": ((integers(batch["vector"]) - centroids[own]) ** 2).sum(axis=1)}

    return _over(points.join(filed.select("row", "cluster"), "row"), schema, finish), centroids


def store_points(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Vectors of ``length`` finite components as integers ``floor(scale * x)``: a stored table (row, vec_id, vector).

    Null vectors, those of another length or with null or non-finite components, and those
    beyond ``LARGEST`` are left out.  Repeated rows and ids stay; ``row`` tells them apart.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(F.floor(x.cast("double") * scale)) <= LARGEST)
    kept = vectors.where((F.size("embedding") == length) & F.forall("embedding", lambda x: F.coalesce(fits(x), F.lit(False))))
    path = f"{scratch_dir(vectors.sparkSession, 'points')}/points"
    kept.select(F.monotonically_increasing_id().alias("row"), "vec_id",
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest SHA-256 of ``seed:id``; repeated ids go by their vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = points.orderBy(F.asc_nulls_last(order), "vector").limit(k).select("vector").collect()
    return np.array([row.vector for row in chosen], dtype=np.int64).reshape(len(chosen), len(chosen[0].vector) if chosen else 0)


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, with figures of its cluster.

    ``cluster_inertia`` and ``inertia`` sum the distances over the cluster and over all;
    ``centroid_sha256`` names the centroid by its components in decimal, joined by commas.
    ``store_points`` says which rows of ``vectors`` (vec_id, embedding) take part.
    """
    spark, points = vectors.sparkSession, store_points(vectors, length, scale)
    found, centroids = cluster(points, first_centroids(points, k, seed), rounds)
    path = f"{scratch_dir(spark, 'clustered')}/rows"
    found.select("vec_id", "cluster", "distance").write.parquet(path)
    found = spark.read.parquet(path)
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows
    names = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    figures = spark.createDataFrame([(i, sums[i], sum(sums.values()), names[i]) for i in sums],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return clustered(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
