"""Embedding whitening: components without correlation and of unit variance, from a weighted covariance.

Equal vectors are grouped, so that each distinct one is multiplied once, weighted with its
number of copies or with one, whitened once, and joined back to all rows that hold it.
Vectors are rounded to integers first: sums are then exact, and what rounds to the same
vector gets the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.neighbours import matrix, sliced
from aeolus.operators.frames import cut_lineage

BATCH = 4096
LARGEST = 1 << 40       # size of a rounded entry
NO_VARIANCE = 1e-12     # an eigenvalue below this part of all variance is rounding


class Fit(NamedTuple):
    n: int                  # vectors fitted on
    sums: np.ndarray        # exact, for each dimension
    values: np.ndarray      # variance along each component, falling
    components: np.ndarray  # (dimensions, components), unit vectors
    explained: np.ndarray   # each component's part of all variance


def rounded(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """(vec_id, x) with ``x = floor(scale * entry) + shift``.

    Rows whose vector is null or empty, or holds null or non-finite entries, are left out, and
    so are those of another length than most and with entries beyond ``LARGEST``.
    """
    fits = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST), F.lit(False))
    rows = vectors.where((F.size("embedding") > 0) & F.forall("embedding", fits))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (usual.size if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long")).alias("x"))


def _summed(rows: DataFrame, kind: str, part) -> np.ndarray:
    """The sum over all tasks of ``part(vectors, weights)``, a small table; ``rows`` are (vector, weight)."""
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in sliced(source, BATCH):
            total = total + part(batch.column(0), batch.column(1).to_numpy())
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.reshape(-1)})

    summed = rows.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part"))
    return np.array([row.part for row in summed.orderBy("place").collect()])  # as many rows as the table has entries


def integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``rows`` (vector, weight) with divisor ``n``; vectors are centred before they are multiplied."""
    def part(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
        centred = matrix(vectors) - mean
        return (centred * weights[:, None]).T @ centred
    return _summed(rows, "double", part).reshape(len(mean), -1) / n


def fit(distinct: DataFrame, components: int) -> Fit:
    """The main components of ``distinct`` (x, weight)."""
    sums = _summed(distinct.select("x", "weight"), "long", lambda x, w: np.append(w @ integers(x), w.sum()))
    n, sums = int(sums[-1]), sums[:-1]
    spread = covariance(distinct.select("x", "weight"), sums / n, n)
    values, vectors = np.linalg.eigh(spread)
    values, vectors, whole = values[::-1], vectors[:, ::-1], np.trace(spread)
    kept = slice(0, min(components, int((values > NO_VARIANCE * whole).sum())))
    return Fit(n, sums, values[kept], vectors[:, kept], values[kept] / max(whole, 1e-300))


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000, count_copies: bool = True) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and component, from 1.

    ``whitened`` is the rounded vector less the mean, along the component, in standard
    deviations.  ``deviation`` is the exact squared distance from the mean, times the square of
    ``n``; null if it takes more than 64 bits.  ``explained`` is the component's part of all
    variance, ``identity_error`` how far the result's covariance is from the identity at most.

    ``rounded`` says which rows take part.  With ``count_copies`` the fit counts every row, else
    every distinct vector once.  Repeated rows and ids each give their own rows.  Components
    without variance are left out, so a table of one distinct vector, like an empty one, gives no row.
    """
    rows = rounded(vectors, scale, shift)
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    distinct = cut_lineage(rows.groupBy("x").agg(weight.alias("weight")))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = None if distinct.isEmpty() else fit(distinct, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, values, axes, _ = model
        for batch in sliced(source, BATCH):
            x = integers(batch.column(0))
            white = (x - sums / n) @ axes / np.sqrt(values)
            with np.errstate(over="ignore"):
                away = n * x - sums
                deviation = (away ** 2).sum(axis=1)
            large = ((n * x.astype(np.float64) - sums) ** 2).sum(axis=1) > 2.0 ** 62.99
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(deviation, mask=large), pa.array(list(white), pa.list_(pa.float64()))],
                                             names=["x", "weight", "deviation", "white"])

    white = cut_lineage(distinct.select("x", "weight").mapInArrow(run, "x array<long>, weight long, deviation long, white array<double>"))
    error = np.abs(covariance(white.select("white", "weight"), np.zeros(len(model.values)), model.n) - np.eye(len(model.values))).max()
    explained = F.array(*[F.lit(float(part)) for part in model.explained])
    return (rows.join(white, "x").select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight main components of every embedding, whitened."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
