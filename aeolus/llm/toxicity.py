"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A document's features are the beginnings of its words, of several lengths, so the forms
of an insult share features.  One set of weights gives a document's position on a scale;
ordered thresholds cut the scale into severity grades: P(grade >= k) = logistic(position
- threshold k).  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.arrays import MIX, letter_points
from aeolus.llm.text import read_documents
from aeolus.operators.frames import cut_lineage

LENGTHS = range(3, 9)  # letters of a word's beginning; a shorter word counts whole, with the break after it
SPACE_BITS = 20        # features are hashed to so many bits


def features(text: str | None) -> np.ndarray:
    """Hashed features of ``text``, repeats included."""
    points = letter_points(text, LENGTHS[-1] + 1)
    starts = np.nonzero((points[1:] != 32) & (points[:-1] == 32))[0] + 1
    code, inside, found = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool), []
    for i in range(LENGTHS[-1]):
        part = points[starts + i].astype(np.uint64)
        code = np.where(inside, (code + part) * MIX, code)
        ends = inside & (part == 32)
        inside &= ~ends
        found.append(code[inside | ends] if i + 1 in LENGTHS else code[ends])
    return (np.concatenate(found) >> np.uint64(64 - SPACE_BITS)).astype(np.int32)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``weights`` for each hashed feature; ``thresholds`` between the grades, in rising order."""
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probabilities that the grade is at least 1, 2, ..."""
        seen = features(text)
        weighed = np.unique(seen[self.weights[seen] != 0])
        return logistic(self.weights[weighed].sum() - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient steps on the cumulative-link likelihood.

    ``rows`` holds each document's features as positions in a compact list.
    """
    lengths = np.array([len(r) for r in rows])
    flat, owner = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), lengths)
    size = int(flat.max(initial=-1)) + 1
    first = np.log((np.array([(grades < k).sum() for k in range(1, n_grades)]) + 1) / (np.array([(grades >= k).sum() for k in range(1, n_grades)]) + 1))
    # Thresholds are a start and positive gaps, so they stay in order.
    values = np.concatenate([np.zeros(size), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, gaps = values[:size], np.exp(values[size + 1:])
        cuts = np.concatenate([[-np.inf], values[size] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        position = np.bincount(owner, weights[flat], len(rows))
        low, high = 1 / (1 + np.exp(np.clip(position - cuts[grades], -40, 40))), 1 / (1 + np.exp(np.clip(position - cuts[grades + 1], -40, 40)))
        slope_low, slope_high, chance = low * (1 - low), high * (1 - high), np.maximum(high - low, 1e-12)
        slope_low, slope_high = np.where(grades == 0, 0, slope_low), np.where(grades == n_grades - 1, 0, slope_high)
        by_position = (slope_high - slope_low) / chance / len(rows)  # of the negative log-likelihood
        by_cut = (np.bincount(grades, slope_low / chance, n_grades)[1:] - np.bincount(grades, slope_high / chance, n_grades)[:-1]) / len(rows)
        tail = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, by_position[owner], size) + penalty * weights, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:size], values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1:]))])


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, min_documents: int = 4, min_lift: float = 4.0) -> OrdinalModel:
    """Model fitted on the ``sample`` rows of ``labels`` (doc_id, toxic) with the smallest hashed doc_id.

    A feature takes part if at least ``min_documents`` toxic documents have it and its share
    among them is ``min_lift`` times that among the others.  The label says only whether a
    document is toxic; toxic documents are graded 1 to 3 by thirds of how many such features they
    hold.  Without a toxic or a clean document nothing can be learnt, and every text gets grade 0.
    """
    labelled = (labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def extract(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = [np.unique(features(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], names=["features", "toxic"])

    table = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").select("text", "toxic")
                        .mapInArrow(extract, "features array<int>, toxic boolean"))
    documents = {r.toxic: r["count"] for r in table.groupBy("toxic").count().collect()}
    if len(documents) < 2:
        return OrdinalModel(np.zeros(1 << SPACE_BITS, dtype=np.float32), np.full(3, 40.0))
    having = table.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    typical = having.where((F.col("bad") >= min_documents) & (
        F.col("bad") / documents[True] >= min_lift * (F.col("good") + 1) / documents[False])).select("feature")
    chosen = np.sort(typical.toArrow()["feature"].to_numpy())  # 2 ** SPACE_BITS at most
    compact = np.full(1 << SPACE_BITS, -1, dtype=np.int32)
    compact[chosen] = np.arange(len(chosen))
    shared = docs.sparkSession.sparkContext.broadcast(compact)

    def shorten(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the features that take part, so that the model is fitted on a small table."""
        for batch in source:
            places = [shared.value[np.asarray(r.values, dtype=np.int64)] for r in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([p[p >= 0] for p in places], pa.list_(pa.int32())), batch.column(1)], names=["features", "toxic"])

    held = table.mapInArrow(shorten, "features array<int>, toxic boolean").toArrow()
    rows, toxic = [np.asarray(r.values, dtype=np.int64) for r in held["features"]], held["toxic"].to_numpy()
    hits = np.array([len(r) for r in rows])
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(hits[toxic], [1 / 3, 2 / 3]), hits, side="left"), 0)
    weights, thresholds = fit(rows, grades, 4)
    dense = np.zeros(1 << SPACE_BITS, dtype=np.float32)
    dense[chosen[:len(weights)]] = weights
    return OrdinalModel(dense, thresholds)


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (most likely not exceeded) and ``toxic`` of every row.

    ``grade`` is the highest grade reached with a probability over one half, and ``toxic``
    says whether it is above 0.  Null and empty texts have no features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            above = np.array([shared.value.above(t.as_py()) for t in batch.column(1)]).reshape(batch.num_rows, -1)
            grade = (above > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                                             names=["doc_id", "severity", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return score(docs, train(docs, labels))
