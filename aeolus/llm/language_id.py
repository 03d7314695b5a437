"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages' filters share their slots: a slot is a mask with one bit for each
language.  Looking an n-gram up in two slots and combining the masks returns every
language whose filter holds it, whatever the number of languages.  The bits are
counted over a document, corrected for each filter's false positives, and the language
with the highest count is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.arrays import MIX, letter_points, summed_counts
from aeolus.llm.text import join_small, read_documents

N = 4          # characters in an n-gram
PARTS = 256    # of a language's documents, from which its sample is drawn
SEEDS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))  # odd factors, one for each hash function


def ngrams(text: str | None) -> np.ndarray:
    """64-bit codes of the n-grams of letters and word breaks in ``text`` that hold a letter."""
    points = letter_points(text, N - 1).astype(np.uint64)
    count = len(points) - N + 1
    codes, filled = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=bool)
    for i in range(N):
        part = points[i:i + count]
        codes = codes * MIX + part
        filled |= part != 32
    return codes[filled]


@dataclass
class Filters:
    """``slots[w]`` holds the masks of languages 64 w to 64 w + 63."""
    languages: list[str]
    slots: np.ndarray

    def __post_init__(self):
        self.shift = np.uint64(64 - int(np.log2(self.slots.shape[1])))
        bits = np.arange(64, dtype=np.uint64)
        filled = np.array([[np.count_nonzero(word >> b & np.uint64(1)) for b in bits] for word in self.slots]).reshape(-1)
        self.false_rate = (filled[:len(self.languages)] / self.slots.shape[1]) ** len(SEEDS)

    @classmethod
    def of(cls, members: dict[str, np.ndarray], slot_bits: int) -> Filters:
        """Filters over the n-gram codes of each language."""
        languages = sorted(members)
        slots = np.zeros(((len(languages) + 63) // 64 or 1, 1 << slot_bits), dtype=np.uint64)
        for i, language in enumerate(languages):
            for seed in SEEDS:
                slots[i // 64, (members[language] * seed) >> np.uint64(64 - slot_bits)] |= np.uint64(1) << np.uint64(i % 64)
        return cls(languages, slots)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Per language, the n-grams its filter holds, less the false positives to expect."""
        places = [(codes * seed) >> self.shift for seed in SEEDS]
        found = np.concatenate([np.bincount(
            np.unpackbits((word[places[0]] & word[places[1]]).view(np.uint8), bitorder="little").nonzero()[0] % 64, minlength=64)
            for word in self.slots])[:len(self.languages)]
        return np.maximum(found - len(codes) * self.false_rate, 0) / (1 - self.false_rate)

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all counts; ``und`` for text without a letter."""
        codes = ngrams(text)
        if not len(codes) or not self.languages:
            return "und", 0.0
        counts = self.counts(codes)
        best = int(counts.argmax())
        return self.languages[best], float(counts[best] / max(counts.sum(), 1.0))


def learn(labelled: DataFrame, per_language: int = 2000, min_share: float = 1e-5,
          rival_share: float = 0.2, slot_bits: int = 20) -> Filters:
    """Filters from ``labelled`` (doc_id, text, lang).

    Uses the ``per_language`` documents with the smallest hashed doc_id of every language.  An n-gram belongs to a language if it
    makes up ``min_share`` of the language's n-grams, and ``rival_share`` of the share it has
    in any other language, so quotations in a foreign language leave no mark.  Of rows that tie
    for the last place of a sample any may be drawn; rows without a doc_id share one hash.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    # The first of each part, then the first of those: no task orders a whole language.
    chosen = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)).alias("part"))
    for key in (("lang", "part"), ("lang",)):
        draw = Window.partitionBy(*key).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= per_language)
    sample = join_small(known, chosen.select("doc_id", "lang"), ["doc_id", "lang"], "left_semi", most_rows=500_000)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            by: dict[str, list] = {}
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                by.setdefault(language, []).append(text)
            for language, texts in by.items():
                code, n = summed_counts(map(ngrams, texts))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(code), pa.string()), "code": code.view(np.int64), "n": n})

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    members = (join_small(counts, totals, "lang").withColumn("share", F.col("n") / F.col("total"))
               .where(F.col("share") >= min_share)  # leaves 1 / min_share rows of each language at most
               .withColumn("most", F.max("share").over(Window.partitionBy("code")))
               .where(F.col("share") >= rival_share * F.col("most")))
    table = members.groupBy("lang").agg(F.collect_list("code").alias("codes")).toArrow()
    return Filters.of({name.as_py(): codes.values.to_numpy().view(np.uint64) for name, codes in zip(*table.columns)}, slot_bits)


def predict(docs: DataFrame, filters: Filters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            answers = [shared.value.decide(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones; ``held_out`` marks the others."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    filters = learn(docs.where(~held_out))
    return predict(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
