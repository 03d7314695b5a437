"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts a character from the four before it, in any script.  Its n-grams are
counted over all trusted text and stay a distributed table that grows with that text.
Documents meet it in two ways, and their texts are never moved for it: the ``common`` most
frequent n-grams go to every task, and all others that a document holds are listed once
with their number and joined with the table.  A document is rejected when its perplexity
lies outside the range usual for documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from aeolus.llm.arrays import MIX, code_points
from aeolus.llm.text import join_small, read_documents
from aeolus.operators.frames import cut_lineage
from aeolus.session import scratch_dir

ORDER = 5
PAD = " " * (ORDER - 1)  # stands before every text
ALPHABET = 0x110000  # code points; each has a share of what the model leaves to unseen characters
CONTEXT = "left(gram, length(gram) - 1)"
SUFFIX = "substring(gram, 2)"


class Model(NamedTuple):
    """Tables over n-grams of every length up to ``ORDER``; a gram's own length tells which."""

    counts: DataFrame  # gram, n: of ORDER characters only
    shares: DataFrame  # gram, share: its part of its context's total, after the discount
    contexts: DataFrame  # context, below: the weight left to the context without its first character


def codes(points: np.ndarray) -> np.ndarray:
    """A 64-bit number for each run of ``ORDER`` characters."""
    count = max(0, len(points) - ORDER + 1)
    found = np.zeros(count, dtype=np.uint64)
    for i in range(ORDER):
        found = found * MIX + points[i:i + count]
    return found


def distinct_ngrams(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The n-grams of ``texts``, each once, and how often each occurs."""
    whole = "".join(PAD + t for t in texts)
    found = codes(code_points(whole))
    inside = np.ones(len(found), dtype=bool)
    for start in np.cumsum([len(PAD) + len(t) for t in texts[:-1]], dtype=np.int64):
        inside[start - len(PAD):start] = False  # ends in the padding of the next text
    places = np.flatnonzero(inside)
    _, first, n = np.unique(found[places], return_index=True, return_counts=True)
    return [whole[i:i + ORDER] for i in places[first]], n


def count_ngrams(packed: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """(gram, n) over all texts of ``packed``, summed over some millions of characters before the shuffle."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        waiting, size, unpack = [], 0, zstandard.ZstdDecompressor()
        for text in (unpack.decompress(t.as_py()).decode() for batch in source for t in batch.column(0) if t.is_valid):
            waiting.append(text)
            size += len(text)
            if size >= at_once:
                yield waiting
                waiting, size = [], 0
        if waiting:
            yield waiting

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in batches(source):
            grams, n = distinct_ngrams(texts)
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(n, pa.int64())], names=["gram", "n"])

    return packed.select("packed").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``packed``: the compressed texts of all documents that ``labels`` calls good.

    Texts are compressed before they are shuffled to their labels, and are not sorted.
    """
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor()
        for batch in source:
            texts = [pack.compress(t.as_py().encode()) if t.is_valid else None for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "packed"])

    fields = StructType([docs.schema["doc_id"], StructField("packed", BinaryType())])
    good = labels.where("quality = 1").select("doc_id").distinct()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, fields).join(good.hint("shuffle_hash"), "doc_id", "left_semi")


def endings(grams: DataFrame) -> DataFrame:
    """``gram``: the last one to ``ORDER`` characters of every n-gram, each ending once."""
    starts = F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda i: F.substring("gram", i, F.lit(ORDER)))
    return grams.select(F.explode(starts).alias("gram")).distinct()


def train(packed: DataFrame) -> Model:
    """The model of all ``packed`` texts.

    Shorter n-grams count in how many different contexts they occur.  Modified Kneser-Ney
    takes one of three discounts off a count of 1, 2 or more, estimated for each length from
    how many n-grams occur one to four times.
    """
    full = cut_lineage(count_ngrams(packed))
    shorter = endings(full).where("length(gram) > 1").groupBy(F.expr(SUFFIX).alias("gram")).agg(F.count("*").alias("n"))
    counts = cut_lineage(full.unionByName(shorter).withColumn("length", F.length("gram")))
    often = counts.groupBy("length").agg(*[F.greatest(F.lit(1), F.count(F.when(F.col("n") == i, 1))).alias(f"n{i}") for i in range(1, 5)])
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    steps = [1 - 2 * y * F.col("n2") / F.col("n1"), 2 - 3 * y * F.col("n3") / F.col("n2"), 3 - 4 * y * F.col("n4") / F.col("n3")]
    discounts = often.select("length", F.array(*[F.greatest(F.lit(0.05), F.least(F.lit(i + 0.95), d)) for i, d in enumerate(steps)]).alias("discounts"))
    left = counts.join(F.broadcast(discounts), "length").select(  # one row for each length
        "gram", F.expr(CONTEXT).alias("context"), "n",
        (F.col("n") - F.element_at("discounts", F.least(F.col("n"), F.lit(3)).cast("int"))).alias("left"))
    contexts = cut_lineage(left.groupBy("context").agg(F.sum("n").alias("total"), (1 - F.sum("left") / F.sum("n")).alias("below")))
    shares = cut_lineage(left.join(contexts, "context").select("gram", (F.col("left") / F.col("total")).alias("share")))
    return Model(full, shares, contexts.select("context", "below"))


def surprises(model: Model, wanted: DataFrame) -> DataFrame:
    """(gram, surprise) for each different ``gram`` of ``wanted``: minus the log probability of its last character.

    N-grams of all lengths are joined with their own share and with their context's weight for
    the order below; then their probabilities are worked up from single characters.  No key
    of these joins has more rows than there are characters.
    """
    known = endings(wanted.select("gram").distinct()).withColumn("context", F.expr(CONTEXT))
    known = cut_lineage(known.join(model.shares, "gram", "left").join(model.contexts, "context", "left").select(
        "gram", F.expr(SUFFIX).alias("suffix"), F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("below", F.lit(1.0)).alias("below")))
    lower = None
    for length in range(1, ORDER + 1):
        rows = known.where(F.length("gram") == length)
        rows = rows.withColumn("lower", F.lit(1 / ALPHABET)) if lower is None else rows.join(lower, "suffix")
        lower = rows.select(F.col("gram").alias("suffix"), (F.col("share") + F.col("below") * F.col("lower")).alias("lower"))
    return lower.select(F.col("suffix").alias("gram"), (-F.log("lower")).alias("surprise"))


def add_perplexity(docs: DataFrame, model: Model, common: int = 1 << 18) -> DataFrame:
    """``doc_id``, ``lang``, ``digest`` of the text, ``characters`` and ``perplexity`` per character of every whole text.

    The ``common`` most frequent n-grams, some megabytes, are looked up in place.
    """
    frequent = surprises(model, model.counts.orderBy(F.desc("n"), "gram").limit(common)).toArrow()
    known = codes(code_points("".join(frequent["gram"].to_pylist())))[::ORDER]
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((known[order], frequent["surprise"].to_numpy()[order]))

    def weigh(text: str) -> tuple[float, Iterable[dict]]:
        """The surprise of the frequent n-grams of ``text``, and its other n-grams with their numbers."""
        known, surprise = shared.value
        found = codes(code_points(PAD + text))
        if not len(known):
            missing, total = np.arange(len(found)), 0.0
        else:
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[place] == found
            missing, total = np.flatnonzero(~hit), float(surprise[place[hit]].sum())
        _, first, n = np.unique(found[missing], return_index=True, return_counts=True)
        whole = PAD + text
        return total, [{"gram": whole[i:i + ORDER], "n": k} for i, k in zip(missing[first].tolist(), n.tolist())]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = pa.list_(pa.struct([("gram", pa.string()), ("n", pa.int64())]))
        for batch in source:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t.as_py() or "" for t in part.column("text")]
                totals, others = zip(*map(weigh, texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns("text").columns, pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.float64()), pa.array(others, rare)],
                    names=["doc_id", "lang", "digest", "characters", "total", "rare"])

    rows = docs.select("doc_id", "lang", F.md5("text").alias("digest"), F.col("text").cast("string").alias("text"))
    fields = StructType([*rows.schema.fields[:3], *StructType.fromDDL("characters long, total double, rare array<struct<gram: string, n: long>>").fields])
    folder = scratch_dir(docs.sparkSession, "perplexity")
    rows.mapInArrow(run, fields).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/weighed")
    weighed = docs.sparkSession.read.parquet(f"{folder}/weighed")
    rare = weighed.select("row", F.inline("rare"))
    sums = rare.join(surprises(model, rare), "gram").groupBy("row").agg(F.sum(F.col("n") * F.col("surprise")).alias("others"))
    surprise = F.col("total") + F.coalesce("others", F.lit(0.0))
    return cut_lineage(weighed.drop("rare").join(sums, "row", "left").select(
        "doc_id", "lang", "digest", "characters", F.when(F.col("characters") > 0, F.exp(surprise / F.col("characters"))).alias("perplexity")))


def usual_ranges(scored: DataFrame, shrink: int, spread: float) -> DataFrame:
    """Per language (null is one), the median log perplexity and the accepted range around it.

    The range reaches ``spread`` times as far up as the distance from the 10 % quantile to the
    median, over all documents of the language; rejected text lies so far above that it moves
    neither figure.  It reaches twice as far down, where short texts of stock phrases lie.
    """
    cuts = scored.where(F.col("characters") > shrink).groupBy("lang").agg(F.percentile_approx(F.log("perplexity"), [0.1, 0.5], 10_000).alias("q"))
    reach = F.greatest(F.lit(0.02), F.col("q")[1] - F.col("q")[0]) * spread
    return cuts.select(F.col("lang").alias("of_lang"), F.col("q")[1].alias("usual"), reach.alias("reach"))


def _judged(docs: DataFrame, labels: DataFrame, shrink: int, spread: float) -> DataFrame:
    """``add_perplexity`` of ``docs`` with ``kept``.  A short text varies by chance, so it is weighed with ``shrink`` characters of usual text."""
    scored = add_perplexity(docs, train(trusted_texts(docs, labels)))
    joined = join_small(scored, usual_ranges(scored, shrink, spread), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    surprise = (F.log("perplexity") - F.col("usual")) * F.col("characters") / (F.col("characters") + shrink)
    return joined.withColumn("kept", F.coalesce(surprise.between(-2 * F.col("reach"), F.col("reach")), F.col("perplexity").isNotNull()))


def rate(docs: DataFrame, labels: DataFrame, shrink: int = 200, spread: float = 4.0) -> DataFrame:
    """``doc_id``, ``perplexity``, ``characters`` and ``kept`` of every document.

    The model is trained on all documents that ``labels`` (doc_id, quality) calls good.  Null
    and empty texts have no perplexity and are not kept; a document of a language without
    any longer text is kept.  Repeated rows and rows without doc_id are rated one by one, and
    equal texts of one language alike.
    """
    return _judged(docs, labels, shrink, spread).select("doc_id", "perplexity", "characters", "kept")


def keep_usual(docs: DataFrame, labels: DataFrame, shrink: int = 200, spread: float = 4.0) -> DataFrame:
    """The rows of ``docs`` that ``rate`` keeps, all columns unchanged."""
    bad = _judged(docs, labels, shrink, spread).where("NOT kept").select("doc_id", "lang", "digest").distinct()
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & docs["lang"].eqNullSafe(bad["lang"]) & F.md5(docs["text"]).eqNullSafe(bad["digest"])
    return docs.join(bad.hint("shuffle_hash"), same, "left_anti")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict for every document, from a model of the documents labelled as good."""
    return rate(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
