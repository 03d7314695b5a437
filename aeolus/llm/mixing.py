"""Mix sources to target weights by drawing each source's documents in a random order.

Every document gets a hash-random key.  The keys' top bits deal a source's documents
into ``BUCKETS`` ranges; the ranges' word totals, summed in order, show in which range
the source's budget ends.  Ranges below it are taken whole and ranges above it not at
all, so only the one range that holds the cut is sorted, however large the source is.
A budget above the source's size first takes all of it (an epoch) and then cuts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.text import WORD, count_words, join_small, read_documents
from aeolus.operators.frames import cut_lineage

BUCKETS_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size).

    ``weights`` repeat over the sources in code point order, null last.  Targets share
    ``total_share`` of all words in proportion to the weights; one that would exceed
    ``most_epochs`` times its source stops there and the rest is shared again.  That
    settles at target = min(cap, level * weight).  With the sources ordered by cap /
    weight, each gives the level that would hold if all before it were capped; the
    largest of these is the right one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights)) + 1)
    every = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(whole) * min(total_share, most_epochs) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))  # the text spreads rows that share a doc_id, or have none
    return docs.withColumns({"_key": key, "_range": F.call_function("shiftrightunsigned", key, F.lit(64 - BUCKETS_BITS)).cast("int")})


def source_cuts(docs: DataFrame, seed: int, **shares) -> DataFrame:
    """Per source: size, target, whole epochs, the key range that holds the cut and the words to take there."""
    ranges = cut_lineage(_keyed(docs.select("doc_id", "source", "text"), seed).groupBy("source", "_range")
                         .agg(F.sum(count_words(F.col("text"))).alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    budget = F.round("target").cast("long")
    targets = (targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"))
               .withColumn("_rest", budget - F.col("_epochs") * F.col("source_size")))
    in_order = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranges.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
            .withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source")))
            .where(F.col("_rest") >= F.col("before"))
            .groupBy("source").agg(F.max_by(F.struct("_range", "before"), "_range").alias("end")).withColumnRenamed("source", "s"))
    return targets.join(ends, F.col("s").eqNullSafe(F.col("source"))).select(
        "source", "source_size", "target", "_epochs", F.col("end._range").alias("_cut"),
        (F.col("_rest") - F.col("end.before")).alias("_room"))


def draw(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """``docs`` with _size, _source_size, _target and _taken (words the mix takes of the document, repeats counted).

    The words taken of a source add up to its rounded target: the document at the cut
    is taken in part.  Null texts have size 0 and take nothing; a null source is a
    source.  The draw depends only on ``seed``, doc_id and text, so a rerun agrees; exact
    repeats of a row are drawn one after the other.
    """
    cuts = source_cuts(docs, seed, **shares).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "_epochs", "_cut", "_room")
    rows = join_small(_keyed(docs, seed), cuts, F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.withColumn("_size", count_words(F.col("text")))
    clear = rows.where("_range <> _cut").withColumn(
        "_taken", F.col("_size") * (F.col("_epochs") + F.when(F.col("_range") < F.col("_cut"), 1).otherwise(0)))
    in_order = Window.partitionBy("source").orderBy("_key", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("_room") - F.coalesce(F.sum("_size").over(in_order), F.lit(0))
    at_cut = rows.where("_range = _cut").withColumn(
        "_taken", F.col("_size") * F.col("_epochs") + F.greatest(F.lit(0), F.least("_size", room)))
    return clear.unionByName(at_cut).drop("_source", "_key", "_range", "_cut", "_room", "_epochs")


def mixed_documents(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The mix itself: each document as often as it is taken, the one at a source's cut shortened to its share."""
    drawn = draw(docs, seed, **shares)
    pieces = F.array_compact(F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_taken") / F.greatest("_size", F.lit(1))).cast("int") - 1)),
        lambda i: F.when(F.col("_taken") > i * F.col("_size"), F.least("_size", F.col("_taken") - i * F.col("_size")))))
    repeated = drawn.where("_taken > 0").select(*docs.columns, "_size", F.explode(pieces).alias("_words"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("_words").cast("int")), "")
    return repeated.withColumn("text", F.when(F.col("_words") < F.col("_size"), start).otherwise(F.col("text"))).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return draw(read_documents(spark, tables_dir).select("doc_id", "source", "text")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_taken").alias("taken"))
