"""SimHash near-duplicate groups through deletion-variant signatures.

Two fingerprints within ``max_bits`` differing bits agree, after being cut into
``max_bits // 2 + 1`` segments, on one segment but for at most one bit.  Every
fingerprint is therefore indexed under each of its segments with each one bit
replaced by a wildcard, and fingerprints that meet under an equal variant are
candidates, which are verified on all 64 bits.

A variant shared by exactly two fingerprints gives its pair directly.  One shared by
more is *crowded*: checking all pairs in it would grow with its square.  The
fingerprints found there are linked through midpoints instead (see
``_crowded_links``), which finds the same links with a fixed number of rows each.
Copies share a fingerprint and are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.components import connected_components
from aeolus.llm.text import read_documents
from aeolus.operators.frames import computed_once, cut_lineage

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SPACE = {c: " " for c in range(0x09, 0x0E)}
BLOCK = 1 << 14  # shingles whose bits are added at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    A bit is set when it is set in over half of the shingles' hashes.  A text with
    fewer words than ``shingle`` has one shingle, its whole word sequence.
    """
    words = [w for w in (text or "").translate(LOWER | SPACE).split(" ") if w]
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = [words[i:i + n] for i in range(min(shingle, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in map(" ".join, zip(*parts))), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[start:start + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every document."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, f"doc_id {kind}, fp long")


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), i)


def _variants(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under its one-wildcard segment variants: (segment, wildcard, rest of the segment)."""
    segments = max_bits // 2 + 1
    edges = [round(64 * s / segments) for s in range(segments + 1)]

    def of_segment(low: int, high: int) -> Column:
        mask = (1 << high) - (1 << low)
        segment = F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))
        return F.transform(F.sequence(F.lit(low), F.lit(high - 1)), lambda i: F.struct(
            i.cast("byte").alias("wildcard"), segment.bitwiseAND(F.bitwise_not(_bit(i))).alias("rest")))

    keys = [of_segment(low, high) for low, high in zip(edges, edges[1:])]
    # The wildcard's position also tells the segment.
    return nodes.select("fp", F.inline(F.flatten(F.array(*keys))))


def _crowded_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` (1 or 2) would.

    Every fingerprint is listed under itself and, one bit flipped, under its 64
    neighbours.  Two fingerprints at distance 1 or 2 share a place, and any two that
    share one are at distance 2 at most, so each place links its members to the
    smallest of them without comparing pairs.
    """
    if max_bits == 1:
        places = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.struct(
            i.alias("bit"), F.col("fp").bitwiseAND(F.bitwise_not(_bit(i))).alias("place")))
    else:
        places = F.concat(F.array(F.struct(F.lit(0).alias("bit"), F.col("fp").alias("place"))), F.transform(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.struct(F.lit(0).alias("bit"), F.col("fp").bitwiseXOR(_bit(i)).alias("place"))))
    return (nodes.select("fp", F.inline(places)).groupBy("bit", "place")
            .agg(F.min("fp").alias("a"), F.sort_array(F.collect_set("fp")).alias("members"))  # 65 members at most
            .where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a <> b").distinct())


def near_links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` whose components are those of all pairs within ``max_bits``."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    variants = _variants(nodes, max_bits)
    shared = cut_lineage(variants.groupBy("wildcard", "rest").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"))
    pairs = shared.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()
    crowded = variants.join(shared.where("n > 2").select("wildcard", "rest"), ["wildcard", "rest"], "left_semi").select("fp").distinct()
    return pairs.union(_crowded_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable through links and
    ``component_fp`` a fingerprint that names the group.  Null, empty and blank texts
    have fingerprint zero and link like any other.  A repeated row keeps its repeats;
    ``component_id`` is null only if every doc_id of the group is null.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(nodes.select("fp"), max_bits))
    named = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    linked = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(linked, "root").select("fp", "component_id", F.col("root").alias("component_fp"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "component_fp")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest doc_id stays.

    If that doc_id occurs in several rows of the group, or no document of the group has
    one, one row stays.
    """
    groups = cut_lineage(near_duplicates(docs, shingle, max_bits))
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("first_id"))
    kept = docs.join(ids.where("n = 1 AND doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    # A repeated or missing doc_id does not tell which row is meant; the text's fingerprint names its group.
    unclear = docs.where("doc_id IS NULL").unionByName(
        docs.join(ids.where("n > 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns))
    sketch = F.pandas_udf(lambda texts: texts.map(lambda t: f"{fingerprint(t, shingle):016x}"), "string")
    named = groups.select(F.col("fingerprint").alias("_print"), F.col("component_id").alias("_first"), F.col("component_fp").alias("_group")).distinct()
    firsts = (computed_once(unclear.withColumn("_print", sketch(F.coalesce("text", F.lit(""))))).join(named, "_print")
              .where(F.col("doc_id").eqNullSafe(F.col("_first"))).dropDuplicates(["_group"]))
    return kept.select(docs.columns).unionByName(firsts.select(docs.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir)).select("doc_id", "fingerprint", "component_id")
