"""Licence scan by canonical digests.

A text is brought to a canonical form (case, punctuation, white space, copyright lines and
equivalent spellings make no difference) and its digest is looked up among those of the
known licences.  The whole text is looked up, and so is each of its lines, because a
document often carries only the one-line notice that names its licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.licence_texts import published_texts
from aeolus.llm.text import bind, read_documents

# Spellings that licence texts use for the same word, after punctuation has become a space.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "organis": "organiz", "authoris": "authoriz", "recognis": "recogniz", "favour": "favor", "whilst": "while", "https ": "http ",
    "acknowledgment": "acknowledgement", "copyright owner": "copyright holder", "merchantibility": "merchantability",
}
# A copyright line starts so and names a year or a holder, or reserves all rights.
COPYRIGHT_LINE = r"^ ?(?:copyright (?:c |\d|by ).*|c \d{4}.*|all rights reserved ?)$"


def canonical_line(line: Column) -> Column:
    """Canonical form of one line, with a space on both sides of its words; empty for a copyright line."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return bind(plain, lambda x: F.when(x.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(x)))


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(text, r"[\n\r]+", -1), canonical_line)


def digest_of(lines: Column) -> Column:
    """Digest of the words of several canonical lines, wherever the lines were broken."""
    return F.sha2(F.array_join(F.array_remove(lines, ""), " "), 256)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(licence, digest) of the known licence texts."""
    rows = spark.createDataFrame(texts or published_texts(), "licence string, text string")
    return rows.select("licence", digest_of(canonical_lines(F.col("text"))).alias("digest")).dropDuplicates(["digest"])


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``licence`` for every known text found.

    ``line`` is 0 where the whole text is the licence, else the number of the non-empty line
    that is.  ``known`` is a list of published texts, small by nature.  Null and empty texts
    match nothing; a repeated row is reported again.
    """
    lines = docs.select("doc_id", F.array_remove(canonical_lines(F.col("text")), "").alias("lines"))
    digests = lines.select("doc_id", F.posexplode(bind(
        F.col("lines"), lambda x: F.concat(F.array(digest_of(x)), F.when(F.size(x) > 1, F.transform(x, lambda y: F.sha2(y, 256))).otherwise(F.array())))
    ).alias("line", "digest"))
    return digests.join(F.broadcast(known), "digest").select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that the documents are or name."""
    return find_licences(read_documents(spark, tables_dir), known_licences(spark))
