"""Landed files: listing an inbox, landing raw documents, writing and reading extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.sources.sinks import VERBATIM_CSV, escape_text, unescape_text

LISTING_COLUMNS = ("path", "modified_at", "length", "content")
# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def listing_from_binary_files(files: DataFrame, key_root: str | None = None) -> DataFrame:
    """Rename Spark's ``binaryFile`` columns to the listing layout.

    ``key_root`` (a folder URI or path) is cut from the front of each path so
    that keys read like object-store keys; without it the full URI is kept.
    """
    path = F.col("path")
    if key_root:
        root = key_root.rstrip("/") + "/"
        # binaryFile reports 'file:/x' for local paths; accept both spellings.
        alt = root.replace("file://", "file:") if root.startswith("file://") else \
            ("file:" + root if root.startswith("/") else root)
        path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1))) \
                .when(path.startswith(alt), F.substr(path, F.lit(len(alt) + 1))) \
                .otherwise(path)
    return files.select(path.alias("path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        "length", "content")


def read_inbox(spark: SparkSession, inbox: str, key_root: str | None = None,
               glob: str | None = None) -> DataFrame:
    """Every file under ``inbox`` (all listing pages, recursively) as a listing.

    The binary-file layout is declared, so an empty inbox gives an empty
    listing rather than a schema error; a missing inbox folder is an error.
    """
    reader = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return listing_from_binary_files(reader.load(inbox), key_root)


def land_raw_json(documents: DataFrame, out: str, run_id: str, doc_col: str = "doc") -> None:
    """Append one single-line JSON document per row under ``out/run_id=<run_id>/``.

    The text writer writes the line itself, so a document is never nested
    under a column name; earlier runs' folders are left untouched.
    """
    (documents.select(F.col(doc_col).alias("value"), F.lit(run_id).alias("run_id"))
     .write.mode("append").partitionBy("run_id").text(out))


def read_landed_json(spark: SparkSession, out: str) -> DataFrame:
    """Landed lines read back with their run partition: ``run_id, line``."""
    landed = spark.read.schema("value string, run_id string").text(out)
    return landed.select("run_id", F.col("value").alias("line"))


def write_extract(df: DataFrame, out: str, run_id: str) -> None:
    """Append an extract as CSV with a header of real column names under ``out/run_id=<run_id>/``."""
    (escape_text(df).withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").options(**VERBATIM_CSV)
     .option("header", True).csv(out))


def replace_extract(df: DataFrame, part: str) -> None:
    """Write an extract's rows as the whole content of one of its folders, in the format of ``write_extract``."""
    escape_text(df).write.mode("overwrite").options(**VERBATIM_CSV).option("header", True).csv(part)


def read_extract(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """An extract folder read back with its header, a declared schema and the run partition."""
    return unescape_text(spark.read.option("header", True).options(**VERBATIM_CSV)
                         .schema(f"{schema}, run_id string").csv(out), keep=("run_id",))
