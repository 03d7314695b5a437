"""Small column helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators.frames import cut_lineage

# A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    An expression used inside a higher-order function is otherwise evaluated
    again for every element; as a lambda variable it is already a value.
    """
    return F.transform(F.array(value), body)[0]


def count_words(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def join_small(rows: DataFrame, table: DataFrame, on, how: str = "inner", most_rows: int = 50_000) -> DataFrame:
    """Join a table of a few small columns, usually one row for each language or source.

    It is materialised and counted.  Up to ``most_rows`` rows, some megabytes, go to every
    task, so ``rows`` is not shuffled by a key that may hold a third of it; a larger table
    is joined by a shuffle, whose hot partitions adaptive execution splits.
    """
    table = cut_lineage(table)
    return rows.join(F.broadcast(table) if table.count() <= most_rows else table, on, how)
