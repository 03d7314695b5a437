"""Electricity-load readings stored as CSV with a header and text times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared layout of a load CSV; times stay text until validated.
LOAD_CSV_SCHEMA = "series_id string, start string, end string, load double"


def read_load_csv(spark: SparkSession, path: str, schema: str = LOAD_CSV_SCHEMA) -> DataFrame:
    """Read load CSV files by the column names in their header, with declared types.

    Columns may stand in any order and others are ignored; a value of another type
    is NULL.  A file without ``series_id`` (a single series) should be read with a
    schema that omits it and then given a constant key.
    """
    rows = spark.read.option("header", True).csv(path)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
