"""Named tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sites", "turbine_scada", "weather_messages", "forecast_files", "load_readings")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan.

    ``partitions`` redistributes the rows over so many tasks, for a table stored in
    fewer row groups than its per-row work deserves; it costs a shuffle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


def register_tables(spark: SparkSession, tables_dir: str, names=TABLES) -> None:
    """Expose the tables as temporary views under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
