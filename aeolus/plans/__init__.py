"""Ready-to-run jobs over a folder of tables (``<folder>/<table>.parquet``).

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame; the constants ending in ``_SQL`` state the same
result in plain SQL over the tables, used as an independent check.
"""
