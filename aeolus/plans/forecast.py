"""Forecast ETL jobs over landed forecast files (``forecast_files``, a binary-file listing)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.operators import forecast as ops
from aeolus.plans.sqltext import FORECAST_HOURS_CTE
from aeolus.session import scratch_dir
from aeolus.sources import files
from aeolus.sources.tables import read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_files")


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def decode_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body validated as a UTF-8 JSON object and re-serialised on one line; rejects get NULL."""
    return ops.decode_responses(_listing(spark, tables_dir))


def read_forecast_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each '.json' file with its parse status, location name and number of forecast days."""
    return ops.read_documents(_listing(spark, tables_dir))


def flatten_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast hour of every valid document, with positions and six measures."""
    return ops.flatten_forecast(_listing(spark, tables_dir))


def drop_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows without each document's last listed hour."""
    return ops.drop_last_hour(_listing(spark, tables_dir))


def wind_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind extract rows: time, wind speed, direction and temperature of trimmed hours."""
    return ops.wind_hours(ops.drop_last_hour(_listing(spark, tables_dir)))


def heat_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat extract rows: time, wind chill, heat index and felt temperature of trimmed hours."""
    return ops.heat_hours(ops.drop_last_hour(_listing(spark, tables_dir)))


def union_forecasts(spark: SparkSession, tables_dir: str,
                    landed_before: str = "2024-04-01 00:00:00") -> DataFrame:
    """Trimmed hours of two landing batches (before and from ``landed_before``), concatenated."""
    listing = _listing(spark, tables_dir)
    cut = F.lit(landed_before).cast("timestamp_ntz")
    early = ops.drop_last_hour(listing.where(F.col("modified_at") < cut))
    late = ops.drop_last_hour(listing.where(~(F.col("modified_at") < cut)))
    return ops.union_forecasts(early, late)


def dedupe_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wind row per location and forecast hour, from the first file in listing order."""
    return ops.dedupe_by_time(ops.located_wind_hours(_listing(spark, tables_dir)))


def forecast_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file: read, skipped or rejected, its hours, and the earlier byte copy."""
    return ops.file_audit(_listing(spark, tables_dir))


def run_forecast_extract(listing: DataFrame, out: str, run_id: str) -> DataFrame:
    """Batch forecast ETL over a file listing; returns this run's hourly rows as written.

    Writes, each appended under ``run_id=<run_id>``: ``hourly`` (Parquet, the
    one hourly sink), ``wind`` and ``heat`` (CSV with named headers,
    projected from the hourly sink), ``rejects`` (paths of '.json' files that
    are not one valid JSON object) and ``audit`` (every file's status).
    """
    spark = listing.sparkSession
    part = f"run_id={run_id}"
    hourly = ops.drop_last_hour(listing)
    hourly.write.mode("append").parquet(f"{out}/hourly/{part}")
    written = spark.read.parquet(f"{out}/hourly/{part}")
    files.write_extract(ops.wind_hours(written, keep=()), f"{out}/wind", run_id)
    files.write_extract(ops.heat_hours(written, keep=()), f"{out}/heat", run_id)
    audit = ops.file_audit(listing)
    audit.write.mode("append").parquet(f"{out}/audit/{part}")
    (spark.read.parquet(f"{out}/audit/{part}").where(F.col("status") == "rejected")
     .select("path").write.mode("append").parquet(f"{out}/rejects/{part}"))
    return written.select(*ops.HOURLY_COLUMNS)


def forecast_extract_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Run the batch forecast ETL over the landed files table; returns the hourly rows written."""
    out = out or scratch_dir(spark, "forecast-extract")
    return run_forecast_extract(_listing(spark, tables_dir), out, run_id or new_run_id())


def write_extract(spark: SparkSession, tables_dir: str, out: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Append one run's wind and heat extracts as CSV; returns the wind extract read back."""
    out = out or scratch_dir(spark, "extracts")
    run_id = run_id or new_run_id()
    hourly = ops.drop_last_hour(_listing(spark, tables_dir))
    files.write_extract(ops.wind_hours(hourly, keep=()), f"{out}/wind", run_id)
    files.write_extract(ops.heat_hours(hourly, keep=()), f"{out}/heat", run_id)
    back = files.read_extract(spark, f"{out}/wind",
                              "time string, wind_kph double, wind_degree int, temp_c double")
    return back.where(F.col("run_id") == run_id).select("run_id", *ops.WIND_COLUMNS)


def land_raw_json(spark: SparkSession, tables_dir: str, out: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Land every valid document as one JSON line under its run; returns the lines read back."""
    out = out or scratch_dir(spark, "landed-json")
    run_id = run_id or new_run_id()
    valid = ops.decode_responses(_listing(spark, tables_dir)).where(F.col("valid"))
    files.land_raw_json(valid, out, run_id)
    return files.read_landed_json(spark, out).where(F.col("run_id") == run_id)


# --- equivalent SQL statements --------------------------------------------------

DECODE_RESPONSE_SQL = f"""WITH {FORECAST_HOURS_CTE}
SELECT path, ok AS valid, CASE WHEN ok THEN regexp_replace(txt, '[\\r\\n]+', ' ', 'g') END AS doc
FROM forecast_valid"""

READ_FORECAST_DOCS_SQL = f"""WITH {FORECAST_HOURS_CTE}
SELECT path, modified_at, ok AS parsed,
  CASE WHEN json_type(vtxt, '$.location.name') = 'VARCHAR' THEN json_extract_string(vtxt, '$.location.name') END AS location_name,
  CASE WHEN json_type(vtxt, '$.forecast.forecastday') = 'ARRAY'
       THEN CAST(json_array_length(vtxt, '$.forecast.forecastday') AS INTEGER) END AS n_days
FROM forecast_valid WHERE suffix(path, '.json')"""

FLATTEN_FORECAST_SQL = f"WITH {FORECAST_HOURS_CTE}\nSELECT * FROM flat_hours"

DROP_LAST_HOUR_SQL = f"WITH {FORECAST_HOURS_CTE}\nSELECT * FROM trimmed_hours"

WIND_HOURS_SQL = f"""WITH {FORECAST_HOURS_CTE}
SELECT path, day_pos, hour_pos, time, wind_kph, wind_degree, temp_c FROM trimmed_hours"""

HEAT_HOURS_SQL = f"""WITH {FORECAST_HOURS_CTE}
SELECT path, day_pos, hour_pos, time, windchill_c, heatindex_c, feelslike_c FROM trimmed_hours"""

DEDUPE_BY_TIME_SQL = f"""WITH {FORECAST_HOURS_CTE},
located AS (
  SELECT t.*, CASE WHEN json_type(v.vtxt, '$.location.name') = 'VARCHAR'
                   THEN json_extract_string(v.vtxt, '$.location.name') END AS location_name
  FROM trimmed_hours t JOIN forecast_valid v USING (path)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_name, time ORDER BY path, day_pos, hour_pos) AS rn
  FROM located
)
SELECT location_name, time, path, wind_kph, wind_degree, temp_c FROM ranked WHERE rn = 1"""

FORECAST_FILE_AUDIT_SQL = f"""WITH {FORECAST_HOURS_CTE},
counts AS (SELECT path, count(*) AS n FROM flat_hours GROUP BY path),
firsts AS (
  SELECT path, first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS first_path
  FROM forecast_files
)
SELECT v.path,
  CASE WHEN NOT suffix(v.path, '.json') THEN 'skipped' WHEN v.ok THEN 'read' ELSE 'rejected' END AS status,
  CASE WHEN suffix(v.path, '.json') AND v.ok THEN CAST(coalesce(c.n, 0) AS INTEGER) END AS n_hours,
  CASE WHEN f.first_path <> v.path THEN f.first_path END AS duplicate_of,
  v.length
FROM forecast_valid v LEFT JOIN counts c USING (path) JOIN firsts f USING (path)"""
