"""Jobs over turbine history (``turbine_scada``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolus.operators import scada as ops
from aeolus.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "turbine_scada")


def drop_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine readings that carry an active-power label, all columns unchanged."""
    return ops.drop_unlabelled(_history(spark, tables_dir))


DROP_UNLABELLED_SQL = "SELECT * FROM turbine_scada WHERE p_avg IS NOT NULL"


def clamp_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's stored power and the power with negatives set to 0 (NULL kept)."""
    return ops.clamped_power(_history(spark, tables_dir))


CLAMP_POWER_SQL = """SELECT turbine_id, date_time, p_avg,
  CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END AS p_clamped FROM turbine_scada"""


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named features and both labels for every labelled reading."""
    return ops.training_frame(_history(spark, tables_dir))


TRAINING_FRAME_SQL = """SELECT turbine_id, date_time, CAST(dayofyear(date_time) AS INTEGER) AS day_of_year,
  ot_avg AS temperature, wa_c_avg AS wind_angle, wind_speed,
  CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END AS label1, q_avg AS label2
FROM turbine_scada WHERE p_avg IS NOT NULL"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows with features [day_of_year, temperature, wind_angle, wind_speed]."""
    return ops.assembled_features(_history(spark, tables_dir))


ASSEMBLE_FEATURES_SQL = """SELECT turbine_id, date_time,
  [CAST(dayofyear(date_time) AS DOUBLE), ot_avg, wa_c_avg, wind_speed] AS features,
  CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END AS label
FROM turbine_scada
WHERE p_avg IS NOT NULL AND ot_avg IS NOT NULL AND wa_c_avg IS NOT NULL AND wind_speed IS NOT NULL"""


def random_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every complete training row labelled 'train' (80%) or 'test' (20%) under ``seed``."""
    return ops.split_history(_history(spark, tables_dir), seed).select("turbine_id", "date_time", "split")


def split_counts(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rows in the training and test parts of the random split."""
    return ops.split_counts(random_split(spark, tables_dir, seed))


def scada_quality_by_turbine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine: rows, exact repeats, missing labels, negative power, incomplete features, span."""
    return ops.scada_quality(_history(spark, tables_dir))


SCADA_QUALITY_BY_TURBINE_SQL = """
WITH distinct_rows AS (
  SELECT turbine_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM turbine_scada) GROUP BY turbine_id
)
SELECT t.turbine_id, count(*) AS n_rows, count(*) - d.n_distinct AS n_repeated,
  count(*) FILTER (WHERE p_avg IS NULL) AS n_null_label,
  count(*) FILTER (WHERE p_avg < 0) AS n_negative_power,
  count(*) FILTER (WHERE ot_avg IS NULL OR wa_c_avg IS NULL OR wind_speed IS NULL) AS n_incomplete,
  min(date_time) AS first_time, max(date_time) AS last_time
FROM turbine_scada t JOIN distinct_rows d USING (turbine_id)
GROUP BY t.turbine_id, d.n_distinct"""


def power_curve_by_turbine(spark: SparkSession, tables_dir: str, bin_width: float = 0.5) -> DataFrame:
    """Per turbine and 0.5 m/s wind-speed bin: readings and clamped power mean, spread and range."""
    return ops.power_curve(_history(spark, tables_dir), bin_width)


POWER_CURVE_BY_TURBINE_SQL = """SELECT turbine_id, floor(wind_speed / 0.5) * 0.5 AS wind_bin, count(*) AS n,
  round(avg(CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END), 6) AS mean_power,
  round(stddev_pop(CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END), 6) AS sd_power,
  min(CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END) AS min_power,
  max(CASE WHEN p_avg < 0 THEN 0.0 ELSE p_avg END) AS max_power
FROM turbine_scada WHERE wind_speed IS NOT NULL AND p_avg IS NOT NULL
GROUP BY 1, 2"""


def turbine_performance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's monthly mean power against the fleet's at the same wind speeds."""
    return ops.turbine_performance(_history(spark, tables_dir))


TURBINE_PERFORMANCE_BY_MONTH_SQL = """WITH readings AS (
  SELECT DISTINCT turbine_id, date_time, wind_speed, p_avg FROM turbine_scada WHERE wind_speed IS NOT NULL AND p_avg IS NOT NULL
),
compared AS (
  SELECT *, greatest(p_avg, 0) AS power, avg(greatest(p_avg, 0)) OVER (PARTITION BY floor(wind_speed / 0.5)) AS fleet_power FROM readings
)
SELECT turbine_id, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS n_readings, avg(power) AS mean_power,
  avg(fleet_power) AS expected_power, CASE WHEN avg(fleet_power) <> 0 THEN avg(power) / avg(fleet_power) END AS performance
FROM compared GROUP BY ALL"""


def turbine_energy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy that each turbine delivered per day, and the hours for which it was measured."""
    return ops.turbine_energy(_history(spark, tables_dir))


TURBINE_ENERGY_BY_DAY_SQL = """WITH readings AS (
  SELECT turbine_id, date_time, greatest(max(p_avg), 0) AS power FROM turbine_scada WHERE p_avg IS NOT NULL GROUP BY ALL
),
held AS (
  SELECT *, least(date_time + INTERVAL 10 MINUTE, coalesce(lead(date_time) OVER (PARTITION BY turbine_id ORDER BY date_time),
    date_time + INTERVAL 10 MINUTE)) AS until FROM readings
),
parts AS (
  SELECT turbine_id, CAST(date_time AS DATE) AS day, power,
    epoch_us(least(until, date_trunc('day', date_time) + INTERVAL 1 DAY)) - epoch_us(date_time) AS us FROM held
  UNION ALL
  SELECT turbine_id, CAST(until AS DATE), power, epoch_us(until) - epoch_us(date_trunc('day', until)) FROM held
  WHERE date_trunc('day', until) > date_time AND until > date_trunc('day', until)
)
SELECT turbine_id, day, sum(us) / 3.6e9 AS measured_hours, sum(power * (us / 3.6e9)) AS energy_kwh FROM parts GROUP BY ALL"""
