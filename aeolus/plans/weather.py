"""Jobs over the weather topic's records (``weather_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from aeolus.functions.timetext import day_of_year as day_of_year_col
from aeolus.functions.timetext import parse_observation_time
from aeolus.operators import weather as ops
from aeolus.plans.sqltext import PARSED_WEATHER_CTE
from aeolus.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_messages")


def parse_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's six declared fields, NULL field by field when missing or mistyped."""
    return ops.parse_weather(_messages(spark, tables_dir))


PARSE_WEATHER_SQL = f"""WITH {PARSED_WEATHER_CTE}
SELECT msg_offset, country, name, datetime, wa_c, tempt_c, wind_speed FROM parsed_weather"""


def day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of year (1 to 366) of each record's time text, NULL when it is not a date."""
    parsed = ops.parse_weather(_messages(spark, tables_dir))
    return parsed.select("msg_offset", "datetime", day_of_year_col("datetime").alias("day_of_year"))


DAY_OF_YEAR_SQL = f"""WITH {PARSED_WEATHER_CTE}
SELECT msg_offset, datetime, CAST(dayofyear(obs_time) AS INTEGER) AS day_of_year FROM timed_weather"""


def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local timestamp and date of each record's time text, NULL when it does not parse."""
    parsed = ops.parse_weather(_messages(spark, tables_dir))
    t = parse_observation_time("datetime")
    return parsed.select("msg_offset", "datetime", t.alias("obs_time"), t.cast("date").alias("obs_date"))


PARSE_TIME_SQL = f"""WITH {PARSED_WEATHER_CTE}
SELECT msg_offset, datetime, obs_time, CAST(obs_time AS DATE) AS obs_date FROM timed_weather"""


def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the power model cannot score, with the first reason and the raw bytes."""
    return ops.weather_rejects(_messages(spark, tables_dir))


WEATHER_REJECTS_SQL = f"""WITH {PARSED_WEATHER_CTE},
reasons AS (
  SELECT msg_offset, msg_ts, value AS payload,
    CASE WHEN country IS NULL AND name IS NULL AND datetime IS NULL AND wa_c IS NULL
              AND tempt_c IS NULL AND wind_speed IS NULL THEN 'unparseable'
         WHEN obs_time IS NULL THEN 'bad_time'
         WHEN wa_c IS NULL OR tempt_c IS NULL OR wind_speed IS NULL THEN 'missing_feature'
    END AS reason
  FROM timed_weather
)
SELECT msg_offset, msg_ts, reason, payload FROM reasons WHERE reason IS NOT NULL"""


def weather_observation_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct payload: first offset, copies, first and last arrival."""
    return ops.observation_dedupe(_messages(spark, tables_dir))


WEATHER_OBSERVATION_DEDUPE_SQL = """
SELECT min(msg_offset) AS msg_offset, count(*) AS copies, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM weather_messages GROUP BY value"""


def from_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Records dated on or after ``as_of`` (default: today): offset, date, name, time text."""
    parsed = ops.with_date(ops.parse_weather(_messages(spark, tables_dir)))
    return ops.from_date(parsed, as_of).select("msg_offset", "date1", "name", "datetime")


def from_date_sql(as_of: str) -> str:
    return f"""WITH {PARSED_WEATHER_CTE}
SELECT msg_offset, CAST(obs_time AS DATE) AS date1, name, datetime FROM timed_weather
WHERE CAST(obs_time AS DATE) >= DATE '{as_of}'"""


