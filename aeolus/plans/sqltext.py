"""SQL fragments shared by the equivalent SQL statements of the jobs.

The statements are written in a SQL dialect with JSON functions
(``json_valid``, ``json_type``) and ``try``; they state what a job returns,
independently of how the Spark job computes it.
"""

from aeolus.functions.timetext import OBSERVATION_TIME_PATTERN, READING_TIME_PATTERN


def sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def observation_time_sql(col: str) -> str:
    """Local timestamp of observation time text, NULL when it does not parse."""
    t = f"trim({col})"
    p = sql_string(OBSERVATION_TIME_PATTERN)
    local = (f"regexp_extract({t}, {p}, 1) || ' ' || "
             f"coalesce(nullif(regexp_extract({t}, {p}, 2), ''), '00:00') || "
             f"coalesce(nullif(regexp_extract({t}, {p}, 3), ''), ':00')")
    return (f"(CASE WHEN regexp_full_match({t}, {p}) "
            f"THEN try_strptime({local}, '%Y-%m-%d %H:%M:%S') END)")


def reading_time_sql(col: str) -> str:
    p = sql_string(READING_TIME_PATTERN)
    return f"(CASE WHEN regexp_full_match({col}, {p}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"


def _string_field(doc: str, name: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string({doc}, '$.{name}') END AS {name}")


def _number_field(doc: str, name: str) -> str:
    return (f"CASE WHEN json_type({doc}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({doc}, '$.{name}') AS DOUBLE) END AS {name}")


# Weather records with the six declared fields parsed field by field.
PARSED_WEATHER_CTE = f"""
weather_text AS (
  SELECT msg_offset, msg_partition, msg_ts, value, try(decode(value)) AS txt
  FROM weather_messages
),
weather_doc AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS j FROM weather_text
),
parsed_weather AS (
  SELECT msg_offset, msg_partition, msg_ts, value,
    {_string_field('j', 'country')},
    {_string_field('j', 'name')},
    {_string_field('j', 'datetime')},
    {_number_field('j', 'wa_c')},
    {_number_field('j', 'tempt_c')},
    {_number_field('j', 'wind_speed')}
  FROM weather_doc
),
timed_weather AS (
  SELECT *, {observation_time_sql('datetime')} AS obs_time FROM parsed_weather
)"""


# Valid '.json' documents and their hours in document order, with positions.
FORECAST_HOURS_CTE = """
forecast_text AS (
  SELECT path, modified_at, length, content, try(decode(content)) AS txt FROM forecast_files
),
forecast_checked AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM forecast_text
),
forecast_valid AS (
  SELECT path, modified_at, length, content, txt,
    coalesce(json_type(jtxt) = 'OBJECT', false) AS ok,
    CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS vtxt
  FROM forecast_checked
),
forecast_days AS (
  SELECT path, vtxt,
    unnest(range(0, CASE WHEN json_type(vtxt, '$.forecast.forecastday') = 'ARRAY'
                         THEN CAST(json_array_length(vtxt, '$.forecast.forecastday') AS BIGINT) ELSE 0 END)) AS day_pos
  FROM forecast_valid WHERE ok AND suffix(path, '.json')
),
forecast_day AS (
  SELECT path, day_pos, json_extract(vtxt, '$.forecast.forecastday[' || day_pos || ']') AS day
  FROM forecast_days
),
forecast_hour_pos AS (
  SELECT path, day_pos, day,
    unnest(range(0, CASE WHEN json_type(day, '$.hour') = 'ARRAY'
                         THEN CAST(json_array_length(day, '$.hour') AS BIGINT) ELSE 0 END)) AS hour_pos
  FROM forecast_day WHERE json_type(day) = 'OBJECT'
),
forecast_hour AS (
  SELECT path, day_pos, hour_pos, json_extract(day, '$.hour[' || hour_pos || ']') AS h FROM forecast_hour_pos
),
flat_hours AS (
  SELECT path, CAST(day_pos AS INTEGER) AS day_pos, CAST(hour_pos AS INTEGER) AS hour_pos,
    json_extract_string(h, '$.time') AS time,
    CASE WHEN json_type(h, '$.wind_kph') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.wind_kph') AS DOUBLE) END AS wind_kph,
    CASE WHEN json_type(h, '$.wind_degree') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(h, '$.wind_degree') AS INTEGER) END AS wind_degree,
    CASE WHEN json_type(h, '$.temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.temp_c') AS DOUBLE) END AS temp_c,
    CASE WHEN json_type(h, '$.windchill_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.windchill_c') AS DOUBLE) END AS windchill_c,
    CASE WHEN json_type(h, '$.heatindex_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.heatindex_c') AS DOUBLE) END AS heatindex_c,
    CASE WHEN json_type(h, '$.feelslike_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(h, '$.feelslike_c') AS DOUBLE) END AS feelslike_c
  FROM forecast_hour
),
trimmed_hours AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY day_pos DESC, hour_pos DESC) AS rn FROM flat_hours
  ) WHERE rn > 1
)"""
