"""Weather observations: parsing broker records, quarantine, dedupe and the report join."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.payload import json_kind, marked_json, marked_value, number_of_kind, string_of_kind, utf8_text
from aeolus.functions.timetext import day_of_year, observation_date
from aeolus.operators.frames import computed_once
from aeolus.sources.sinks import EVENT_MONTH

# The six fields a weather message declares, in order, with their types.
WEATHER_FIELDS = (
    ("country", "string"),
    ("name", "string"),
    ("datetime", "string"),
    ("wa_c", "double"),
    ("tempt_c", "double"),
    ("wind_speed", "double"),
)
WEATHER_SCHEMA = ", ".join(f"{n} {t}" for n, t in WEATHER_FIELDS)
FEATURE_FIELDS = ("wa_c", "tempt_c", "wind_speed")


def parse_weather(messages: DataFrame, keep=("msg_offset",), payload="value") -> DataFrame:
    """One row per record: the ``keep`` columns followed by the six parsed fields.

    The payload is parsed once, each field is extracted once and its JSON
    type read once, in separate projections; since every step is referenced
    twice by the next, Catalyst keeps them as columns instead of inlining
    (and re-running) the parse per field.
    """
    keep = list(keep)
    names = [n for n, _ in WEATHER_FIELDS]
    pairs = messages.select(*keep, marked_json(utf8_text(payload)).alias("_pair"))
    docs = pairs.select(*keep, marked_value(F.col("_pair")).alias("_doc"))
    fields = docs.select(*keep, *[F.try_variant_get("_doc", f"$.{n}", "variant").alias(f"_v_{n}")
                                  for n in names])
    kinds = fields.select(*keep, *[F.col(f"_v_{n}") for n in names],
                          *[json_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in names])
    typed = []
    for name, kind in WEATHER_FIELDS:
        v, k = F.col(f"_v_{name}"), F.col(f"_k_{name}")
        col = string_of_kind(v, k) if kind == "string" else number_of_kind(v, k)
        typed.append(col.alias(name))
    return computed_once(kinds.select(*keep, *typed))


def weather_features(messages: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """Parsed records with ``datetime`` replaced by its day of year (the ingest layout)."""
    parsed = parse_weather(messages, keep=keep)
    cols = [c for c in parsed.columns if c != "datetime"]
    pos = cols.index("name") + 1
    cols.insert(pos, day_of_year("datetime").alias("day_of_year"))
    return computed_once(parsed.select(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def scorable(df: DataFrame) -> Column:
    """True for a parsed record the power model can score."""
    cond = F.col("day_of_year").isNotNull()
    for c in FEATURE_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_reason(day_col="day_of_year") -> Column:
    """First reason a parsed record cannot be scored, NULL when it can."""
    fields = [n for n, _ in WEATHER_FIELDS if n != "datetime"]
    all_null = F.lit(True)
    for n in fields:
        all_null = all_null & F.col(n).isNull()
    all_null = all_null & F.col("datetime").isNull()
    missing = F.lit(False)
    for n in FEATURE_FIELDS:
        missing = missing | F.col(n).isNull()
    return (F.when(all_null, "unparseable")
            .when(F.col(day_col).isNull(), "bad_time")
            .when(missing, "missing_feature"))


def weather_rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot be scored, with the first disqualifying reason and raw bytes."""
    parsed = parse_weather(messages.withColumn("payload", F.col("value")),
                           keep=("msg_offset", "msg_ts", "payload"))
    parsed = computed_once(parsed.withColumn("day_of_year", day_of_year("datetime")))
    return (parsed.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("msg_offset", "msg_ts", "reason", "payload"))


def observation_dedupe(messages: DataFrame) -> DataFrame:
    """One row per distinct payload (byte for byte): first offset, copies, first and last arrival.

    All aggregates are partial-aggregated before the shuffle, so a payload
    repeated millions of times still costs one row per map task.
    """
    return (messages.groupBy("value")
            .agg(F.min("msg_offset").alias("msg_offset"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("msg_ts").alias("first_ts"),
                 F.max("msg_ts").alias("last_ts"))
            .drop("value"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One record per distinct payload bytes, the one with the smallest offset.

    Equal bytes parse to equal fields, so the payload itself is enough; no
    join back to the messages is needed.
    """
    return (messages.groupBy("value")
            .agg(F.min("msg_offset").alias("msg_offset"))
            .select("msg_offset", "value"))


def with_date(df: DataFrame, text_col="datetime", out="date1") -> DataFrame:
    """Add the local date of the time text, computed once however often it is filtered on."""
    return computed_once(df.withColumn(out, observation_date(text_col)))


def filed_by_month(df: DataFrame) -> DataFrame:
    """Add the month of the time text and gather its rows, to be written in a folder for each month.

    A month then fills few files, however many tasks read the records; adaptive execution
    splits a busy month and joins small ones.
    """
    return computed_once(df.withColumn(EVENT_MONTH, F.trunc(observation_date("datetime"), "month"))).hint("rebalance", EVENT_MONTH)


def from_date(df: DataFrame, as_of: dt.date | str | None = None,
              date_col="date1") -> DataFrame:
    """Rows dated on or after ``as_of`` (default: the current date); NULL dates drop out."""
    bound = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.where(F.col(date_col) >= bound)


def matched_weather_power(weather: DataFrame, predictions: DataFrame, keys=("datetime",), most: int = 100) -> DataFrame:
    """Per key (exact text) with both: its weather rows, ``observed``, beside its ``predicted`` powers, both sorted.

    A key's weather rows stand in several rows if there are more than ``most``, so that a key
    with many can be spread over tasks, and a task holds few of its pairs at once.  ``report_rows``
    makes the pairs.  Their number grows with the square of a key's rows, so a report is sorted
    and shuffled before they are made.
    """
    keys = list(keys)
    observed = F.sort_array(F.collect_list(F.struct("country", F.col("name").alias("region"), "wind_speed"))).alias("observed")
    predicted = F.sort_array(F.collect_list(F.struct("active_power"))).getField("active_power").alias("predicted")
    present = reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in keys])
    both = (weather.where(present).groupBy(*keys).agg(observed)
            .join(predictions.where(present).groupBy(*keys).agg(predicted), keys))
    parts = both.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.size("observed") - 1) / most).cast("int"))))
    return parts.select(observation_date("datetime").alias("date1"), *keys, "part",
                        F.slice("observed", F.col("part") * most + 1, most).alias("observed"), "predicted")


def report_rows(matched: DataFrame) -> DataFrame:
    """Every weather row of a key with every prediction of that key, in the order of ``matched``."""
    return (matched.select("date1", "predicted", F.inline("observed"))
            .select("date1", "country", "region", "wind_speed", F.explode("predicted").alias("active_power")))


def join_weather_power(weather: DataFrame, predictions: DataFrame,
                       keys=("datetime",)) -> DataFrame:
    """Inner equi-join of weather rows to predicted power on ``keys`` (exact text).

    With the time-only default, k sites reporting at one time give k*k rows;
    pass ``("name", "datetime")`` for the per-site join.
    """
    return report_rows(matched_weather_power(weather, predictions, keys).repartition(*keys, "part"))


# What a report, or its rows before they are paired, is sorted by after the date.
_REPORT_ORDER = ("region", "country", "wind_speed", "active_power", "name", "datetime", "part")


def order_report(report: DataFrame) -> DataFrame:
    """Ascending date order, then by site and more, so that one date can fill several tasks.

    Takes the report's rows, or those of ``matched_weather_power``, which are far fewer.
    """
    return report.orderBy("date1", *[c for c in _REPORT_ORDER if c in report.columns])


def matched_report(weather: DataFrame, predictions: DataFrame, as_of=None,
                   keys=("name", "datetime")) -> DataFrame:
    """The rows of ``power_report`` before they are paired, date ordered.

    The date bound is applied to both sides before the join so that neither
    shuffles rows the report drops.  Of a table partitioned by event month only the
    months from the bound's on are read.
    """
    bound = F.current_date() if as_of is None else F.lit(as_of).cast("date")

    def recent(rows: DataFrame) -> DataFrame:
        if EVENT_MONTH in rows.columns:
            rows = rows.where(F.col(EVENT_MONTH) >= F.trunc(bound, "month"))
        return rows.where(observation_date("datetime") >= bound)

    return order_report(matched_weather_power(recent(weather), recent(predictions), keys))


def power_report(weather: DataFrame, predictions: DataFrame, as_of=None,
                 keys=("name", "datetime")) -> DataFrame:
    """Wind speed and predicted power by site and date from ``as_of`` onward, date ordered."""
    return report_rows(matched_report(weather, predictions, as_of, keys))


def daily_site_power(scored: DataFrame) -> DataFrame:
    """Per site and day: observations, mean wind speed, total predicted power.

    ``scored`` holds one row per distinct record with ``country, name,
    datetime, wind_speed`` and ``active_power`` (NULL where nothing was
    predicted).  Groups compare texts exactly.
    """
    rows = (with_date(scored)
            .where(F.col("country").isNotNull() & F.col("name").isNotNull()
                   & F.col("date1").isNotNull()))
    power = F.when(F.col("wind_speed").isNotNull(), F.col("active_power"))
    return (rows.groupBy("country", "name", "date1")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.avg("wind_speed").alias("avg_wind_speed"),
                 F.coalesce(F.sum(power), F.lit(0.0)).alias("total_active_power")))
