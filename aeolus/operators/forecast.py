"""Landed weather-forecast documents: selection, validation, flattening and extracts.

A landed file listing has the layout of Spark's ``binaryFile`` source:
``path, modified_at, length, content``.  Every step works inside one row
(array functions over the document), so flattening never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.payload import is_json_object, is_object_text, json_document, string_field, utf8_text
from aeolus.functions.timetext import parse_observation_time
from aeolus.operators.frames import computed_once

# The hourly measures copied from each forecast hour, with their types.
HOUR_FIELDS = (
    ("time", "string"),
    ("wind_kph", "double"),
    ("wind_degree", "int"),
    ("temp_c", "double"),
    ("windchill_c", "double"),
    ("heatindex_c", "double"),
    ("feelslike_c", "double"),
)
WIND_COLUMNS = ("time", "wind_kph", "wind_degree", "temp_c")
HEAT_COLUMNS = ("time", "windchill_c", "heatindex_c", "feelslike_c")
POSITION_COLUMNS = ("path", "day_pos", "hour_pos")
HOURLY_COLUMNS = POSITION_COLUMNS + tuple(n for n, _ in HOUR_FIELDS)

_HOUR_TYPE = "struct<" + ", ".join(f"{n}: {t}" for n, t in HOUR_FIELDS) + ">"
# Declared document schema: only the keys the jobs read; others are ignored.
DOCUMENT_SCHEMA = (
    "location struct<name: string>, "
    f"forecast struct<forecastday: array<struct<hour: array<{_HOUR_TYPE}>>>>"
)
DOCUMENT_SUFFIX = ".json"


def is_document_path(path="path") -> Column:
    """Forecast documents are the files whose name ends in '.json' (case matters)."""
    return F.col(path).endswith(DOCUMENT_SUFFIX)


def with_document(listing: DataFrame) -> DataFrame:
    """Add ``doc`` (VARIANT, NULL unless valid UTF-8 holding one JSON object) and ``valid``."""
    doc = json_document("content")
    return (listing.withColumn("doc", doc)
            .withColumn("valid", is_json_object(F.col("doc")))
            .withColumn("doc", F.when(F.col("valid"), F.col("doc"))))


def decode_responses(bodies: DataFrame, body="content", keep=("path",)) -> DataFrame:
    """``keep``, and whether each raw body is a UTF-8 JSON object; valid ones re-serialised on one line.

    Quotes are never swapped, so single-quoted pseudo-JSON is a reject while
    apostrophes inside valid documents survive.  JSON strings cannot hold raw
    line breaks, so removing them keeps the value, key order and number text.
    """
    text = utf8_text(body)
    valid = is_object_text(text)
    return bodies.select(
        *keep, valid.alias("valid"),
        F.when(valid, F.regexp_replace(text, r"[\r\n]+", " ")).alias("doc"))


def checked_documents(listing: DataFrame, keep=("path",)) -> DataFrame:
    """The '.json' files parsed with the declared schema: ``keep`` and ``d``, NULL unless valid."""
    text = utf8_text("content")
    valid = is_object_text(text)
    return computed_once(listing.where(is_document_path())
                         .select(*keep, F.when(valid, F.from_json(text, DOCUMENT_SCHEMA)).alias("d")))


def parsed_documents(listing: DataFrame, keep=("path",)) -> DataFrame:
    """Valid '.json' documents parsed with the declared schema (``keep`` and ``d``)."""
    return checked_documents(listing, keep).where(F.col("d").isNotNull())


def _days(d="d") -> Column:
    return F.col(f"{d}.forecast.forecastday")


def _last_listed_hour(d="d") -> tuple[Column, Column]:
    """(day_pos, hour_pos) of the document's last listed hour, NULLs when it has none."""
    days = _days(d)
    with_hours = F.filter(
        F.transform(days, lambda day, i: F.when(F.coalesce(F.size(day["hour"]), F.lit(0)) > 0, i)),
        lambda i: i.isNotNull())
    last_day = F.array_max(with_hours)
    last_hour = F.size(F.element_at(days, last_day + 1)["hour"]) - 1
    return last_day, last_hour


def flatten_documents(docs: DataFrame, drop_last: bool = False, carry=()) -> DataFrame:
    """One row per hour of each non-NULL day, in document order, with 0-based positions.

    ``drop_last`` removes each document's last listed hour (not each day's);
    ``carry`` names document-level columns copied onto every hour.
    """
    cols = [F.col("path"), *[F.col(c) for c in carry]]
    if drop_last:
        last_day, last_hour = _last_listed_hour()
        docs = docs.withColumn("_last_day", last_day).withColumn("_last_hour", last_hour)
        cols += [F.col("_last_day"), F.col("_last_hour")]
    days = docs.select(*cols, F.posexplode(_days()).alias("day_pos", "day"))
    hours = (days.where(F.col("day").isNotNull())
             .select(*cols, "day_pos", F.posexplode("day.hour").alias("hour_pos", "h")))
    if drop_last:
        is_last = (F.col("day_pos") == F.col("_last_day")) & (F.col("hour_pos") == F.col("_last_hour"))
        hours = hours.where(~F.coalesce(is_last, F.lit(False)))
    return hours.select("path", *carry, F.col("day_pos").cast("int"), F.col("hour_pos").cast("int"),
                        *[F.col(f"h.{n}").alias(n) for n, _ in HOUR_FIELDS])


def flatten_forecast(listing: DataFrame) -> DataFrame:
    """Every hour of every valid '.json' document."""
    return flatten_documents(parsed_documents(listing))


def drop_last_hour(listing: DataFrame) -> DataFrame:
    """Every hour but the last listed one of each valid '.json' document."""
    return flatten_documents(parsed_documents(listing), drop_last=True)


def wind_hours(hourly: DataFrame, keep=POSITION_COLUMNS) -> DataFrame:
    return hourly.select(*keep, *WIND_COLUMNS)


def heat_hours(hourly: DataFrame, keep=POSITION_COLUMNS) -> DataFrame:
    return hourly.select(*keep, *HEAT_COLUMNS)


def union_forecasts(*frames: DataFrame) -> DataFrame:
    """Concatenate hourly batches by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_documents(listing: DataFrame) -> DataFrame:
    """One row per '.json' file: parse status, location name and number of days."""
    doc = json_document("content")
    valid = is_json_object(doc)
    days = F.try_variant_get(doc, "$.forecast.forecastday", "array<variant>")
    return (listing.where(is_document_path())
            .select("path", "modified_at", valid.alias("parsed"),
                    F.when(valid, string_field(doc, "location.name")).alias("location_name"),
                    F.when(valid, F.size(days)).cast("int").alias("n_days")))


def located_wind_hours(listing: DataFrame) -> DataFrame:
    """Trimmed wind rows tagged with the document's ``location.name``."""
    docs = parsed_documents(listing).withColumn("location_name", F.col("d.location.name"))
    hourly = flatten_documents(docs, drop_last=True, carry=("location_name",))
    return wind_hours(hourly, keep=(*POSITION_COLUMNS, "location_name"))


def dedupe_by_time(located: DataFrame) -> DataFrame:
    """One wind row per (location_name, time): smallest path, then (day_pos, hour_pos).

    ``min`` over a struct compares its fields in order, so the choice is one
    partial-aggregated pass even when a location holds most rows.
    """
    best = F.min(F.struct("path", "day_pos", "hour_pos", "wind_kph", "wind_degree", "temp_c"))
    return (located.groupBy("location_name", "time").agg(best.alias("k"))
            .select("location_name", "time", "k.path", "k.wind_kph", "k.wind_degree", "k.temp_c"))


def newest_forecasts(listing: DataFrame) -> DataFrame:
    """The newest complete wind row of every (location_name, forecast_time), with its ``modified_at``.

    Rows without a location, a valid time or any of the three wind measures are left out.  Of
    the rest the file landed last counts, then the greatest path, then the last in the document.
    """
    docs = parsed_documents(listing, ("path", "modified_at")).withColumn("location_name", F.col("d.location.name"))
    hours = flatten_documents(docs, drop_last=True, carry=("location_name", "modified_at"))
    timed = computed_once(hours.select("location_name", parse_observation_time("time").alias("forecast_time"), "modified_at",
                                       *POSITION_COLUMNS, *WIND_COLUMNS[1:]))
    needed = [F.col(c).isNotNull() for c in ("location_name", "forecast_time", *WIND_COLUMNS[1:])]
    newest = F.max(F.struct("modified_at", *POSITION_COLUMNS, *WIND_COLUMNS[1:]))
    return (timed.where(reduce(lambda a, b: a & b, needed)).groupBy("location_name", "forecast_time").agg(newest.alias("k"))
            .select("location_name", "forecast_time", "k.modified_at", *[f"k.{c}" for c in WIND_COLUMNS[1:]]))


def file_audit(listing: DataFrame) -> DataFrame:
    """Account for every landed file: read, skipped or rejected; hours; earliest byte copy.

    Copies are found by grouping on a SHA-256 digest of the content plus its
    length, so file bodies never cross the shuffle; the per-digest minimum is
    partial-aggregated, and a digest shared by many files costs one row per task.
    """
    text = utf8_text("content")
    valid = is_object_text(text)
    parsed = F.from_json(text, DOCUMENT_SCHEMA)
    status = (F.when(~is_document_path(), "skipped")
              .when(valid, "read").otherwise("rejected"))
    files = listing.select(
        "path", "modified_at", "length",
        F.sha2("content", 256).alias("digest"),
        status.alias("status"),
        F.when(is_document_path() & valid, hour_count_of(parsed)).cast("int").alias("n_hours"))
    first = (files.groupBy("digest", "length")
             .agg(F.min(F.struct("modified_at", "path"))["path"].alias("first_path")))
    return (files.join(first, ["digest", "length"], "left")
            .select("path", "status", "n_hours",
                    F.when(F.col("first_path") != F.col("path"), F.col("first_path")).alias("duplicate_of"),
                    "length"))


def hour_count_of(parsed: Column) -> Column:
    """Number of listed hours in a parsed document (NULL days and lists count 0)."""
    days = parsed["forecast"]["forecastday"]
    counted = F.aggregate(days, F.lit(0),
                          lambda acc, day: acc + F.coalesce(F.size(day["hour"]), F.lit(0)))
    return F.coalesce(counted, F.lit(0))


def forecast_skill(best_hours: DataFrame, observations: DataFrame) -> DataFrame:
    """Forecast wind against observed wind per site, at hours with both.

    ``best_hours`` holds one forecast row per (location_name, time) (see
    ``dedupe_by_time``); ``observations`` holds distinct weather records with
    ``name, datetime, wind_speed``.  An observation counts when its local
    time is exactly on the hour; it is paired with that site's forecast for
    the same hour.  Per site: pairs, mean error (forecast minus observed),
    mean absolute error and root mean squared error, to 6 decimals.  Both
    sides are keyed by site and hour, so each key holds a handful of rows
    whatever a site's share of the data.
    """
    fc = (best_hours.where(F.col("wind_kph").isNotNull() & F.col("location_name").isNotNull())
          .select(F.col("location_name").alias("name"),
                  parse_observation_time("time").alias("hour"), "wind_kph")
          .where(F.col("hour").isNotNull()))
    ob = (computed_once(observations.select("name", "wind_speed",
                                            parse_observation_time("datetime").alias("hour")))
          .where(F.col("name").isNotNull() & F.col("wind_speed").isNotNull()
                 & (F.minute("hour") == 0) & (F.second("hour") == 0)))
    err = F.col("wind_kph") - F.col("wind_speed")
    return (fc.join(ob, ["name", "hour"])
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.round(F.avg(err), 6).alias("mean_error"),
                 F.round(F.avg(F.abs(err)), 6).alias("mae"),
                 F.round(F.sqrt(F.avg(err * err)), 6).alias("rmse")))
