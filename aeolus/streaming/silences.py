"""Silences of the live feed: stretches in which a known site sent no observation.

The query keeps the first and the last observation time of every site and clock hour, which
is all that silences of an hour or more depend on.  After each batch the report is made anew from
these few rows, so it shows silences that still last, and late records correct it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus.operators.timeseries import clock_micros, hour_index
from aeolus.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER
from aeolus.streaming.site_hours import site_observations

SILENCE_SCHEMA = "site_code string, silent_from timestamp_ntz, silent_until timestamp_ntz"
SPAN_SCHEMA = "site_code string, hour bigint, first_time timestamp_ntz, last_time timestamp_ntz"


def hour_spans(observations: DataFrame) -> DataFrame:
    """First and last observation time of every site and clock hour; redeliveries change neither."""
    return (observations.groupBy("site_code", hour_index("obs_time").alias("hour"))
            .agg(F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time")))


def silences(spans: DataFrame, sites: DataFrame, longer_than_hours: float = 6) -> DataFrame:
    """``site_code, silent_from, silent_until`` of every silence of ``sites``.

    The feed runs from the first to the last time in ``spans``, which may hold several versions
    of an hour.  A silence that lasts to its end has no ``silent_until``; a site without any
    observation is silent throughout.  Without observations there is no feed and no silence.
    """
    if longer_than_hours < 1:
        raise ValueError("a silence must be longer than at least one hour")
    hours = spans.groupBy("site_code", "hour").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    start, end = hours.agg(F.min("first_time"), F.max("last_time")).first()
    after = F.lead("first_time").over(Window.partitionBy("site_code").orderBy("hour"))
    since = hours.select("site_code", F.col("last_time").alias("silent_from"), after.alias("silent_until"))
    before = (sites.select("site_code").distinct()
              .join(hours.groupBy("site_code").agg(F.min("first_time").alias("silent_until")), "site_code", "left")
              .select("site_code", F.lit(start).cast("timestamp_ntz").alias("silent_from"), "silent_until"))
    all_of_them = before.union(since).withColumn("ends", F.coalesce("silent_until", F.lit(end).cast("timestamp_ntz")))
    length = clock_micros("ends") - clock_micros("silent_from")
    return all_of_them.where(length > longer_than_hours * 3_600_000_000).drop("ends")


def watch_silences(messages: DataFrame, sites: DataFrame, out: str, checkpoint: str, longer_than_hours: float = 6,
                   trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep ``out``/silences up to date with the stream ``messages``.

    A batch that is repeated after a failure replaces what it had begun, so no row is doubled.
    """
    spark = messages.sparkSession

    def report(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/spans/batch={number}")
        spans = spark.read.schema(SPAN_SCHEMA).parquet(f"{out}/spans")
        silences(spans, sites, longer_than_hours).write.mode("overwrite").parquet(f"{out}/silences")

    writer = (hour_spans(site_observations(messages, sites)).writeStream.outputMode("update").foreachBatch(report)
              .option("checkpointLocation", checkpoint).queryName("site_feed_silences"))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SILENCE_SCHEMA).parquet(f"{out}/silences")
