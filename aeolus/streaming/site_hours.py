"""Hourly weather per known site, kept up to date while records arrive.

The query remembers a digest of every record it has counted and the figures of every hour,
so a redelivery counts once and a late record corrects its hour, however much later it comes.
Each batch writes the hours it changed; a reader takes the newest version of each.  On a busy
topic set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which
keeps this memory on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus.functions.timetext import parse_observation_time
from aeolus.operators.frames import computed_once
from aeolus.operators.timeseries import hour_index, hour_start_of
from aeolus.operators.weather import parse_weather
from aeolus.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER

SITE_HOURS_SCHEMA = ("site_code string, hour_start timestamp_ntz, n_obs bigint, avg_wind_speed double, "
                     "max_wind_speed double, avg_temperature double")


def name_key(name: str) -> Column:
    """A site name without surrounding spaces and case."""
    return F.lower(F.trim(F.col(name)))


def site_observations(messages: DataFrame, sites: DataFrame) -> DataFrame:
    """Records of known sites: ``site_code, obs_time, wind_speed, tempt_c`` and the payload's ``digest``.

    A record belongs to the site with its name; of several, to the one with the smallest code.
    Records without a site or a valid time are left out.  Works on a table and on a stream.
    """
    known = sites.groupBy(name_key("name").alias("key")).agg(F.min("site_code").alias("site_code"))
    digested = messages.select("value", F.sha2("value", 256).alias("digest"))
    parsed = parse_weather(digested, keep=("digest",))
    timed = computed_once(parsed.select("digest", name_key("name").alias("key"), "wind_speed", "tempt_c",
                                        parse_observation_time("datetime").alias("obs_time")))
    return timed.where(F.col("obs_time").isNotNull()).join(known, "key").drop("key")


def site_hours(observations: DataFrame) -> DataFrame:
    """Figures of every site and clock hour; observations with one digest count once."""
    hours = observations.dropDuplicates(["digest"]).groupBy("site_code", hour_index("obs_time").alias("hour"))
    return (hours.agg(F.count(F.lit(1)).alias("n_obs"), F.avg("wind_speed").alias("avg_wind_speed"),
                      F.max("wind_speed").alias("max_wind_speed"), F.avg("tempt_c").alias("avg_temperature"))
            .select("site_code", hour_start_of(F.col("hour")).alias("hour_start"), "n_obs", "avg_wind_speed",
                    "max_wind_speed", "avg_temperature"))


def keep_site_hours(messages: DataFrame, sites: DataFrame, out: str, checkpoint: str,
                    trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the hours under ``out`` up to date with the stream ``messages``.

    A batch that is repeated after a failure replaces the folder it had begun.
    """
    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={number}")

    writer = (site_hours(site_observations(messages, sites)).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint).queryName("site_weather_hourly"))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def read_site_hours(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of every hour: with each change an hour has more observations."""
    versions = spark.read.schema(SITE_HOURS_SCHEMA).parquet(out)
    figures = F.struct("n_obs", "avg_wind_speed", "max_wind_speed", "avg_temperature")
    return versions.groupBy("site_code", "hour_start").agg(F.max(figures).alias("now")).select("site_code", "hour_start", "now.*")
