"""Load history with estimates for the hours whose readings are wholly or partly missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.operators.frames import cut_lineage
from aeolus.operators.timeseries import fill_missing_hours, hour_index, hourly_sum

# Hours before and after a missing one that tell how far the load was from its usual level then,
# with their weights: near hours say most, the same hour of other days and weeks helps across gaps.
NEIGHBOURS = {1: 1.0, 2: 0.5, 3: 0.3, 6: 0.1, 12: 0.05, 24: 0.1, 48: 0.05, 168: 0.05}


def _hour_of_week(hour: str) -> Column:
    return F.pmod(F.col(hour), F.lit(168))


def repaired_hours(series: DataFrame) -> DataFrame:
    """``series_id, hour_start, n_readings, estimated, load_sum`` for every hour of each series.

    ``series`` holds ``series_id, start, load``; readings without a load are no readings, and of
    several with one start the largest counts.  An hour with fewer readings than most hours of
    its series is estimated: from the readings it has, or else from the usual load of its hour
    of the week and how far complete hours around it lay from theirs.
    """
    readings = series.where("load IS NOT NULL").groupBy("series_id", "start").agg(F.max("load").alias("load"))
    hours = cut_lineage(fill_missing_hours(hourly_sum(readings)).withColumn("hour", hour_index("hour_start")))
    often = hours.where("n_readings > 0").groupBy("series_id", "n_readings").count()
    full = often.groupBy("series_id").agg(F.max(F.struct("count", "n_readings"))["n_readings"].alias("full_count"))
    hours = hours.join(full, "series_id").withColumn("estimated", F.col("n_readings") < F.col("full_count"))

    complete = hours.where("NOT estimated").select("series_id", "hour", "load_sum")
    weekly = complete.groupBy("series_id", _hour_of_week("hour").alias("hour_of_week")).agg(F.avg("load_sum").alias("usual"))
    level = complete.groupBy("series_id").agg(F.avg("load_sum").alias("level"))

    def with_usual(rows: DataFrame, hour: str) -> DataFrame:
        known = rows.withColumn("hour_of_week", _hour_of_week(hour)).join(weekly, ["series_id", "hour_of_week"], "left").join(level, "series_id")
        return known.withColumn("usual", F.coalesce("usual", "level")).drop("hour_of_week", "level")

    # Only empty hours look around, each at a fixed number of others, so no series is sorted.
    places = F.explode(F.array(*[F.struct(F.lit(sign * n).alias("away"), F.lit(w).alias("weight")) for n, w in NEIGHBOURS.items() for sign in (-1, 1)]))
    empty = hours.where("n_readings = 0").select("series_id", F.col("hour").alias("missing"), places.alias("p"))
    around = empty.select("series_id", "missing", "p.weight", (F.col("missing") + F.col("p.away")).alias("hour"))
    departure = (with_usual(around.join(complete, ["series_id", "hour"]), "hour").groupBy("series_id", F.col("missing").alias("hour"))
                 .agg((F.sum(F.col("weight") * (F.col("load_sum") - F.col("usual"))) / F.sum("weight")).alias("departure")))
    guess = with_usual(hours.where("n_readings = 0").select("series_id", "hour"), "hour").join(departure, ["series_id", "hour"], "left")
    guess = guess.select("series_id", "hour", (F.col("usual") + F.coalesce("departure", F.lit(0.0))).alias("guess"))
    scaled = F.col("load_sum") * F.try_divide("full_count", "n_readings")
    return (hours.join(guess, ["series_id", "hour"], "left")
            .select("series_id", "hour_start", "n_readings", "estimated",
                    F.when(~F.col("estimated"), F.col("load_sum")).otherwise(F.coalesce("guess", scaled)).alias("load_sum")))
