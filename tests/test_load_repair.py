"""Repaired load history: exact rows, and estimates of hours that are held back."""

import pytest
from pyspark.sql import functions as F

from aeolus.operators.load_repair import repaired_hours
from aeolus.plans import load
from tests.compare import assert_same_rows


def test_rows_match_sql(spark, tables, duck):
    found = load.load_history_repair(spark, tables).cache()
    assert found.where("load_sum IS NULL").count() == 0
    assert_same_rows(found.withColumn("load_sum", F.when(~F.col("estimated"), F.col("load_sum"))), duck, load.LOAD_HISTORY_REPAIR_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_held_back_hours_are_estimated_well(spark, data_root, name):
    series = load.load_series(spark, f"{data_root}/{name}")
    hour = F.date_trunc("hour", F.col("start"))
    true = repaired_hours(series).where("NOT estimated").cache()
    held = true.where(F.pmod(F.xxhash64("series_id", "hour_start"), F.lit(20)) == 0).select("series_id", "hour_start", F.col("load_sum").alias("actual"))
    left = series.withColumn("hour_start", hour.cast("timestamp_ntz")).join(held, ["series_id", "hour_start"], "left_anti").drop("hour_start")
    error = (repaired_hours(left).join(held, ["series_id", "hour_start"]).groupBy("series_id")
             .agg(F.sqrt(F.avg((F.col("load_sum") - F.col("actual")) ** 2)).alias("rmse")))
    rows = error.join(true.groupBy("series_id").agg(F.stddev("load_sum").alias("sd"), F.count("*").alias("n")), "series_id").collect()
    assert rows and all(r.rmse < r.sd / 4 for r in rows if r.n >= 500), rows


def test_odd_series(spark):
    rows = [("one", "2020-01-01 05:15:00", 4.0), ("none", "2020-01-01 05:15:00", None),
            ("two", "2020-01-01 05:00:00", 1.0), ("two", "2020-01-01 05:30:00", 3.0), ("two", "2020-01-01 05:30:00", 2.0), ("two", "2020-01-01 07:00:00", 5.0)]
    series = spark.createDataFrame(rows, "series_id string, start string, load double").withColumn("start", F.col("start").cast("timestamp_ntz"))
    got = sorted((r.series_id, r.hour_start.hour, r.n_readings, r.estimated, r.load_sum) for r in repaired_hours(series).collect())
    # Hours with one and with two readings are equally frequent: the larger count is the full one.
    assert got == [("one", 5, 1, False, 4.0), ("two", 5, 2, False, 4.0), ("two", 6, 0, True, 4.0), ("two", 7, 1, True, 10.0)]
