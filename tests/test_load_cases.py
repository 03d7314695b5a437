"""Hand-worked cases for resampling, gap filling, box statistics, scaling and windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeolus.operators import timeseries as ts


def _readings(spark, rows):
    return spark.createDataFrame(rows, "series_id string, start timestamp_ntz, load double")


def test_hours_are_summed_and_gaps_filled(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("s", t, 1.0), ("s", t + dt.timedelta(minutes=45), 2.0),
            ("s", t + dt.timedelta(hours=2, minutes=10), None), ("s", t + dt.timedelta(hours=3), 4.0)]
    filled = ts.fill_missing_hours(ts.hourly_sum(_readings(spark, rows))).orderBy("hour_start").collect()
    assert [r["load_sum"] for r in filled] == [3.0, 0.0, 0.0, 4.0]
    assert [r["n_readings"] for r in filled] == [2, 0, 1, 1]


def test_hours_do_not_move_with_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2024, 3, 10, 2, 30)
        got = ts.hourly_sum(_readings(spark, [("s", t, 1.0)])).first()["hour_start"]
        assert got == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_box_stats_example(spark):
    values = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4, 5, 100)],
                                   "series_id string, load_sum double")
    r = ts.box_stats(values, ["series_id"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"], r["n"]) == (1.0, 5.0, 1, 6)


def test_approximate_quartiles_are_values_within_rank_error(spark):
    values = spark.createDataFrame([("s", float(v)) for v in range(1000)], "series_id string, load_sum double")
    r = ts.box_stats(values, ["series_id"], accuracy=10000).first()
    for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        below = v / 1000.0
        assert v == int(v) and below <= p + 0.01 and (v + 1) / 1000.0 >= p - 0.01


def test_scaler_and_round_trip(spark):
    hours = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4)], "series_id string, load_sum double")
    scaler = ts.fit_scaler(hours)
    r = scaler.first()
    assert r["mean"] == 2.5 and r["scale"] == pytest.approx(1.118034, rel=1e-6)
    test = spark.createDataFrame([("s", 5.0)], "series_id string, load_sum double")
    z = ts.standardize(test, scaler).first()["z"]
    assert z == pytest.approx(2.236068, rel=1e-6)
    back = ts.destandardize(ts.standardize(test, scaler), scaler, cols=("z",)).first()["z"]
    assert back == pytest.approx(5.0)
    flat = ts.fit_scaler(spark.createDataFrame([("s", 7.0)] * 3, "series_id string, load_sum double"))
    assert flat.first()["scale"] == 1.0


def _hours(spark, n, start=dt.datetime(2024, 1, 1)):
    rows = [("s", "train", start + dt.timedelta(hours=i), float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "series_id string, split string, hour_start timestamp_ntz, z double")


def test_lag_windows_example(spark):
    rows = ts.lag_windows(_hours(spark, 26)).orderBy("hour_start").collect()
    assert [r["lags"] for r in rows] == [[float(i) for i in range(24)], [float(i) for i in range(1, 25)]]
    assert [r["target"] for r in rows] == [24.0, 25.0]
    assert ts.lag_windows(_hours(spark, 24)).count() == 0


@pytest.mark.parametrize("bucket", [25, 30, 64, 4096])
def test_bucketed_windows_equal_one_window(spark, bucket):
    hours = _hours(spark, 300, dt.datetime(2023, 12, 31, 17))
    got = {(r["hour_start"], tuple(r["lags"])) for r in ts.lag_windows(hours, bucket_hours=bucket).collect()}
    assert len(got) == 276
    for h, lags in got:
        i = int((h - dt.datetime(2023, 12, 31, 17)).total_seconds() // 3600)
        assert lags == tuple(float(k) for k in range(i - 24, i))


def test_validation_tail_example(spark):
    windows = _hours(spark, 25).drop("split")
    roles = [r["role"] for r in ts.validation_tail(windows).orderBy("hour_start").collect()]
    assert roles == ["fit"] * 22 + ["validate"] * 3


def test_align_places_predictions_only_on_test_windows(spark):
    timeline = spark.createDataFrame([("s", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(i))
                                      for i in range(150)], "series_id string, hour_start timestamp_ntz, load_sum double")
    preds = timeline.where(F.col("load_sum") >= 124).select("series_id", "hour_start",
                                                           F.col("load_sum").alias("predicted"))
    aligned = ts.align_forecast(timeline, preds).orderBy("hour_start").collect()
    assert len(aligned) == 150
    assert [i for i, r in enumerate(aligned) if r["predicted"] is not None] == list(range(124, 150))
    sliced = ts.slice_timeline(ts.align_forecast(timeline, preds), 100, 130).collect()
    assert sorted(r["position"] for r in sliced) == list(range(100, 130))
