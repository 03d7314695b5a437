"""The day-ahead load forecast: its rows, what it may see, and the forecasts it must beat."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aeolus.plans import load


def write_readings(spark, path, change_from=None):
    """Made-up hourly load: a long series, one whose history before the test period is a few hours, one without."""
    pick, rows = random.Random(4), []
    for name, start, days in (("long", dt.datetime(2019, 2, 1), 160), ("short", dt.datetime(2019, 5, 30, 18), 40), ("new", dt.datetime(2019, 6, 1), 40)):
        for i in range(days * 24):
            at = start + dt.timedelta(hours=i)
            value = 100 + 30 * math.sin(at.hour / 24 * 2 * math.pi) - 25 * (at.weekday() >= 5) + pick.gauss(0, 6)
            if change_from and at >= change_from:
                value *= 3
            rows.append((name, str(at), str(at + dt.timedelta(hours=1)), round(value * 4) / 4))
    spark.createDataFrame(rows, "series_id string, start string, end string, load double").write.parquet(f"{path}/load_readings.parquet")
    return path


def rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def check_against_baselines(forecast, hours):
    """Every series with 30 forecast days beats its training mean and the day before; returns the rows' keys."""
    actual = {(r.series_id, r.hour_start): r.load_sum for r in hours.collect()}
    rows = {(r.series_id, r.hour_start): r for r in forecast.collect()}
    assert all(r.predicted is not None and r.actual == actual[key] for key, r in rows.items())
    checked = 0
    for series in {s for s, _ in rows}:
        mine = {t: r for (s, t), r in rows.items() if s == series}
        if len(mine) >= 30 * 24:
            train = [v for (s, t), v in actual.items() if s == series and t < dt.datetime(2019, 5, 31)]
            mean, error = sum(train) / len(train), rmse([(r.actual, r.predicted) for r in mine.values()])
            assert error < rmse([(r.actual, mean) for r in mine.values()])
            assert error < rmse([(r.actual, actual[series, t - dt.timedelta(days=1)]) for t, r in mine.items()])
            checked += 1
    return set(rows), checked


def test_rows_and_baselines_on_made_up_series(spark, tmp_path):
    path = write_readings(spark, f"{tmp_path}/a")
    keys, checked = check_against_baselines(load.load_day_ahead_run(spark, path), load.fill_missing_hours(spark, path))
    assert checked == 2
    first = {s: min(t for name, t in keys if name == s) for s in {s for s, _ in keys}}
    # 'short' starts in the evening, so its first whole day is the 31st, and its first forecast the day after.
    assert first == {"long": dt.datetime(2019, 5, 31), "short": dt.datetime(2019, 6, 1)}


def test_later_loads_change_no_earlier_prediction(spark, tmp_path):
    midnight = dt.datetime(2019, 6, 10)
    plain, changed = (load.load_day_ahead_run(spark, write_readings(spark, f"{tmp_path}/{at}", at)).where(F.col("hour_start") < str(midnight + dt.timedelta(days=1)))
                      for at in (None, midnight))
    before, after = ({(r.series_id, r.hour_start): r.predicted for r in rows.collect()} for rows in (plain, changed))
    assert before and after == pytest.approx(before, rel=1e-9)  # sums may round differently


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_baselines_on_tables(spark, data_root, name):
    path = f"{data_root}/{name}"
    check_against_baselines(load.load_day_ahead_run(spark, path), load.fill_missing_hours(spark, path))
