"""Spark results against plain-Python brute-force versions of the same rules."""

import datetime as dt
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeolus.functions.timetext import day_of_year, parse_observation_time, parse_reading_time
from aeolus.ml import load_forecaster as lf
from aeolus.operators import timeseries as ts


def _python_observation_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:Z|[+-]\d{2}:\d{2})?)?",
                     text.strip(" "))
    if not m:
        return None
    local = f"{m.group(1)} {m.group(2) or '00:00'}{m.group(3) or ':00'}"
    try:
        return dt.datetime.strptime(local, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _python_reading_time(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _texts(n=3000, seed=5):
    rng = random.Random(seed)
    pieces = ["2024", "2023", "1999", "-", "02", "29", "30", "31", "13", "00", " ", "T", ":",
              "05", "23", "24", "59", "60", "+01:00", "-05:30", "Z", "/", ".", "x", "\n", "é"]
    out = [None, "", " ", "2024-02-29", "2023-02-29", "2024-12-31 23:59:59", "2024-01-01T00:00Z"]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))))
        y, mo, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice([" ", "T", "  ", ""])
        tail = rng.choice(["", f":{s:02d}", "+01:00", f":{s:02d}-05:00", "Z", "+1:00"])
        pad = rng.choice(["", " ", "  "])
        out.append(f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}{tail}{pad}")
        out.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
    return out


def test_time_text_rules_match_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_observation_time("t").alias("obs"), day_of_year("t").alias("doy"),
                     parse_reading_time("t").alias("reading")).collect()
    for r in rows:
        text = texts[r["i"]]
        want = _python_observation_time(text)
        assert r["obs"] == want, text
        assert r["doy"] == (want.timetuple().tm_yday if want else None), text
        assert r["reading"] == _python_reading_time(text), text


def test_forecaster_reaches_the_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1)
    n = 24 * 40
    t = np.arange(n)
    load = 100 + 10 * np.sin(2 * np.pi * t / 24) + 3 * np.sin(2 * np.pi * t / 168) + rng.normal(0, 1, n)
    hours = spark.createDataFrame([("s", "train", start + dt.timedelta(hours=int(i)), float(v))
                                   for i, v in zip(t, load)],
                                  "series_id string, split string, hour_start timestamp_ntz, z double")
    windows = ts.validation_tail(ts.lag_windows(hours))
    rounds = lf.train_rounds(windows, 25).orderBy("iteration").collect()
    fit = [r for r in windows.where(F.col("role") == "fit").collect()]
    x = np.hstack([np.ones((len(fit), 1)), np.array([r["lags"] for r in fit])])
    y = np.array([r["target"] for r in fit])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(np.mean((x @ beta - y) ** 2))
    assert rounds[-1]["fit_loss"] == pytest.approx(best, rel=0.02)
    assert all(a["fit_loss"] >= b["fit_loss"] - 1e-9 for a, b in zip(rounds, rounds[1:]))
