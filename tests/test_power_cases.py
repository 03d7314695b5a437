"""Hand-worked cases for labels, the time split and feature assembly by name."""

import datetime as dt
from aeolus.operators import scada
from aeolus.operators import timeseries as ts


def _history(spark, powers):
    rows = [("WT1", dt.datetime(2024, 3, 1, 7, 5), 8.0, 270.0, 5.0, p, 1.0) for p in powers]
    return spark.createDataFrame(rows, "turbine_id string, date_time timestamp_ntz, ot_avg double, "
                                       "wa_c_avg double, wind_speed double, p_avg double, q_avg double")


def test_labels_drop_missing_power_and_clamp_negatives(spark):
    history = _history(spark, [None, -3.5, 0.0, 12.5])
    clamped = [r["p_clamped"] for r in scada.clamped_power(history).collect()]
    assert sorted(clamped, key=lambda v: (v is not None, v)) == [None, 0.0, 0.0, 12.5]
    labels = sorted(r["label1"] for r in scada.training_frame(history).collect())
    assert labels == [0.0, 0.0, 12.5]


def test_split_compares_times_not_text(spark):
    rows = [("s", dt.datetime(2019, 5, 30, 23, 45), 1.0), ("s", dt.datetime(2019, 5, 31, 0, 0), 1.0)]
    df = spark.createDataFrame(rows, "series_id string, start timestamp_ntz, load double")
    assert [r["split"] for r in ts.split_by_time(df).orderBy("start").collect()] == ["train", "test"]
