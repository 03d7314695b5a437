"""Model properties: the power forest, the producing/idle network and the load forecaster."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aeolus.ml import load_forecaster as lf
from aeolus.operators import timeseries as ts


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_forecaster_on_a_periodic_series(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("p", start + dt.timedelta(hours=i), 100.0 + 10.0 * abs((i % 24) - 12)) for i in range(60 * 24)]
    hours = spark.createDataFrame(rows, "series_id string, hour_start timestamp_ntz, load_sum double")
    cut = start + dt.timedelta(days=45)
    hours = hours.withColumn("split", F.when(F.col("hour_start") < F.lit(cut), "train").otherwise("test"))
    scaler = ts.fit_scaler(hours.where(F.col("split") == "train"))
    windows = ts.lag_windows(ts.standardize(hours, scaler))
    roles = ts.validation_tail(windows.where(F.col("split") == "train"))
    rounds = lf.train_rounds(roles, 25)
    curve = rounds.orderBy("iteration").collect()
    assert [r["iteration"] for r in curve] == list(range(1, 26))
    assert curve[-1]["fit_loss"] <= curve[0]["fit_loss"]
    models = lf.final_models(rounds)
    errors = lf.role_errors(lf.score_windows(roles, models)).first()
    assert errors["validation_rmse"] ** 2 == pytest.approx(curve[-1]["validation_loss"], rel=1e-6)
    test = lf.score_windows(windows.where(F.col("split") == "test"), models)
    mw = ts.destandardize(test, scaler, cols=("target", "predicted_z")).join(scaler, "series_id")
    stats = mw.agg(F.sqrt(F.avg((F.col("predicted_z") - F.col("target")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.col("mean") - F.col("target")) ** 2)).alias("base")).first()
    assert stats["rmse"] < 0.1 * stats["base"]


def test_load_job_predictions_equal_next_hour_forecasts(spark, sf001):
    from aeolus.plans import load
    run = load.load_forecast_run(spark, sf001)
    nh = (load.forecast_next_hour(spark, sf001).where(F.col("split") == "test")
          .withColumnRenamed("hour_start", "start").withColumnRenamed("predicted", "p2")
          .withColumnRenamed("actual", "a2"))
    joined = run.join(nh, ["series_id", "start"], "full_outer")
    assert joined.where(F.col("predicted").isNull() | F.col("p2").isNull()).count() == 0
    assert joined.where((F.abs(F.col("predicted") - F.col("p2")) > 1e-6)
                        | (F.abs(F.col("actual") - F.col("a2")) > 1e-6)).count() == 0
    evaluation = load.load_forecast_evaluation(spark, sf001).collect()
    assert all(r["rmse"] < r["baseline_rmse"] for r in evaluation if r["n_test"] >= 500)
