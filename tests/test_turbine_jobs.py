"""Drift, performance, energy and model-choice jobs over turbine history."""

import tempfile

import pytest
from pyspark.sql import functions as F
from aeolus.operators import distribution
from aeolus.operators.scada import turbine_energy
from aeolus.plans import scada


def test_fleet_power_law(spark, tables):
    mean, expected = scada.turbine_performance_by_month(spark, tables).agg(
        F.sum(F.col("n_readings") * F.col("mean_power")), F.sum(F.col("n_readings") * F.col("expected_power"))).first()
    assert mean == pytest.approx(expected, rel=1e-9) and mean > 0


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_energy_does_not_depend_on_how_often_a_turbine_logs(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:  # 2021-03-28 has a clock change in Berlin; the log starts before midnight
        rows = spark.sql("""SELECT id AS turbine_id, timestamp_ntz'2021-03-27 23:55:00' + make_dt_interval(0, 0, 0, step * s) AS date_time, 600.0D AS p_avg
            FROM VALUES ('often', 7), ('seldom', 600) AS t(id, step) LATERAL VIEW explode(sequence(0, 25200 div step - 1)) AS s""")
        got = {(r.turbine_id, str(r.day)): (round(r.measured_hours, 6), round(r.energy_kwh, 6)) for r in turbine_energy(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first, late = 5 / 60, 7 - 5 / 60
    tail = (600 - 7) / 3600  # the last reading's power holds for ten minutes
    assert got[("seldom", "2021-03-27")] == got[("often", "2021-03-27")] == (round(first, 6), round(600 * first, 6))
    assert got[("seldom", "2021-03-28")] == (round(late, 6), round(600 * late, 6))
    assert got[("often", "2021-03-28")] == (round(late + tail, 6), round(600 * (late + tail), 6))


def test_drift_with_ties_and_empty_samples(spark):
    sample = lambda values: spark.createDataFrame([(float(v),) for v in values], "a double")
    drift = lambda train, live: tuple(distribution.feature_drift(sample(train), sample(live), ("a",)).first())
    assert drift([1, 1, 2, 2], [2, 1, 1, 2]) == ("a", 4, 4, 1.5, 1.5, 0.0, 0.0)
    assert drift([1, 2], [3, 4, 5]) == ("a", 2, 3, 1.5, 4.0, 1.0, 1.0)
    assert drift([1, 1, 1, 5], [1, 5, 5, 9]) == ("a", 4, 4, 2.0, 5.0, 0.5, 0.25)
    assert drift([], [1]) == ("a", 0, 1, None, 1.0, None, None)
    assert drift([], []) == ("a", 0, 0, None, None, None, None)
