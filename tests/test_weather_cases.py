"""Hand-worked cases for payload parsing, time text and the report join."""

import datetime as dt

from pyspark.sql import functions as F

from aeolus.functions.timetext import day_of_year, parse_observation_time, parse_reading_time
from aeolus.operators import weather as ops


def _messages(spark, payloads):
    rows = [(i, 0, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_ts timestamp_ntz, value binary")


def test_payload_fields_fail_one_at_a_time(spark):
    # Made-up broker payloads: junk, an extra key, an apostrophe, a quoted number, bad UTF-8.
    payloads = [b"junk", b'{"name":"a","wa_c":3,"z":1}', '{"name":"King\'s"}'.encode(),
                b'{"name":"b","wind_speed":"5.5","tempt_c":1.5}', b"\xff\xfe{}", b"[1, 2]",
                b'{"name": 5, "country": null}']
    got = {r["msg_offset"]: r for r in ops.parse_weather(_messages(spark, payloads)).collect()}
    assert all(got[0][c] is None for c in ("country", "name", "datetime", "wa_c", "tempt_c", "wind_speed"))
    assert got[1]["name"] == "a" and got[1]["wa_c"] == 3.0
    assert got[2]["name"] == "King's"
    assert got[3]["wind_speed"] is None and got[3]["tempt_c"] == 1.5 and got[3]["name"] == "b"
    assert got[4]["name"] is None and got[5]["name"] is None
    assert got[6]["name"] is None and got[6]["country"] is None


def test_day_of_year_and_local_time(spark):
    texts = ["2024-03-01 07:05", "2024-12-31 23:00", "bad", "2024-01-21 10:45:00+01:00",
             " 2024-01-15 ", "2024-01-15T06:30:15", "15/01/2024 10:00", "2024-02-30 10:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(day_of_year("t").alias("d"), parse_observation_time("t").alias("ts")).collect()
    assert [r["d"] for r in rows] == [61, 366, None, 21, 15, 15, None, None, None]
    assert rows[3]["ts"] == dt.datetime(2024, 1, 21, 10, 45)
    assert rows[5]["ts"] == dt.datetime(2024, 1, 15, 6, 30, 15)


def test_reading_time_is_strict(spark):
    texts = ["2019-05-30 23:45:00", "2019-05-30 23:45", "", "n/a", "2019-02-30 10:00:00",
             "31.12.2018 23:00", "2019-05-30 23:45:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time("t")).collect()]
    assert got == [dt.datetime(2019, 5, 30, 23, 45)] + [None] * 6


def test_from_date_bounds(spark):
    df = spark.createDataFrame([("2024-01-23 23:59",), ("2024-01-24 00:00",), ("2024-02-01 00:00",)],
                               "datetime string")
    kept = ops.from_date(ops.with_date(df), "2024-01-24").collect()
    assert [r["datetime"] for r in kept] == ["2024-01-24 00:00", "2024-02-01 00:00"]


def test_time_only_join_is_quadratic_and_site_join_is_not(spark):
    weather = spark.createDataFrame(
        [("c", "s1", "2024-01-01 00:00", 5.0), ("c", "s2", "2024-01-01 00:00", 7.0)],
        "country string, name string, datetime string, wind_speed double")
    predictions = weather.select("name", "datetime", (F.col("wind_speed") * 2).alias("active_power"))
    assert ops.join_weather_power(weather, predictions).count() == 4
    assert ops.join_weather_power(weather, predictions, ("name", "datetime")).count() == 2


def test_rejects_take_the_first_reason(spark):
    # Made-up payloads covering each reject reason and one scorable record.
    payloads = [b"junk", b'{"name":"a","datetime":"x","wa_c":1,"tempt_c":1,"wind_speed":1}',
                b'{"name":"a","datetime":"2024-01-01 00:00","wa_c":1,"tempt_c":1}',
                b'{"datetime":"2024-01-01 00:00","wa_c":1,"tempt_c":1,"wind_speed":1}']
    got = {r["msg_offset"]: r["reason"] for r in ops.weather_rejects(_messages(spark, payloads)).collect()}
    assert got == {0: "unparseable", 1: "bad_time", 2: "missing_feature"}


def test_redeliveries_collapse_byte_for_byte(spark):
    payloads = [b'{"a":1}', b'{"a":1}', b'{"a": 1}', b'{"a":1}']
    rows = ops.observation_dedupe(_messages(spark, payloads)).collect()
    assert sorted((r["msg_offset"], r["copies"]) for r in rows) == [(0, 3), (2, 1)]


def test_report_is_sorted_before_rows_are_paired(spark):
    from aeolus.operators import weather as ops

    rows = [(f"2024-06-0{day} 10:00", "NO", name, float(k)) for day in (2, 1) for name in ("Ase", None) for k in range(5)]
    weather = spark.createDataFrame(rows, "datetime string, country string, name string, wind_speed double")
    predictions = weather.selectExpr("name", "datetime", "nullif(wind_speed, 0) AS active_power")
    matched = ops.matched_weather_power(weather, predictions, ("name", "datetime"), most=2)
    assert matched.count() == 6  # two keys of five rows, two at most in each
    got = [tuple(row) for row in ops.report_rows(ops.order_report(matched)).collect()]
    assert [str(row[0])[-1] for row in got] == ["1"] * 25 + ["2"] * 25
    assert sorted((row[3], row[4] or 0.0) for row in got[:25]) == [(float(a), float(b)) for a in range(5) for b in range(5)]
    by_time = ops.join_weather_power(weather, predictions)
    assert by_time.count() == 200 and by_time.where("region IS NULL").count() == 100


def test_a_busy_time_is_paired_in_small_parts(spark):
    weather = spark.range(250, numPartitions=5).selectExpr(
        "'NO' AS country", "'Ase' AS name", "'2024-06-01 10:00' AS datetime", "CAST(249 - id AS DOUBLE) AS wind_speed")
    predictions = weather.selectExpr("datetime", "nullif(wind_speed, 0) AS active_power")
    parts = ops.matched_weather_power(weather, predictions).orderBy("part").collect()
    assert [[x.wind_speed for x in part.observed] for part in parts] == [
        [float(k) for k in range(at, min(at + 100, 250))] for at in (0, 100, 200)]
    assert all(part.predicted == [None, *map(float, range(1, 250))] for part in parts)
    assert ops.join_weather_power(weather, predictions).distinct().count() == 250 * 250
