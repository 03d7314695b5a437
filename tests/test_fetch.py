"""Forecast fetching with an injected transport."""

from aeolus.sources.fetch import fetch_forecasts


def test_retries_then_reports_errors(spark):
    # Made-up transport: 'ok' fails three times then answers; 'down' never answers.
    import collections
    calls = collections.Counter()

    def transport(location):
        calls[location] += 1
        if location == "down" or calls[location] <= 3:
            raise ConnectionError("service unavailable")
        return b'{"location": {"name": "ok"}}'

    locations = spark.createDataFrame([("ok",), ("down",)], "location string").coalesce(1)
    got = {r["location"]: r for r in fetch_forecasts(locations, transport, retries=3, wait=0).collect()}
    assert got["ok"]["body"] == b'{"location": {"name": "ok"}}' and got["ok"]["attempts"] == 4
    assert got["down"]["body"] is None and got["down"]["attempts"] == 4
    assert "ConnectionError" in got["down"]["error"]


def test_fetch_and_land_keeps_failures_aside(spark, tmp_path):
    import json

    from pyspark.sql import functions as F

    from aeolus.sources.fetch import fetch_and_land
    from aeolus.sources.files import read_landed_json

    # Made-up service: one good document, one non-JSON body, one location that never answers.
    def transport(location):
        if location == "down":
            raise TimeoutError("no answer")
        if location == "junk":
            return b"<html>busy</html>"
        return json.dumps({"location": {"name": location}, "forecast": {"forecastday": []}}).encode()

    locations = spark.createDataFrame([("VZ4",), ("junk",), ("down",)], "location string")
    out = str(tmp_path)
    got = {r["location"]: (r["valid"], r["error"] is None) for r in
           fetch_and_land(locations, transport, out, "r1", retries=1, wait=0).collect()}
    assert got == {"VZ4": (True, True), "junk": (False, True), "down": (False, False)}
    landed = read_landed_json(spark, f"{out}/landed").where(F.col("run_id") == "r1").collect()
    assert [json.loads(r["line"])["location"]["name"] for r in landed] == ["VZ4"]


def test_each_request_has_one_row(spark, tmp_path):
    from aeolus.sources.fetch import fetch_and_land
    from aeolus.sources.files import read_landed_json

    locations = spark.createDataFrame([("VZ4",), ("VZ4",), ("LG9",)], "location string")
    got = fetch_and_land(locations, lambda location: b'{"made": "up"}', str(tmp_path), "r1", wait=0)
    assert sorted(r.location for r in got.where("valid").collect()) == ["LG9", "VZ4", "VZ4"]
    assert read_landed_json(spark, f"{tmp_path}/landed").count() == 3


def test_responses_are_handed_on_before_they_pile_up():
    import pandas as pd

    from aeolus.sources import fetch

    body = b"x" * (fetch.MOST_HELD // 4)
    fetched = list(fetch._fetcher(lambda location: body, 0, 0)([pd.DataFrame({"location": [str(k) for k in range(10)]})]))
    assert [location for frame in fetched for location in frame["location"]] == [str(k) for k in range(10)]
    assert max(len(frame) for frame in fetched) == 4
