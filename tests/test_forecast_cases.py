"""Hand-worked cases for forecast documents: selection, flattening, trimming, copies."""

import datetime as dt
import json

from pyspark.sql import functions as F

from aeolus.functions.payload import is_json_object, is_object_text, whole_json
from aeolus.operators import forecast as ops


def _doc(days, name="Velness"):
    return json.dumps({"location": {"name": name},
                       "forecast": {"forecastday": days}}).encode()


def _day(date, hours):
    return {"date": date, "hour": [
        {"time": f"{date} {h:02d}:00", "wind_kph": float(h), "wind_degree": h, "temp_c": 1.0,
         "windchill_c": 0.5, "heatindex_c": 1.5, "feelslike_c": 0.0} for h in range(hours)]}


def _listing(spark, files):
    rows = [(p, dt.datetime(2024, 1, 1, i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")


def test_two_days_flatten_to_48_and_trim_to_47(spark):
    listing = _listing(spark, [("a.json", _doc([_day("2024-01-01", 24), _day("2024-01-02", 24)]))])
    flat = ops.flatten_forecast(listing).collect()
    trimmed = ops.drop_last_hour(listing).collect()
    assert len(flat) == 48 and len(trimmed) == 47
    kept = {(r["day_pos"], r["hour_pos"]) for r in trimmed}
    assert (0, 23) in kept and (1, 23) not in kept


def test_one_hour_or_none_gives_no_rows(spark):
    listing = _listing(spark, [("one.json", _doc([_day("2024-01-01", 1)])),
                               ("none.json", _doc([])),
                               ("nulls.json", _doc([None, {"date": "x", "hour": []}])),
                               ("noforecast.json", json.dumps({"location": {}}).encode())])
    assert ops.drop_last_hour(listing).count() == 0


def test_last_hour_is_dropped_past_an_empty_last_day(spark):
    listing = _listing(spark, [("a.json", _doc([None, _day("2024-01-01", 3), {"date": "x", "hour": []}]))])
    rows = sorted((r["day_pos"], r["hour_pos"]) for r in ops.drop_last_hour(listing).collect())
    assert rows == [(1, 0), (1, 1)]


def test_only_lower_case_json_names_are_documents(spark):
    body = _doc([_day("2024-01-01", 2)])
    # Made-up landed files: other extensions, pseudo-JSON with single quotes and a cut-off body.
    listing = _listing(spark, [("a.json", body), ("b.JSON", body), ("c.json.gz", body),
                               ("d.csv", body), ("e.json", b"{'forecast': 1}"), ("f.json", body[:30])])
    docs = {r["path"]: r["parsed"] for r in ops.read_documents(listing).collect()}
    assert docs == {"a.json": True, "e.json": False, "f.json": False}
    audit = {r["path"]: (r["status"], r["n_hours"], r["duplicate_of"]) for r in ops.file_audit(listing).collect()}
    assert audit["a.json"] == ("read", 2, None)
    assert audit["b.JSON"] == ("skipped", None, "a.json")
    assert audit["e.json"] == ("rejected", None, None)


def test_copies_keep_their_own_rows(spark):
    body = _doc([_day("2024-01-01", 24)])
    listing = _listing(spark, [("x/1.json", body), ("x/1_retry0.json", body)])
    assert ops.drop_last_hour(listing).count() == 46
    best = ops.dedupe_by_time(ops.located_wind_hours(listing)).collect()
    assert len(best) == 23 and {r["path"] for r in best} == {"x/1.json"}


def test_decode_keeps_apostrophes_and_rejects_pseudo_json(spark):
    # Made-up response bodies: a valid document with an apostrophe, a pretty-printed one, pseudo-JSON.
    bodies = [("a", '{"name": "King\'s"}'.encode()), ("b", b'{\n  "a": [1,\n 2]\n}'),
              ("c", b"{'a': 1}"), ("d", b"")]
    df = spark.createDataFrame(bodies, "path string, content binary")
    got = {r["path"]: (r["valid"], r["doc"]) for r in ops.decode_responses(df).collect()}
    assert got["a"] == (True, '{"name": "King\'s"}')
    assert got["b"][0] and json.loads(got["b"][1]) == {"a": [1, 2]} and "\n" not in got["b"][1]
    assert got["c"] == (False, None) and got["d"] == (False, None)


def test_batch_extract_writes_every_output_and_keeps_earlier_runs(spark):
    import os
    import tempfile

    from aeolus.plans.forecast import run_forecast_extract
    from aeolus.sources.files import read_extract
    body = _doc([_day("2024-01-01", 24), _day("2024-01-02", 24)])
    # Made-up landed files: one document, one cut-off body, one file of another type.
    listing = _listing(spark, [("in/a.json", body), ("in/b.json", body[:40]), ("in/c.csv", b"x,y\n")])
    out = tempfile.mkdtemp(prefix="etl-")
    first = run_forecast_extract(listing, out, "r1")
    run_forecast_extract(listing, out, "r2")
    assert first.count() == 47
    wind = read_extract(spark, f"{out}/wind", "time string, wind_kph double, wind_degree int, temp_c double")
    heat = read_extract(spark, f"{out}/heat", "time string, windchill_c double, heatindex_c double, feelslike_c double")
    assert wind.where("run_id = 'r1'").count() == 47 and wind.where("run_id = 'r2'").count() == 47
    assert heat.where("run_id = 'r1'").count() == 47
    csv = [os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/heat") for f in fs if f.endswith(".csv")]
    assert open(csv[0]).readline().strip() == "time,windchill_c,heatindex_c,feelslike_c"
    rejects = spark.read.parquet(f"{out}/rejects")
    assert {r["path"] for r in rejects.collect()} == {"in/b.json"}
    audit = {r["path"]: r["status"] for r in spark.read.parquet(f"{out}/audit/run_id=r1").collect()}
    assert audit == {"in/a.json": "read", "in/b.json": "rejected", "in/c.csv": "skipped"}


def test_bodies_are_objects_by_one_parse(spark):
    # Made-up bodies: objects, other JSON values, cut-off and doubled ones.
    bodies = ['{}', ' \t\r\n{"a": [1, {"b": null}]} ', '{"a": 1} {"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1', "{'a': 1}", '[{"a": 1}]', '"{}"', '7',
              'null', '', ' ', '{} x', '\u00a0{}', '\ufeff{}', '{"a": 1, "a": 2}', None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, t string")
    found = rows.select("t", is_object_text(F.col("t")).alias("now"), is_json_object(whole_json(F.col("t"))).alias("whole"))
    assert all(r["now"] == r["whole"] for r in found.collect())
    assert [r["t"] for r in found.where("now").collect()] == bodies[:2]
    plan = ops.parsed_documents(_listing(spark, [("a.json", b"{}")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat([") == 1  # what is parsed
