"""Write-then-read round trips of the file sources and sinks."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from aeolus.operators import forecast as ops
from aeolus.operators.frames import computed_once
from aeolus.sources import files
from aeolus.sources.load_csv import read_load_csv


def _listing(spark, files_):
    rows = [(p, dt.datetime(2024, 1, 1, i), len(c), c) for i, (p, c) in enumerate(files_)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")


def test_landed_json_round_trip_keeps_unknown_keys_and_runs(spark):
    # Made-up documents: nested unknown keys, an apostrophe, pretty-printed layout.
    docs = [{"location": {"name": "King's"}, "extra": {"a": [1, 2.5, None]}},
            {"forecast": {"forecastday": []}, "n": 12345678901234}]
    listing = _listing(spark, [("a.json", json.dumps(docs[0], indent=2).encode()),
                               ("b.json", json.dumps(docs[1]).encode()),
                               ("c.json", json.dumps(docs[1]).encode()),
                               ("d.json", b"{'a': 1}")])
    out = tempfile.mkdtemp(prefix="landed-")
    valid = ops.decode_responses(listing).where("valid")
    files.land_raw_json(valid, out, "r1")
    files.land_raw_json(valid.limit(1), out, "r2")
    back = files.read_landed_json(spark, out)
    r1 = [json.loads(r["line"]) for r in back.where(F.col("run_id") == "r1").collect()]
    assert sorted(map(json.dumps, r1)) == sorted(json.dumps(d) for d in [docs[0], docs[1], docs[1]])
    assert back.where(F.col("run_id") == "r2").count() == 1


def test_extract_round_trip_keeps_nulls_numbers_and_earlier_runs(spark):
    rows = [("2024-01-01 00:00", 12.5, 270, -1.25), (" 2024-01-01 01:00 ", None, None, None)]
    df = spark.createDataFrame(rows, "time string, wind_kph double, wind_degree int, temp_c double")
    out = tempfile.mkdtemp(prefix="extract-")
    files.write_extract(df, out, "r1")
    files.write_extract(df, out, "r2")
    back = files.read_extract(spark, out, "time string, wind_kph double, wind_degree int, temp_c double")
    got = sorted((r["run_id"], r["time"], r["wind_kph"], r["wind_degree"], r["temp_c"]) for r in back.collect())
    assert got == sorted([(run, *row) for run in ("r1", "r2") for row in rows])
    header = open([os.path.join(dp, f) for dp, _, fs in os.walk(out) for f in fs if f.endswith(".csv")][0]).readline()
    assert header.strip() == "time,wind_kph,wind_degree,temp_c"


def test_inbox_listing_reads_every_file_and_empty_inbox(spark):
    root = tempfile.mkdtemp(prefix="inbox-")
    inbox = os.path.join(root, "landing", "inbox")
    for name in ["p/a.json", "p/b.JSON", "q/c.json.gz", "d.csv"] + [f"many/{i}.json" for i in range(30)]:
        path = os.path.join(inbox, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"{}")
    listing = files.read_inbox(spark, inbox, key_root=root)
    paths = {r["path"] for r in listing.collect()}
    assert len(paths) == 34 and "landing/inbox/p/a.json" in paths
    assert {r["path"] for r in ops.read_documents(listing).collect()} == \
        {"landing/inbox/p/a.json"} | {f"landing/inbox/many/{i}.json" for i in range(30)}
    empty = os.path.join(root, "empty")
    os.makedirs(empty)
    assert files.read_inbox(spark, empty).count() == 0


def test_load_csv_reads_declared_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="loadcsv-"), "de.csv")
    with open(path, "w") as fh:
        fh.write("series_id,start,end,load\nLZ1,2019-05-30 23:45:00,2019-05-31 00:00:00,12.25\n"
                 "LZ1,n/a,2019-05-31 00:15:00,\n")
    df = read_load_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string", "string", "double"]
    assert [(r["start"], r["load"]) for r in df.collect()] == [("2019-05-30 23:45:00", 12.25), ("n/a", None)]


def test_computed_once_keeps_rows_and_types(spark):
    df = spark.createDataFrame([(1, "x", None), (2, None, 2.5)], "a int, `b.c` string, d double")
    out = computed_once(df)
    assert out.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _busy_hour(spark):
    """Made-up weather with odd texts, and predictions: 300 of each at one time and site."""
    weather = spark.range(300).selectExpr(
        "element_at(array('NO', '', 'a,\"b\"', NULL, ' x\\\\n'), CAST(id % 5 AS INT) + 1) AS country", "'Ase\\n1' AS name",
        "'2024-06-01 10:00' AS datetime", "nullif(id / 7, 0) AS wind_speed")
    return weather, weather.selectExpr("name", "datetime", "wind_speed * wind_speed AS active_power")
