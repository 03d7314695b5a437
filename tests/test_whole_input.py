"""No job may lose or change part of its input: late files, folders of files, odd text, repeats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aeolus.functions.payload import is_json_object, whole_json
from aeolus.operators import scada
from aeolus.sources import files
from aeolus.sources.load_csv import read_load_csv
from aeolus.streaming import forecast as forecast_stream

# Made-up texts that CSV readers tend to lose or change.
ODD_TEXTS = ["a\nb", "\r\n", 'say "x"', '"', "back\\slash", "\\", "\\n", "\\\\n", "\\N", "", None, "a,b", " padded ", "\\\n\\"]


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), (' {"a":1} \n', True), ('{"a":1}{"b":2}', False), ('{"a":1} <html>', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}]', False), ("[1]", False), ("{'a':1}", False), ("", False), ("null", False), ('{"a":', False), (None, False)])
def test_only_a_whole_json_object_is_a_document(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(whole_json(F.col("t")))).first()
    assert row[0] is whole


def test_a_late_file_with_an_old_modification_time_is_ingested_once(spark, data_root):
    root = tempfile.mkdtemp(prefix="late-")
    inbox = f"{root}/inbox"
    os.makedirs(inbox)
    body = '{"forecast": {"forecastday": [{"hour": [{"time": "2024-01-01 00:00"}, {"time": "2024-01-01 01:00"}]}]}}'

    def run(name, age_days):
        path = f"{inbox}/{name}.json"
        with open(path, "w") as file:
            file.write(body)
        at = 1_700_000_000 - age_days * 86_400
        os.utime(path, (at, at))
        forecast_stream.ingest_new_files(spark, inbox, f"{root}/out", f"{root}/ckpt", name, trigger="available-now").awaitTermination()
        return spark.read.parquet(f"{root}/out/hourly").count()

    assert [run("new", 0), run("old", 30)] == [1, 2]


def test_landed_lines_keep_their_run_and_may_be_none(spark):
    out = tempfile.mkdtemp(prefix="land-")
    docs = spark.createDataFrame([("{}",)], "doc string")
    files.land_raw_json(docs, f"{out}/a", "0001")
    assert [tuple(r) for r in files.read_landed_json(spark, f"{out}/a").collect()] == [("0001", "{}")]
    files.land_raw_json(docs.limit(0), f"{out}/b", "0001")
    assert files.read_landed_json(spark, f"{out}/b").count() == 0


def test_load_csv_is_read_by_column_name(spark):
    path = f"{tempfile.mkdtemp(prefix='load-')}/x.csv"
    with open(path, "w") as file:
        file.write("load,extra,start,series_id,end\n1.5,z,2019-01-01 00:00:00,LZ1,2019-01-01 01:00:00\n")
    assert tuple(read_load_csv(spark, path).first()) == ("LZ1", "2019-01-01 00:00:00", "2019-01-01 01:00:00", 1.5)


def test_repeated_rows_are_split_like_others_whatever_the_partitions(spark):
    rows = spark.range(3000).selectExpr("id % 2000 as a").union(spark.range(2000).selectExpr("-1L as a"))
    count = lambda df: sorted(map(tuple, scada.random_split(df).groupBy("a", "split").count().collect()))
    assert count(rows) == count(rows.repartition(7))
    shares = {part: n for a, part, n in count(rows) if a == -1}
    assert abs(shares["test"] / 2000 - 0.2) < 0.03
