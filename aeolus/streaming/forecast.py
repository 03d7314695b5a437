"""Incremental forecast ETL: each newly landed file goes into exactly one run's extracts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeolus.operators import forecast as ops
from aeolus.operators.frames import cut_lineage
from aeolus.sources import files
from aeolus.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER, EVERY_AGE

# In how many tasks Spark looks up a batch's files; by default each file has its own, which reports to the driver.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

EXTRACTS = {"wind": ("time string, wind_kph double, wind_degree int, temp_c double", ops.wind_hours),
            "heat": ("time string, windchill_c double, heatindex_c double, feelslike_c double", ops.heat_hours)}


def landed_files_stream(spark: SparkSession, inbox: str, key_root: str | None = None,
                        archive_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Newly landed files under ``inbox`` as a listing stream, oldest first.

    With ``archive_dir``, consumed files are moved out of the inbox once their
    batch commits; the checkpoint, not the move, guarantees that each file is
    read once.
    """
    reader = (spark.readStream.format("binaryFile").schema(files.BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("latestFirst", "false")
              .option("maxFileAge", EVERY_AGE))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return files.listing_from_binary_files(reader.load(inbox), key_root)


def _run_of_batch(spark: SparkSession, out: str, number: int, run_id: str) -> str:
    """The run that began the batch: ``run_id``, unless an earlier run began it and failed."""
    path = f"{out}/runs/batch={number}"
    try:
        begun = spark.read.schema("run_id string").json(path).take(1)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        begun = []
    if begun:
        return begun[0].run_id
    spark.createDataFrame([(run_id,)], "run_id string").coalesce(1).write.mode("overwrite").json(path)
    return run_id


def write_batch(listing: DataFrame, out: str, part: str) -> None:
    """Extract the files of ``listing`` into the folder ``part`` of every output, replacing a failed attempt.

    The bodies are parsed once.  The wind and heat extracts are projected from the hourly rows as written.
    """
    spark, docs = listing.sparkSession, cut_lineage(ops.checked_documents(listing))
    ops.flatten_documents(docs.where("d IS NOT NULL"), drop_last=True).write.mode("overwrite").parquet(f"{out}/hourly/{part}")
    hourly = spark.read.parquet(f"{out}/hourly/{part}")
    for name, (_, project) in EXTRACTS.items():
        files.replace_extract(project(hourly, keep=()), f"{out}/{name}/{part}")
    docs.where("d IS NULL").select("path").write.mode("overwrite").parquet(f"{out}/rejects/{part}")


def ingest_new_files(spark: SparkSession, inbox: str, out: str, checkpoint: str, run_id: str,
                     key_root: str | None = None, archive_dir: str | None = None,
                     trigger: str = DEFAULT_TRIGGER,
                     max_files: int | None = None) -> StreamingQuery:
    """Extract the files that landed since the last run, under ``run_id=<run_id>``.

    ``out`` gets ``hourly`` (Parquet, trimmed hourly rows), ``wind`` and ``heat`` (CSV with named
    headers), ``rejects`` (paths of '.json' files that are not one valid JSON object) and
    ``runs`` (which run took which batch).  The checkpoint ties every file to one batch; a batch
    that failed part-way is repeated by the next run, in its old place.  A run without new files
    writes nothing.  The session's ``LISTING_TASKS`` is set to the number of cores.
    """
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))  # read at every batch

    def write(listing: DataFrame, number: int) -> None:
        write_batch(listing, out, f"run_id={_run_of_batch(spark, out, number, run_id)}/batch={number}")

    writer = (landed_files_stream(spark, inbox, key_root, archive_dir, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint).queryName("forecast_extracts"))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def read_extracts(spark: SparkSession, out: str) -> DataFrame:
    """All runs' extracts in one table: ``run_id``, ``extract`` ('wind' or 'heat'), and the columns of both."""
    wind, heat = (files.read_extract(spark, f"{out}/{name}", schema).withColumn("extract", F.lit(name))
                  for name, (schema, _) in EXTRACTS.items())
    both = wind.unionByName(heat, allowMissingColumns=True)
    return both.select("run_id", "extract", *dict.fromkeys((*ops.WIND_COLUMNS, *ops.HEAT_COLUMNS)))
