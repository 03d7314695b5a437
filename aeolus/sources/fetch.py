"""Fetching forecasts from an external weather service, one request per location.

The transport is injected: a callable ``transport(location) -> bytes`` that
raises on failure.  Requests run on executors, spread over ``partitions``
tasks; a task retry may repeat a request, so responses are landed
(``sources.files.land_raw_json``) before anything reuses them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.operators.forecast import decode_responses
from aeolus.sources.files import land_raw_json

RESPONSE_SCHEMA = "location string, body binary, error string, attempts int"
# Bytes of responses that a task gathers before it hands them on.
MOST_HELD = 8 << 20


def _fetcher(transport: Callable[[str], bytes], retries: int, wait: float):
    def fetch(batches):
        import time

        import pandas as pd
        frame = lambda rows: pd.DataFrame(rows, columns=["location", "body", "error", "attempts"])
        for pdf in batches:
            out, held = [], 0
            for location in pdf["location"]:
                body, error, attempts = None, None, 0
                while attempts <= retries:
                    if attempts:
                        time.sleep(wait * 2 ** (attempts - 1))
                    attempts += 1
                    try:
                        body, error = transport(location), None
                        break
                    except Exception as exc:  # every failure is retried, then reported
                        error = f"{type(exc).__name__}: {exc}"
                out.append((location, body, error, attempts))
                held += len(body or b"")
                if held >= MOST_HELD:
                    yield frame(out)
                    out, held = [], 0
            yield frame(out)
    return fetch


def fetch_forecasts(locations: DataFrame, transport: Callable[[str], bytes], retries: int = 3,
                    partitions: int | None = None, wait: float = 1.0) -> DataFrame:
    """One row per row of ``locations``: the response body, or NULL and the last error after ``retries`` retries.

    The first retry comes after ``wait`` seconds, each further one after twice as long.
    """
    df = locations.select("location")
    if partitions:
        df = df.repartition(partitions)
    return df.mapInPandas(_fetcher(transport, retries, wait), RESPONSE_SCHEMA)


def fetch_and_land(locations: DataFrame, transport: Callable[[str], bytes], out: str,
                   run_id: str, retries: int = 3, partitions: int | None = None, wait: float = 1.0) -> DataFrame:
    """Fetch a forecast for each row of ``locations`` and land the valid bodies as raw JSON lines.

    Responses are written once, to ``out/responses/run_id=<run_id>`` (Parquet:
    location, body, error, attempts), before anything else reads them, so a
    retried task cannot make the landed documents disagree with what was
    fetched.  Valid UTF-8 JSON objects are then landed one per line under
    ``out/landed``; failed fetches and invalid bodies stay in the responses
    table.  Returns the responses with a ``valid`` flag, one row per request.
    """
    spark = locations.sparkSession
    part = f"{out}/responses/run_id={run_id}"
    fetch_forecasts(locations, transport, retries, partitions, wait).write.mode("append").parquet(part)
    responses = decode_responses(spark.read.parquet(part), "body", ("location", "body", "error", "attempts"))
    land_raw_json(responses.where(F.col("valid")), f"{out}/landed", run_id)
    return responses.drop("doc").withColumn("valid", F.coalesce("valid", F.lit(False)))
