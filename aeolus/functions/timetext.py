"""Strict parsing of time text into zone-less timestamps.

Spark's casts accept many layouts (single-digit fields, missing parts); the
jobs here accept only the layouts below and turn anything else into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation time text: a date, optionally a space or 'T' and HH:MM or
# HH:MM:SS, optionally a UTC offset (or Z) that is ignored, so the local
# clock time written is what counts.  Surrounding spaces are ignored.
OBSERVATION_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)

# Load reading start and end: exactly 'YYYY-MM-DD HH:MM:SS'.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_observation_time(text) -> Column:
    """Local ``TIMESTAMP_NTZ`` of observation time text, NULL when it does not parse.

    Impossible dates and times (February 30, hour 25) give NULL because the
    normalised text goes through ``try_cast``.
    """
    t = F.trim(_as_col(text))
    ok = t.rlike(OBSERVATION_TIME_PATTERN)
    # Text of that pattern has each part at a fixed place, which is faster to cut out than to match again.
    local = F.concat(t.substr(1, 10), F.lit(" "),
                     F.when(F.length(t) == 10, F.lit("00:00")).otherwise(t.substr(12, 5)),
                     F.when(t.substr(17, 1) == ":", t.substr(17, 3)).otherwise(F.lit(":00")))
    return F.when(ok, local.try_cast("timestamp_ntz"))


def day_of_year(text) -> Column:
    """Day of year, 1 to 366, of observation time text; NULL when it does not parse."""
    return F.dayofyear(parse_observation_time(text)).cast("int")


def observation_date(text) -> Column:
    return parse_observation_time(text).cast("date")


def parse_reading_time(text) -> Column:
    """``TIMESTAMP_NTZ`` of text that is exactly 'YYYY-MM-DD HH:MM:SS' and a real instant."""
    t = _as_col(text)
    return F.when(t.rlike(READING_TIME_PATTERN), t.try_cast("timestamp_ntz"))
