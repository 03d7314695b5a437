"""Hourly load series: typing, splitting, resampling, gap filling, summaries, scaling, windows.

Every function takes ``keys`` (default ``("series_id",)``) so many series run
side by side.  Clock hours are computed on zone-less timestamps by integer
hour arithmetic, so no session time zone or daylight-saving change can move
a reading into another hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.timetext import parse_reading_time
from aeolus.operators.frames import cut_lineage

KEYS = ("series_id",)
SPLIT_CUTOFF = "2019-05-31 00:00:00"
_EPOCH_DAY = "1970-01-01"
GRID_BLOCK = 4096  # hours of a series that are made together


def hour_index(ts="hour_start") -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and the hour of day, which are zone-free for
    ``TIMESTAMP_NTZ``; interval arithmetic would consult the session zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(c.cast("date"), F.lit(_EPOCH_DAY).cast("date")).cast("long")
    return days * 24 + F.hour(c).cast("long")


def clock_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, by the clock and free of any zone."""
    seconds = F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000
    return hour_index(ts) * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000 + seconds.cast("bigint")


def hour_start_of(index: Column) -> Column:
    """Zone-less start of the hour with the given index."""
    day = F.date_add(F.lit(_EPOCH_DAY).cast("date"), F.floor(index / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.pmod(index, F.lit(24)).cast("int"), F.lit(0), F.lit(0))


# --- reading and typing -----------------------------------------------------

def typed_readings(raw: DataFrame) -> DataFrame:
    """Readings with a valid start, typed: start and end as timestamps, load kept (NULL too)."""
    start = parse_reading_time("start")
    return (raw.where(start.isNotNull())
            .select("series_id", start.alias("start"),
                    parse_reading_time("end").alias("end"), F.col("load").cast("double")))


def reading_rejects(raw: DataFrame) -> DataFrame:
    """Readings whose start is not exactly 'YYYY-MM-DD HH:MM:SS' naming a real instant."""
    return raw.where(parse_reading_time("start").isNull()).select("series_id", "start", "end", "load")


def load_series(typed: DataFrame) -> DataFrame:
    """Series, start and load; a reading belongs wholly to the hour of its start."""
    return typed.select("series_id", "start", "load")


def split_by_time(series: DataFrame, cutoff: str | dt.datetime = SPLIT_CUTOFF,
                  col="start") -> DataFrame:
    """'train' when the start is before ``cutoff`` (times compared, not text), else 'test'."""
    bound = F.lit(str(cutoff)).cast("timestamp_ntz")
    return series.withColumn("split", F.when(F.col(col) < bound, "train").otherwise("test"))


# --- resampling ---------------------------------------------------------------

def hourly_sum(readings: DataFrame, keys=KEYS) -> DataFrame:
    """Load summed per key and clock hour over hours holding at least one reading.

    NULL loads count 0 towards ``load_sum`` but are counted in ``n_readings``.
    The aggregation is partial before the shuffle, so a hot series costs one
    row per hour per map task.
    """
    keys = list(keys)
    return (readings.groupBy(*keys, hour_index(F.col("start")).alias("_h"))
            .agg(F.coalesce(F.sum("load"), F.lit(0.0)).alias("load_sum"),
                 F.count(F.lit(1)).alias("n_readings"))
            .select(*keys, hour_start_of(F.col("_h")).alias("hour_start"), "load_sum", "n_readings"))


def fill_missing_hours(hourly: DataFrame, keys=KEYS, fill: float = 0.0) -> DataFrame:
    """Every hour from each key's first to last hour; missing hours get ``fill`` and 0 readings.

    The hour grid is generated from the per-key bounds (one small row per
    key) and left-joined to the sums on key and hour, which spreads evenly
    over the shuffle however long a series is.  Blocks of hours are dealt out
    before they are expanded, so one reading dated centuries off costs no task
    more than its share.
    """
    keys = list(keys)
    hourly = cut_lineage(hourly)  # small beside the readings, and needed for the bounds and for the join
    h = hour_index(F.col("hour_start"))
    bounds = hourly.groupBy(*keys).agg(F.min(h).alias("_lo"), F.max(h).alias("_hi"))
    blocks = (bounds.select(*keys, "_hi", F.explode(F.sequence("_lo", "_hi", F.lit(GRID_BLOCK).cast("bigint"))).alias("_lo"))
              .repartition(*keys, "_lo"))
    end = F.least(F.col("_hi"), F.col("_lo") + GRID_BLOCK - 1)
    grid = (blocks.select(*keys, F.explode(F.sequence(F.col("_lo"), end)).alias("_h"))
            .select(*keys, hour_start_of(F.col("_h")).alias("hour_start")))
    return (grid.join(hourly, [*keys, "hour_start"], "left")
            .select(*keys, "hour_start",
                    F.coalesce("load_sum", F.lit(float(fill))).alias("load_sum"),
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings")))


def filled_split_hours(split_readings: DataFrame, keys=KEYS) -> DataFrame:
    """Hourly sums per key and split, each split filled from its own first to last hour."""
    k = [*keys, "split"]
    return fill_missing_hours(hourly_sum(split_readings, k), k)


def calendar_parts(filled: DataFrame, col="hour_start") -> DataFrame:
    """Add the calendar year and the English three-letter month name ('Jan' .. 'Dec')."""
    return (filled.withColumn("year", F.year(col).cast("int"))
            .withColumn("month", F.date_format(col, "MMM")))


# --- box-plot statistics -------------------------------------------------------

def box_stats(values: DataFrame, group_cols, value_col="load_sum",
              accuracy: int | None = None) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier count per group.

    Exact quartiles interpolate linearly at position p*(n-1), as pandas and
    seaborn do; ``accuracy`` switches to ``percentile_approx`` (rank error at
    most 1/accuracy) for groups too large for exact quantiles.  The per-group
    statistics (one row per group) are joined back to the values for the
    whisker pass, so no group is ever collected into one row.
    """
    group_cols = list(group_cols)
    # The values feed two passes (quartiles, then whiskers); materialise them once.
    values = cut_lineage(values.select(*group_cols, value_col))
    ps = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    v = F.col(value_col)
    q = (F.percentile_approx(v, ps, accuracy) if accuracy else F.percentile(v, ps))
    stats = (values.groupBy(*group_cols)
             .agg(F.count(v).alias("n"), q.alias("_q"))
             .select(*group_cols, "n",
                     F.col("_q")[0].cast("double").alias("q1"),
                     F.col("_q")[1].cast("double").alias("median"),
                     F.col("_q")[2].cast("double").alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(*group_cols, (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi"))
    whiskers = (values.select(*group_cols, v.alias("_v")).join(fences, group_cols)
                .groupBy(*group_cols)
                .agg(F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
                     F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), 1))
                     .alias("n_outliers")))
    return (stats.join(whiskers, group_cols)
            .select(*group_cols, F.col("n").cast("bigint"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint")))


# --- scaling -----------------------------------------------------------------------

def fit_scaler(train_hours: DataFrame, keys=KEYS, value_col="load_sum") -> DataFrame:
    """Mean and population standard deviation per key; a zero deviation becomes 1."""
    sd = F.stddev_pop(value_col)
    return (train_hours.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg(value_col).alias("mean"),
                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")))


def standardize(hours: DataFrame, scaler: DataFrame, keys=KEYS, value_col="load_sum",
                out="z") -> DataFrame:
    """z = (value - mean) / scale with each key's scaler row; keys without one drop out."""
    keys = list(keys)
    return (hours.join(scaler.select(*keys, "mean", "scale"), keys)
            .withColumn(out, (F.col(value_col) - F.col("mean")) / F.col("scale"))
            .drop("mean", "scale"))


def destandardize(df: DataFrame, scaler: DataFrame, cols=("z",), keys=KEYS,
                  suffix: str | None = None) -> DataFrame:
    """Return z-scored columns to load units: z * scale + mean."""
    keys = list(keys)
    out = df.join(scaler.select(*keys, F.col("mean").alias("_mean"), F.col("scale").alias("_scale")), keys)
    for c in cols:
        name = c if suffix is None else f"{c}{suffix}"
        out = out.withColumn(name, F.col(c) * F.col("_scale") + F.col("_mean"))
    return out.drop("_mean", "_scale")


# --- windows --------------------------------------------------------------------------

def lag_windows(hours: DataFrame, keys=(*KEYS, "split"), n: int = 24, value_col="z",
                bucket_hours: int = 4096) -> DataFrame:
    """Pair each hour with the ``n`` hours before it (oldest first) within its key.

    A key's hours are cut into buckets of ``bucket_hours``; the last ``n`` rows
    of each bucket are copied into the next one, the window runs per bucket,
    and the copies are dropped.  This equals one window over the whole key but
    spreads a long series over many tasks.  An hour is kept only when all ``n``
    previous hours are present.
    """
    if bucket_hours <= n:
        raise ValueError("bucket_hours must exceed the window length")
    keys = list(keys)
    h = hour_index(F.col("hour_start"))
    base = hours.select(*keys, "hour_start", F.col(value_col).alias("_v"), h.alias("_h"))
    bucket = F.floor(F.col("_h") / bucket_hours)
    placements = F.filter(
        F.array(F.struct(bucket.alias("b"), F.lit(False).alias("copy")),
                F.when(F.pmod(F.col("_h"), F.lit(bucket_hours)) >= bucket_hours - n,
                       F.struct((bucket + 1).alias("b"), F.lit(True).alias("copy")))),
        lambda p: p.isNotNull())
    placed = base.select("*", F.explode(placements).alias("_p"))
    w = (Window.partitionBy(*keys, F.col("_p.b")).orderBy("_h").rowsBetween(-n, -1))
    windowed = placed.select(*keys, "hour_start", "_h", "_v", F.col("_p.copy").alias("_copy"),
                             F.collect_list("_v").over(w).alias("lags"),
                             F.min("_h").over(w).alias("_oldest"))
    return (windowed.where(~F.col("_copy") & (F.size("lags") == n)
                           & (F.col("_oldest") == F.col("_h") - n))
            .select(*keys, "hour_start", "lags", F.col("_v").alias("target")))


def validation_tail(train_windows: DataFrame, keys=KEYS, fraction: float = 0.1) -> DataFrame:
    """Role 'fit' for the first floor(n * (1 - fraction)) windows of each key in time order, else 'validate'.

    Windows come from gap-filled hours, so a key's windows are consecutive
    hours and a window's rank is its hour distance from the key's first one;
    only one small row per key (count and first hour) is joined back.
    """
    keys = list(keys)
    h = hour_index(F.col("hour_start"))
    sizes = (train_windows.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("hour_start").alias("_first")))
    fit_count = F.floor(F.col("_n") * (1.0 - fraction))
    pos = h - hour_index(F.col("_first"))
    return (train_windows.join(sizes, keys)
            .withColumn("role", F.when(pos < fit_count, "fit").otherwise("validate"))
            .drop("_n", "_first"))


# --- timeline -------------------------------------------------------------------------

def align_forecast(timeline: DataFrame, predicted: DataFrame, keys=KEYS,
                   actual_col="load_sum", predicted_col="predicted") -> DataFrame:
    """Predictions placed on each key's full hourly timeline; NULL where none exists."""
    keys = list(keys)
    return (timeline.select(*keys, "hour_start", F.col(actual_col).alias("actual"))
            .join(predicted.select(*keys, "hour_start", F.col(predicted_col).alias("predicted")),
                  [*keys, "hour_start"], "left"))


def slice_timeline(aligned: DataFrame, start: int = 48000, stop: int = 48500,
                   keys=KEYS) -> DataFrame:
    """Rows at hour positions ``start <= position < stop`` of each key's timeline (0-based).

    The timeline is gap-filled, so a row's position is its hour distance from
    the key's first hour; the range filter then needs no sort of the series.
    """
    keys = list(keys)
    first = aligned.groupBy(*keys).agg(F.min("hour_start").alias("_first"))
    pos = hour_index(F.col("hour_start")) - hour_index(F.col("_first"))
    return (aligned.join(first, keys)
            .withColumn("position", pos.cast("bigint"))
            .where((F.col("position") >= start) & (F.col("position") < stop))
            .select(*keys, "position", "hour_start", "actual", "predicted"))
