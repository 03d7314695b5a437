"""Load-forecasting jobs over electricity-load readings (``load_readings``).

The chain: readings -> valid starts -> train/test split by time -> hourly
sums per split, gap-filled -> per-series scaler from train hours -> z-scores
-> 24-hour lag windows -> per-series next-hour model -> predictions in MW.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.ml import day_ahead
from aeolus.ml import load_forecaster as lf
from aeolus.operators import timeseries as ts
from aeolus.operators.frames import cut_lineage
from aeolus.operators.load_repair import repaired_hours
from aeolus.plans.sqltext import reading_time_sql
from aeolus.session import scratch_dir
from aeolus.sources import load_csv
from aeolus.sources.tables import read_table

CUTOFF = ts.SPLIT_CUTOFF


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_readings")


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.load_series(ts.typed_readings(_raw(spark, tables_dir)))


def read_load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings of CSV files with a header that have a valid start, typed; invalid starts are set aside."""
    return ts.typed_readings(load_csv.read_load_csv(spark, path))


def load_reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose start text is not a valid 'YYYY-MM-DD HH:MM:SS' instant, unchanged."""
    return ts.reading_rejects(_raw(spark, tables_dir))


def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, start and load of every valid reading."""
    return _series(spark, tables_dir)


def split_by_time(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Each reading labelled 'train' (start before ``cutoff``) or 'test'."""
    return ts.split_by_time(_series(spark, tables_dir), cutoff)


def hourly_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load summed per series and clock hour over hours with readings."""
    return ts.hourly_sum(_series(spark, tables_dir))


def fill_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each series from its first to last reading hour; empty hours 0."""
    return ts.fill_missing_hours(ts.hourly_sum(_series(spark, tables_dir)))


def load_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each series, with estimates where readings are wholly or partly missing."""
    return repaired_hours(_series(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled hours with calendar year and English month abbreviation."""
    filled = ts.fill_missing_hours(ts.hourly_sum(_series(spark, tables_dir)))
    return ts.calendar_parts(filled).drop("n_readings")


def box_stats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of hourly load per series and year."""
    return ts.box_stats(calendar_parts(spark, tables_dir), ["series_id", "year"])


def box_stats_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of hourly load per series and month name, all years pooled."""
    return ts.box_stats(calendar_parts(spark, tables_dir), ["series_id", "month"])


def box_stats_by_year_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate box-plot statistics per series and year (quantile rank error <= 1/accuracy)."""
    return ts.box_stats(calendar_parts(spark, tables_dir), ["series_id", "year"], accuracy=accuracy)


# --- scaled, windowed and modelled series ---------------------------------------------

@dataclass
class LoadModelInputs:
    hours: DataFrame      # series_id, split, hour_start, load_sum, n_readings (gap-filled per split)
    scaler: DataFrame     # series_id, n_hours, mean, scale
    scaled: DataFrame     # series_id, split, hour_start, load_sum, z
    windows: DataFrame    # series_id, split, hour_start, lags, target


def prepare(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
            n_lags: int = 24, persist: bool = False) -> LoadModelInputs:
    """Split, resample, fill, scale and window every series.

    The gap-filled hourly sums feed both the scaler and the z-scores, so they
    are materialised once in the checkpoint folder (a small table next to
    the readings).  With ``persist`` the windows, read several times by
    training and scoring, are kept too (memory, spilling to disk).
    """
    split = ts.split_by_time(_series(spark, tables_dir), cutoff)
    hours = cut_lineage(ts.filled_split_hours(split))
    scaler = ts.fit_scaler(hours.where(F.col("split") == "train"))
    scaled = ts.standardize(hours.drop("n_readings"), scaler)
    windows = ts.lag_windows(scaled, n=n_lags)
    if persist:
        windows = windows.persist(StorageLevel.MEMORY_AND_DISK)
    return LoadModelInputs(hours, scaler, scaled, windows)


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: train hours, their mean and population standard deviation (0 becomes 1)."""
    return prepare(spark, tables_dir).scaler


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split's filled hourly load z-scored with its series' training scaler."""
    return prepare(spark, tables_dir).scaled


def destandardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores returned to MW with the same series' scaler (round trip of standardize)."""
    p = prepare(spark, tables_dir)
    back = ts.destandardize(p.scaled, p.scaler, cols=("z",))
    return back.select("series_id", "split", "hour_start", F.col("z").alias("load"))


def lag_windows(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    """Each hour paired with its previous ``n`` z-scores within series and split."""
    return prepare(spark, tables_dir, n_lags=n).windows


def validation_tail(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Train windows with role 'fit' (first 90% in time) or 'validate' (the rest)."""
    train = prepare(spark, tables_dir).windows.where(F.col("split") == "train")
    return ts.validation_tail(train, fraction=fraction).select("series_id", "hour_start", "role")


@dataclass
class TrainedForecaster:
    inputs: LoadModelInputs
    roles: DataFrame       # train windows with role
    rounds: DataFrame      # series_id, iteration, fit_loss, validation_loss, n_fit, n_validate, coef
    models: DataFrame      # series_id, coef


def train_forecaster(spark: SparkSession, tables_dir: str, rounds: int = lf.ROUNDS,
                     fraction: float = 0.1, cutoff: str = CUTOFF) -> TrainedForecaster:
    """Prepare every series, mark the validation tail, and train the per-series models."""
    inputs = prepare(spark, tables_dir, cutoff, persist=True)
    roles = ts.validation_tail(inputs.windows.where(F.col("split") == "train"), fraction=fraction)
    history = lf.train_rounds(roles, rounds).persist(StorageLevel.MEMORY_AND_DISK)
    return TrainedForecaster(inputs, roles, history, lf.final_models(history))


def train_load_forecaster(spark: SparkSession, tables_dir: str, out: str | None = None,
                          rounds: int = lf.ROUNDS) -> DataFrame:
    """Fit each series' next-hour model; report window counts and RMSE on fit and validation.

    Each series' coefficients are saved with its scaler statistics under ``out``.
    """
    t = train_forecaster(spark, tables_dir, rounds)
    out = out or scratch_dir(spark, "load-models")
    (t.models.join(t.inputs.scaler, "series_id")
     .write.mode("overwrite").parquet(f"{out}/models"))
    scored = lf.score_windows(t.roles, spark.read.parquet(f"{out}/models").select("series_id", "coef"))
    return lf.role_errors(scored)


def loss_curve(spark: SparkSession, tables_dir: str, rounds: int = lf.ROUNDS) -> DataFrame:
    """Mean squared error (z units) on fit and validation windows after each training round."""
    t = train_forecaster(spark, tables_dir, rounds)
    return t.rounds.select("series_id", "iteration", "fit_loss", "validation_loss")


def _predictions(t: TrainedForecaster) -> DataFrame:
    """Every window in MW; a series with too little history for a model is predicted at its mean."""
    models = t.inputs.scaler.select("series_id", "mean", "scale").join(t.models, "series_id", "left")

    def mw(c):
        return F.col(c) * F.col("scale") + F.col("mean")

    return lf.score_windows(t.inputs.windows, models).select(
        "series_id", "split", "hour_start", mw("target").alias("actual"),
        F.coalesce(mw("predicted_z"), F.col("mean")).alias("predicted"))


def forecast_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every train and test window predicted one step ahead from observed lags, in MW."""
    return _predictions(train_forecaster(spark, tables_dir))


def _evaluate(predictions: DataFrame, scaler: DataFrame) -> DataFrame:
    test = predictions.where(F.col("split") == "test").join(scaler.select("series_id", "mean"), "series_id")
    err = F.col("predicted") - F.col("actual")
    return (test.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg((F.col("actual") - F.col("mean")) ** 2)).alias("baseline_rmse")))


def load_forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: test RMSE and MAE in MW against predicting the training mean."""
    t = train_forecaster(spark, tables_dir)
    return _evaluate(_predictions(t), t.inputs.scaler)


def _all_hour_sums(spark: SparkSession, tables_dir: str, split_hours: DataFrame,
                   cutoff: str) -> DataFrame:
    """Hourly sums over all readings, for hours that hold readings.

    When the cutoff falls on a clock hour, every hour belongs to one split,
    so the (already materialised) per-split sums are these sums and the
    readings need not be read again; otherwise they are recomputed.
    """
    at = dt.datetime.fromisoformat(str(cutoff))
    if at.minute == 0 and at.second == 0 and at.microsecond == 0:
        return (split_hours.where(F.col("n_readings") > 0)
                .select("series_id", "hour_start", "load_sum", "n_readings"))
    return ts.hourly_sum(_series(spark, tables_dir))


def load_forecast_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                      cutoff: str = CUTOFF, rounds: int = lf.ROUNDS) -> DataFrame:
    """The whole load-forecasting job; returns test-hour predictions per series.

    Writes under ``out``: ``rejects`` (unparseable starts), ``scaler``,
    ``models`` (coefficients with scaler statistics), ``loss_curve``,
    ``predictions`` and ``timeline`` (every hour with actual and, for test
    windows, predicted load).  Later steps read the written tables, which
    also cuts the lineage.
    """
    out = out or scratch_dir(spark, "load-forecast")
    ts.reading_rejects(_raw(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/rejects")
    t = train_forecaster(spark, tables_dir, rounds, cutoff=cutoff)
    t.inputs.scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    t.rounds.write.mode("overwrite").parquet(f"{out}/rounds")
    rounds_df = spark.read.parquet(f"{out}/rounds")
    rounds_df.select("series_id", "iteration", "fit_loss", "validation_loss") \
        .write.mode("overwrite").parquet(f"{out}/loss_curve")
    lf.final_models(rounds_df).join(spark.read.parquet(f"{out}/scaler"), "series_id") \
        .write.mode("overwrite").parquet(f"{out}/models")
    saved = TrainedForecaster(t.inputs, t.roles, rounds_df, spark.read.parquet(f"{out}/models").select("series_id", "coef"))
    _predictions(saved).where(F.col("split") == "test").drop("split").withColumnRenamed("hour_start", "start") \
        .write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    timeline = ts.fill_missing_hours(_all_hour_sums(spark, tables_dir, t.inputs.hours, cutoff))
    ts.align_forecast(timeline, predictions.withColumnRenamed("start", "hour_start")) \
        .write.mode("overwrite").parquet(f"{out}/timeline")
    t.inputs.windows.unpersist()
    t.rounds.unpersist()
    return predictions


def load_day_ahead_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                       first_day: str = CUTOFF[:10]) -> DataFrame:
    """At each midnight from ``first_day`` on, all 24 hours of the coming day for every series, in MW.

    Covers every day that lies on a series' timeline whole, as does the day before it.  Models
    see only days before ``first_day``; a prediction sees only hours before its midnight.  Writes
    ``models`` (weights with scaler statistics) and ``predictions`` under ``out``.
    """
    out = out or scratch_dir(spark, "day-ahead")
    hours = cut_lineage(fill_missing_hours(spark, tables_dir))
    scaler = ts.fit_scaler(hours.where(F.col("hour_start") < F.lit(first_day).cast("timestamp_ntz")))
    rows = day_ahead.forecast_hours(ts.standardize(hours, scaler))
    known = F.col("day") < F.lit(first_day).cast("date")
    scaler.join(day_ahead.train(rows.where(known)), "series_id", "left").write.mode("overwrite").parquet(f"{out}/models")
    models = spark.read.parquet(f"{out}/models").select("series_id", "mean", "scale", "weights")

    def mw(c):
        return (F.col(c) * F.col("scale") + F.col("mean")).alias(c)

    hour_start = ts.hour_start_of(ts.hour_index(F.col("day").cast("timestamp_ntz")) + F.col("hour"))
    predicted = day_ahead.predict(rows.where(~known), models).select("series_id", hour_start.alias("hour_start"), mw("predicted"))
    # Actual loads come from the timeline itself, not back from z-scores.
    (predicted.join(hours.select("series_id", "hour_start", F.col("load_sum").alias("actual")), ["series_id", "hour_start"])
     .select("series_id", "hour_start", "actual", "predicted").write.mode("overwrite").parquet(f"{out}/predictions"))
    return spark.read.parquet(f"{out}/predictions")


# --- equivalent SQL statements -------------------------------------------------------

_START = reading_time_sql("start")
_END = reading_time_sql('"end"')

LOAD_CTE = f"""
typed_readings AS (
  SELECT series_id, {_START} AS start, {_END} AS "end", load FROM load_readings
  WHERE {_START} IS NOT NULL
),
split_readings AS (
  SELECT *, CASE WHEN start < TIMESTAMP '{CUTOFF}' THEN 'train' ELSE 'test' END AS split FROM typed_readings
),
hour_sums AS (
  SELECT series_id, date_trunc('hour', start) AS hour_start,
    coalesce(sum(load), 0.0) AS load_sum, count(*) AS n_readings
  FROM typed_readings GROUP BY ALL
),
hour_grid AS (
  SELECT series_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM hour_sums GROUP BY series_id
),
filled_hours AS (
  SELECT g.series_id, g.hour_start, coalesce(h.load_sum, 0.0) AS load_sum,
    CAST(coalesce(h.n_readings, 0) AS BIGINT) AS n_readings
  FROM hour_grid g LEFT JOIN hour_sums h USING (series_id, hour_start)
),
calendar_hours AS (
  SELECT series_id, hour_start, load_sum, CAST(year(hour_start) AS INTEGER) AS year,
    strftime(hour_start, '%b') AS month
  FROM filled_hours
),
split_sums AS (
  SELECT series_id, split, date_trunc('hour', start) AS hour_start, coalesce(sum(load), 0.0) AS load_sum
  FROM split_readings GROUP BY ALL
),
split_grid AS (
  SELECT series_id, split,
    unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM split_sums GROUP BY series_id, split
),
split_hours AS (
  SELECT g.series_id, g.split, g.hour_start, coalesce(s.load_sum, 0.0) AS load_sum
  FROM split_grid g LEFT JOIN split_sums s USING (series_id, split, hour_start)
),
scaler AS (
  SELECT series_id, count(*) AS n_hours, avg(load_sum) AS mean,
    CASE WHEN stddev_pop(load_sum) = 0 THEN 1.0 ELSE stddev_pop(load_sum) END AS scale
  FROM split_hours WHERE split = 'train' GROUP BY series_id
),
scaled AS (
  SELECT h.series_id, h.split, h.hour_start, h.load_sum, (h.load_sum - s.mean) / s.scale AS z
  FROM split_hours h JOIN scaler s USING (series_id)
)"""


def with_load_cte(body: str) -> str:
    return f"WITH {LOAD_CTE}\n{body}"


READ_LOAD_CSV_SQL = with_load_cte('SELECT series_id, start, "end", load FROM typed_readings')

LOAD_READING_REJECTS_SQL = f"""SELECT series_id, start, "end", load FROM load_readings
WHERE {_START} IS NULL"""

LOAD_SERIES_SQL = with_load_cte("SELECT series_id, start, load FROM typed_readings")

SPLIT_BY_TIME_SQL = with_load_cte("SELECT series_id, start, load, split FROM split_readings")

HOURLY_SUM_SQL = with_load_cte("SELECT series_id, hour_start, load_sum, n_readings FROM hour_sums")

FILL_MISSING_HOURS_SQL = with_load_cte("SELECT * FROM filled_hours")

# All rows; estimated loads are left NULL.
LOAD_HISTORY_REPAIR_SQL = with_load_cte("""
, counted AS (
  SELECT series_id, date_trunc('hour', start) AS hour_start, count(*) AS n, sum(load) AS total
  FROM (SELECT series_id, start, max(load) AS load FROM typed_readings WHERE load IS NOT NULL GROUP BY ALL) GROUP BY ALL
),
full_counts AS (
  SELECT series_id, n AS full_count FROM (SELECT series_id, n, count(*) AS hours FROM counted GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY hours DESC, n DESC) = 1
),
counted_grid AS (
  SELECT series_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted GROUP BY series_id
)
SELECT g.series_id, g.hour_start, coalesce(c.n, 0) AS n_readings, coalesce(c.n, 0) < f.full_count AS estimated,
  CASE WHEN c.n >= f.full_count THEN c.total END AS load_sum
FROM counted_grid g JOIN full_counts f USING (series_id) LEFT JOIN counted c USING (series_id, hour_start)""").replace(")\n\n, counted AS", "),\ncounted AS")

CALENDAR_PARTS_SQL = with_load_cte("SELECT * FROM calendar_hours")


def _box_sql(group: str) -> str:
    return with_load_cte(f"""
, box AS (
  SELECT series_id, {group}, count(*) AS n, quantile_cont(load_sum, [0.25, 0.5, 0.75]) AS q
  FROM calendar_hours GROUP BY series_id, {group}
),
fences AS (
  SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS lo, q[3] + 1.5 * (q[3] - q[1]) AS hi FROM box
)
SELECT f.series_id, f.{group}, f.n, f.q[1] AS q1, f.q[2] AS median, f.q[3] AS q3,
  min(c.load_sum) FILTER (WHERE c.load_sum >= f.lo) AS lower_whisker,
  max(c.load_sum) FILTER (WHERE c.load_sum <= f.hi) AS upper_whisker,
  count(*) FILTER (WHERE c.load_sum < f.lo OR c.load_sum > f.hi) AS n_outliers
FROM fences f JOIN calendar_hours c USING (series_id, {group})
GROUP BY f.series_id, f.{group}, f.n, f.q""").replace(")\n\n, box AS", "),\nbox AS")


BOX_STATS_BY_YEAR_SQL = _box_sql("year")
BOX_STATS_BY_MONTH_SQL = _box_sql("month")

FIT_SCALER_SQL = with_load_cte("SELECT series_id, n_hours, mean, scale FROM scaler")

STANDARDIZE_SQL = with_load_cte("SELECT * FROM scaled")

DESTANDARDIZE_SQL = with_load_cte("""SELECT c.series_id, c.split, c.hour_start, c.z * s.scale + s.mean AS load
FROM scaled c JOIN scaler s USING (series_id)""")

_LAGS = ", ".join(f"lag(z, {k}) OVER w" for k in range(24, 0, -1))

LAG_WINDOWS_SQL = with_load_cte(f"""SELECT series_id, split, hour_start, lags, target FROM (
  SELECT series_id, split, hour_start, z AS target, [{_LAGS}] AS lags,
    lag(hour_start, 24) OVER w AS h24
  FROM scaled
  WINDOW w AS (PARTITION BY series_id, split ORDER BY hour_start)
) WHERE h24 = hour_start - INTERVAL 24 HOUR""")

VALIDATION_TAIL_SQL = with_load_cte(f"""SELECT series_id, hour_start,
  CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY hour_start)
            <= floor(count(*) OVER (PARTITION BY series_id) * (1 - 0.1)) THEN 'fit' ELSE 'validate' END AS role
FROM (
  SELECT series_id, hour_start, lag(hour_start, 24) OVER w AS h24 FROM scaled WHERE split = 'train'
  WINDOW w AS (PARTITION BY series_id, split ORDER BY hour_start)
) WHERE h24 = hour_start - INTERVAL 24 HOUR""")
