"""Turbine history (SCADA): labels, features, validation and the random split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.functions.power import clamp_power
from aeolus.operators.frames import cut_lineage
from aeolus.operators.timeseries import clock_micros

SCADA_COLUMNS = ("turbine_id", "date_time", "ot_avg", "wa_c_avg", "wind_speed", "p_avg", "q_avg")

# Model inputs, always assembled by name in this order.
FEATURES = ("day_of_year", "temperature", "wind_angle", "wind_speed")
SCADA_FEATURE_SOURCES = ("ot_avg", "wa_c_avg", "wind_speed")


def drop_unlabelled(history: DataFrame) -> DataFrame:
    """Rows that carry an active-power label; features are not checked."""
    return history.where(F.col("p_avg").isNotNull())


def clamped_power(history: DataFrame) -> DataFrame:
    return history.select("turbine_id", "date_time", "p_avg",
                          clamp_power("p_avg").alias("p_clamped"))


def training_frame(history: DataFrame) -> DataFrame:
    """Named features and the two labels for every labelled reading (NULL features kept)."""
    return drop_unlabelled(history).select(
        "turbine_id", "date_time",
        F.dayofyear("date_time").cast("int").alias("day_of_year"),
        F.col("ot_avg").alias("temperature"),
        F.col("wa_c_avg").alias("wind_angle"),
        F.col("wind_speed"),
        clamp_power("p_avg").alias("label1"),
        F.col("q_avg").alias("label2"))


def complete_rows(frame: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return frame.where(cond)


def feature_array(cols=FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def assembled_features(history: DataFrame) -> DataFrame:
    """Complete training rows with the feature list in fixed order and ``label = label1``."""
    rows = complete_rows(training_frame(history))
    return rows.select("turbine_id", "date_time", feature_array().alias("features"),
                       F.col("label1").alias("label"))


def split_fraction(seed: int, key_cols) -> Column:
    """A number in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, it does not depend on partitioning or task order, so a
    recomputed partition (after a lost executor) lands in the same part.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def numbered_rows(df: DataFrame) -> DataFrame:
    """``df`` with ``_copy``, which numbers equal rows from 1; then no two rows are equal."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies"))


def random_folds(df: DataFrame, folds: int, seed: int = 42, out="fold") -> DataFrame:
    """Deal every row to one of ``folds`` at random under ``seed``, numbered from 0."""
    number = F.floor(split_fraction(seed, [*df.columns, "_copy"]) * folds).cast("int")
    return numbered_rows(df).withColumn(out, number).drop("_copy")


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                 key=None, out="split") -> DataFrame:
    """Label each row 'train' or 'test' at random under ``seed``.

    With ``key`` (a column name or list of names), a row's part depends only
    on the seed and its key.  Without it, equal rows are counted and numbered,
    and each is drawn on its columns and number: a row repeated many times is
    split like any others, and the parts do not depend on partitioning.
    """
    cut = weights[0] / float(sum(weights))
    part = lambda cols: F.when(split_fraction(seed, cols) < cut, "train").otherwise("test")
    if key:
        return df.withColumn(out, part([key] if isinstance(key, str) else list(key)))
    return numbered_rows(df).withColumn(out, part([*df.columns, "_copy"])).drop("_copy")


def split_history(history: DataFrame, seed: int = 42) -> DataFrame:
    """Complete training rows with ``label`` and their part: the one split that every model uses."""
    rows = complete_rows(training_frame(history)).withColumn("label", F.col("label1"))
    return random_split(rows, (0.8, 0.2), seed)


def split_counts(split: DataFrame, col="split") -> DataFrame:
    return split.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def scada_quality(history: DataFrame) -> DataFrame:
    """Per turbine: rows, exact repeats, missing labels, negative power, incomplete features, span.

    Exact repeats are counted from a two-level aggregation: rows grouped by
    all seven columns (NULL equals NULL in grouping), then per turbine.  A
    turbine holding a large share of rows is pre-aggregated in every map task.
    """
    incomplete = F.col("ot_avg").isNull() | F.col("wa_c_avg").isNull() | F.col("wind_speed").isNull()
    per_row = (history.groupBy(*SCADA_COLUMNS)
               .agg(F.count(F.lit(1)).alias("copies")))
    per_turbine = (per_row.groupBy("turbine_id")
                   .agg(F.sum("copies").alias("n_rows"),
                        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
                        F.sum(F.when(F.col("p_avg").isNull(), F.col("copies")).otherwise(0)).alias("n_null_label"),
                        F.sum(F.when(F.col("p_avg") < 0, F.col("copies")).otherwise(0)).alias("n_negative_power"),
                        F.sum(F.when(incomplete, F.col("copies")).otherwise(0)).alias("n_incomplete"),
                        F.min("date_time").alias("first_time"),
                        F.max("date_time").alias("last_time")))
    return per_turbine.select(
        "turbine_id",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("n_rows", "n_repeated", "n_null_label", "n_negative_power", "n_incomplete")],
        "first_time", "last_time")


def power_curve(history: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Empirical power curve per turbine: clamped power per wind-speed bin.

    Rows need a wind speed and a power label.  Bins are ``[k*w, (k+1)*w)``
    labelled by their lower edge.  All statistics are algebraic, so a turbine
    with most of the history is pre-aggregated in every map task.  Mean and
    spread are reported to 6 decimals (a milliwatt), so that the order in
    which partial sums meet cannot change the reported figure.
    """
    rows = history.where(F.col("wind_speed").isNotNull() & F.col("p_avg").isNotNull())
    lower = (F.floor(F.col("wind_speed") / bin_width) * bin_width).alias("wind_bin")
    p = clamp_power("p_avg")
    return (rows.groupBy("turbine_id", lower)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.round(F.avg(p), 6).alias("mean_power"),
                 F.round(F.stddev_pop(p), 6).alias("sd_power"),
                 F.min(p).alias("min_power"),
                 F.max(p).alias("max_power")))


def turbine_performance(history: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Per turbine and month: mean power, and what the whole fleet delivers at the same wind speeds.

    Readings need a wind speed and a power label, and repeats count once.  They are summed per
    turbine, month and wind-speed step before the fleet's mean of each step is joined, so a
    common wind speed is no hot key.
    """
    readings = (history.where(F.col("wind_speed").isNotNull() & F.col("p_avg").isNotNull())
                .select("turbine_id", "date_time", "wind_speed", "p_avg").distinct())
    step = F.floor(F.col("wind_speed") / bin_width)
    sums = cut_lineage(readings.groupBy("turbine_id", F.trunc(F.col("date_time").cast("date"), "month").alias("month"), step.alias("step"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum(clamp_power("p_avg")).alias("power")))
    fleet = sums.groupBy("step").agg((F.sum("power") / F.sum("n")).alias("fleet_power"))
    per_month = (sums.join(fleet, "step").groupBy("turbine_id", "month")
                 .agg(F.sum("n").alias("n_readings"), (F.sum("power") / F.sum("n")).alias("mean_power"),
                      (F.sum(F.col("n") * F.col("fleet_power")) / F.sum("n")).alias("expected_power")))
    return per_month.withColumn("performance", F.when(F.col("expected_power") != 0, F.col("mean_power") / F.col("expected_power")))


def turbine_energy(history: DataFrame, longest_minutes: int = 10) -> DataFrame:
    """Energy and measured hours per turbine and calendar day.

    A reading's power holds until the turbine's next reading, but for ``longest_minutes`` at
    most; of several readings at one time the largest power counts.  Each turbine's readings
    are ordered within an hour; those of the hour's first minutes also stand at the end of the
    hour before, so no turbine is ever sorted in one task.
    """
    if not 0 < longest_minutes <= 60:
        raise ValueError("longest_minutes must lie between 1 and 60")
    longest = longest_minutes * 60_000_000
    at = clock_micros("date_time")
    readings = (history.where("p_avg IS NOT NULL").groupBy("turbine_id", at.alias("at")).agg(F.max("p_avg").alias("p_avg"))
                .select("turbine_id", "at", clamp_power("p_avg").alias("power")))
    hour, day = 3_600_000_000, 86_400_000_000
    own = F.floor(F.col("at") / hour)
    placed = readings.select("*", F.explode(F.array_distinct(F.array(own, F.floor((F.col("at") - longest) / hour)))).alias("hour"))
    after = F.lead("at").over(Window.partitionBy("turbine_id", "hour").orderBy("at"))
    held = (placed.withColumn("end", F.least(F.coalesce(after, F.col("at") + longest), F.col("at") + longest))
            .where(F.col("hour") == own))
    first, last = F.floor(F.col("at") / day), F.floor((F.col("end") - 1) / day)  # a stretch over midnight counts on both days
    parts = held.select("turbine_id", "power", "at", "end", F.explode(F.sequence(first, last)).alias("day"))
    hours = (F.least(F.col("end"), (F.col("day") + 1) * day) - F.greatest(F.col("at"), F.col("day") * day)) / hour
    return (parts.select("turbine_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "power", hours.alias("hours"))
            .groupBy("turbine_id", "day").agg(F.sum("hours").alias("measured_hours"), F.sum(F.col("power") * F.col("hours")).alias("energy_kwh")))
