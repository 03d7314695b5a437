"""Day-ahead load: all 24 hours of a day predicted at once from what is known at its midnight.

One small linear model per series weighs the same hour of the day before and of a week
before with the levels of both days.  Its weights are drawn towards the plain mean of the two
hours, so a series with days or only hours of history is predicted sensibly too.  Training
sums products of features per series, so no series is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights before any training: same hour a day and a week before, means of both days, last hour, constant.
PRIOR = (0.5, 0.5, 0.0, 0.0, 0.0, 0.0)
PRIOR_HOURS = 24.0  # training hours that the prior weighs as much as
_PAIRS = list(combinations_with_replacement(range(len(PRIOR)), 2))


def complete_days(hours: DataFrame, value: str) -> DataFrame:
    """``series_id, day, loads`` of every calendar day whose 24 hours are all in ``hours``."""
    loads = F.sort_array(F.collect_list(F.struct("hour_start", value)))  # 24 at most
    return (hours.groupBy("series_id", F.col("hour_start").cast("date").alias("day"))
            .agg(F.transform(loads, lambda x: x[value]).alias("loads")).where(F.size("loads") == 24))


def forecast_hours(hours: DataFrame, value: str = "z") -> DataFrame:
    """``series_id, day, hour, actual, x`` for every hour of a day that follows a complete day.

    ``x`` holds the features, all from before the day's midnight.  Where the day a week
    before is not complete, the day before stands in for it.
    """
    days = complete_days(hours, value)

    def earlier(n: int, name: str) -> DataFrame:
        return days.select("series_id", F.date_add("day", n).alias("day"), F.col("loads").alias(name))

    pairs = days.join(earlier(1, "before"), ["series_id", "day"]).join(earlier(7, "week"), ["series_id", "day"], "left")
    pairs = pairs.withColumn("week", F.coalesce("week", "before"))

    def mean(loads: str) -> Column:
        return F.aggregate(loads, F.lit(0.0), lambda total, x: total + x) / 24

    pairs = pairs.withColumns({"before_mean": mean("before"), "week_mean": mean("week")})
    each = pairs.select("series_id", "day", "before", "week", "before_mean", "week_mean", F.posexplode("loads").alias("hour", "actual"))
    return each.select("series_id", "day", "hour", "actual", F.array(
        F.get("before", F.col("hour")), F.get("week", F.col("hour")), "before_mean", "week_mean", F.get("before", F.lit(23)), F.lit(1.0)).alias("x"))


def _dot(x: str, weights: Column) -> Column:
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def train(rows: DataFrame) -> DataFrame:
    """``series_id, weights`` from the rows of ``forecast_hours`` before the test period."""
    x = [F.get("x", F.lit(i)) for i in range(len(PRIOR))]
    rest = F.col("actual") - _dot("x", F.array(*map(F.lit, PRIOR)))
    sums = rows.groupBy("series_id").agg(F.array(*[F.sum(x[i] * x[j]) for i, j in _PAIRS]).alias("products"),
                                         F.array(*[F.sum(v * rest) for v in x]).alias("moments"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = []
            for products, moments in zip(batch["products"], batch["moments"]):
                gram = np.diag(np.full(len(PRIOR), PRIOR_HOURS))
                for (i, j), total in zip(_PAIRS, products):
                    gram[i, j] += total
                    gram[j, i] += total * (i != j)
                weights.append((np.array(PRIOR) + np.linalg.solve(gram, moments)).tolist())
            yield pd.DataFrame({"series_id": batch["series_id"], "weights": weights})

    return sums.mapInPandas(solve, "series_id string, weights array<double>")


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with ``predicted``; a series without a model gets the prior's weights."""
    weights = F.coalesce("weights", F.array(*map(F.lit, PRIOR)))
    return rows.join(models, "series_id", "left").withColumn("predicted", _dot("x", weights)).drop("weights", "x")
