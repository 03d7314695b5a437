"""Exact comparison of two samples' distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolus.operators.frames import cut_lineage


def running_totals(rows: DataFrame, group: str, order: str, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with each of ``columns`` summed over the group's rows up to this one in ``order``.

    The rows are sorted over the cluster in ranges; each range is summed by itself and
    starts from the totals of the ranges before it.  ``order`` must differ within a group.
    """
    placed = cut_lineage(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    ranges = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and group: about as many as there are shuffle partitions.
    before = placed.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    before = before.select(group, "_range", *[F.coalesce(F.sum(f"_{c}").over(ranges), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(c).over(inside).alias(f"_sum_{c}") for c in columns]).join(before, [group, "_range"])
    return summed.select(*[c for c in rows.columns if c not in columns], *[(F.col(f"_sum_{c}") + F.col(f"_{c}")).alias(c) for c in columns])


def feature_drift(train: DataFrame, live: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per feature, how far the values of ``live`` depart from those of ``train``.

    ``drift`` is the largest difference between the shares of values up to some number (the
    Kolmogorov-Smirnov distance), ``outside`` the share of live values beyond all training
    values.  Both are exact, and NULL when either sample is empty.
    """
    def counted(rows: DataFrame, n_train, n_live) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return rows.select(each.alias("v")).select("v.*", F.lit(n_train).alias("n_train"), F.lit(n_live).alias("n_live"))

    # Equal values are summed in every task before the shuffle.
    values = cut_lineage(counted(train, 1, 0).union(counted(live, 0, 1)).groupBy("feature", "value")
                         .agg(F.sum("n_train").alias("n_train"), F.sum("n_live").alias("n_live")))
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))
    known = F.when(F.col("n_train") > 0, F.col("value"))
    whole = values.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_live").alias("all_live"), mean("n_train").alias("train_mean"),
                                          mean("n_live").alias("live_mean"), F.min(known).alias("least"), F.max(known).alias("most"))
    share = F.try_divide("n_train", "all_train") - F.try_divide("n_live", "all_live")
    drift = running_totals(values, "feature", "value", ("n_train", "n_live")).join(F.broadcast(whole), "feature").groupBy("feature").agg(F.max(F.abs(share)).alias("drift"))
    beyond = (values.join(F.broadcast(whole.select("feature", "least", "most")), "feature")  # one row for each feature
              .groupBy("feature").agg(F.sum(F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("n_live")).otherwise(0)).alias("beyond")))
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    both = (F.col("all_train") > 0) & (F.col("all_live") > 0)
    return (names.join(whole, "feature", "left").join(drift, "feature", "left").join(beyond, "feature", "left").select(
        "feature", F.coalesce("all_train", F.lit(0)).alias("n_train"), F.coalesce("all_live", F.lit(0)).alias("n_live"), "train_mean", "live_mean",
        F.when(both, F.col("drift")).alias("drift"), F.when(both, F.try_divide("beyond", "all_live")).alias("outside")))
