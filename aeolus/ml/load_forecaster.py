"""Next-hour load forecaster: one linear autoregressive model per series.

Each series' model maps its 24 scaled lags (plus an intercept) to the next
hour under squared error.  Training never gathers a series' windows in one
place: map tasks reduce their Arrow batches to sufficient statistics
(X'X, X'y, y'y, n per series and role), and only those small partials are
grouped per series.  The solver then runs conjugate-gradient rounds on the
normal equations; after each round the exact mean squared error on the
'fit' and 'validate' windows follows from the same statistics, which gives
the per-round loss curve without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROUNDS = 25          # conjugate-gradient rounds per series
RIDGE = 1e-8         # relative ridge term that keeps the normal equations well posed

_PARTIAL_SCHEMA = ("series_id string, role string, n long, yty double, "
                   "xtx array<double>, xty array<double>")
_ROUND_SCHEMA = ("series_id string, iteration int, fit_loss double, validation_loss double, "
                 "n_fit long, n_validate long, coef array<double>")


def _partials_fn():
    """Map-side reducer: Arrow batches of windows to partial sufficient statistics.

    Built as a closure over numpy and pandas only, so it ships to Python
    workers by value and needs nothing else installed there.
    """
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for (sid, role), g in pdf.groupby(["series_id", "role"], sort=False):
                lags = np.vstack(g["lags"].to_numpy())
                x = np.hstack([np.ones((lags.shape[0], 1)), lags])
                y = g["target"].to_numpy(dtype=float)
                rows.append((sid, role, len(y), float(y @ y), (x.T @ x).ravel().tolist(),
                             (x.T @ y).tolist()))
            yield pd.DataFrame(rows, columns=["series_id", "role", "n", "yty", "xtx", "xty"])
    return partials


def sufficient_statistics(windows: DataFrame) -> DataFrame:
    """Per-batch partial X'X, X'y, y'y and n for each series and role ('fit'/'validate')."""
    return (windows.select("series_id", "role", "lags", "target")
            .mapInPandas(_partials_fn(), _PARTIAL_SCHEMA))


def _solver_fn(rounds: int, ridge: float):
    """Per-series solver: sums a series' partials and runs conjugate-gradient rounds.

    Conjugate gradient minimises the squared error over a growing subspace,
    so the training loss never rises from one round to the next.
    """
    def mse(stats, beta):
        n, yty, a, b = stats
        if n == 0:
            return float("nan")
        return float((yty - 2.0 * beta @ b + beta @ a @ beta) / n)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        sid = pdf["series_id"].iloc[0]
        dim = int(round(np.sqrt(len(pdf["xtx"].iloc[0]))))
        stats = {}
        for role in ("fit", "validate"):
            part = pdf[pdf["role"] == role]
            a = np.zeros((dim, dim))
            b = np.zeros(dim)
            for xtx, xty in zip(part["xtx"], part["xty"]):
                a += np.asarray(xtx).reshape(dim, dim)
                b += np.asarray(xty)
            stats[role] = (int(part["n"].sum()), float(part["yty"].sum()), a, b)
        n_fit, _, a_fit, b_fit = stats["fit"]
        beta = np.zeros(dim)
        rows = []
        if n_fit > 0:
            a_reg = a_fit + ridge * max(np.trace(a_fit) / dim, 1.0) * np.eye(dim)
            r = b_fit - a_reg @ beta
            p = r.copy()
            rs = r @ r
            for i in range(1, rounds + 1):
                if rs > 0:
                    ap = a_reg @ p
                    alpha = rs / (p @ ap)
                    beta = beta + alpha * p
                    r = r - alpha * ap
                    rs_new = r @ r
                    p = r + (rs_new / rs) * p
                    rs = rs_new
                rows.append((sid, i, mse(stats["fit"], beta), mse(stats["validate"], beta),
                             n_fit, stats["validate"][0], beta.tolist()))
        return pd.DataFrame(rows, columns=["series_id", "iteration", "fit_loss", "validation_loss",
                                           "n_fit", "n_validate", "coef"])
    return solve


def train_rounds(windows: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row per series and round: losses in z units and the coefficients after that round.

    ``windows`` holds ``series_id, role, lags, target`` for the training
    windows (roles from ``validation_tail``).  Series without 'fit' windows
    get no model.
    """
    partials = sufficient_statistics(windows)
    return partials.groupBy("series_id").applyInPandas(_solver_fn(rounds, RIDGE), _ROUND_SCHEMA)


def final_models(rounds_df: DataFrame) -> DataFrame:
    """The model of each series after its last round: ``series_id, coef``."""
    last = rounds_df.groupBy("series_id").agg(F.max("iteration").alias("iteration"))
    return rounds_df.join(last, ["series_id", "iteration"]).select("series_id", "coef")


def predict(lags: Column, coef: Column) -> Column:
    """Intercept plus the dot product of lags and weights, evaluated inside the JVM."""
    weights = F.slice(coef, 2, F.size(coef) - 1)
    dot = F.aggregate(F.zip_with(lags, weights, lambda x, w: x * w), F.lit(0.0), lambda a, v: a + v)
    return F.element_at(coef, 1) + dot


def score_windows(windows: DataFrame, models: DataFrame, out="predicted_z") -> DataFrame:
    """Windows scored one step ahead from their observed lags; never fed back.

    ``models`` holds ``series_id, coef`` and may carry other per-series
    columns (such as the scaler), which are kept.
    """
    return (windows.join(models, "series_id", "left")
            .withColumn(out, predict(F.col("lags"), F.col("coef")))
            .drop("coef"))


def role_errors(scored: DataFrame, pred="predicted_z", target="target") -> DataFrame:
    """Per series: window counts and RMSE on each role, in z units."""
    err2 = (F.col(pred) - F.col(target)) ** 2
    fit = F.col("role") == "fit"
    return (scored.groupBy("series_id")
            .agg(F.count(F.when(fit, 1)).alias("n_fit"),
                 F.count(F.when(~fit, 1)).alias("n_validate"),
                 F.sqrt(F.avg(F.when(fit, err2))).alias("fit_rmse"),
                 F.sqrt(F.avg(F.when(~fit, err2))).alias("validation_rmse")))
