"""Per-series forecasting of actuals with Holt's additive-trend exponential smoothing.

For fixed smoothing weights (a, c) the one-step forecasts are affine in the initial level and
trend, so the initial state minimising the squared one-step errors has a closed form (least
squares). The weights are searched over a coarse grid, then a finer grid around its best point;
ties go to the smaller rounded error, then to the smaller a, then the smaller c, so the chosen
model is deterministic.
Each series is bounded by its number of months, and series are fitted independently in Arrow
batches with ``mapInPandas``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotage.functions.udf import ship_by_value

from pilotage.functions.money import MONEY

METHOD = "holt_tendance_additive"
GRID = tuple(i / 20 for i in range(21))


def build_series(rows: DataFrame, min_points: int = 6) -> DataFrame:
    """Ordered (periode, valeur) points per (centre, account) with non-null actual and month."""
    points = rows.filter(F.col("montant_reel").isNotNull() & F.col("periode").isNotNull())
    series = points.groupBy("centre_cout_id", "compte_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("periode"), F.col("montant_reel").cast("double").alias("valeur"))))
        .alias("serie"))
    return (series.withColumn("nb_points", F.size("serie").cast("int"))
                  .withColumn("eligible", F.col("nb_points") >= min_points)
                  .select("centre_cout_id", "compte_id", "nb_points", "eligible", "serie"))


def fit_on_grid(y: np.ndarray, a_values: np.ndarray, c_values: np.ndarray) -> tuple[float, float, float, float, float]:
    """Best (a, c, final level, final trend, sse) over every pair of the given weights."""
    n = len(y)
    a = np.repeat(a_values, len(c_values))[:, None]
    c = np.tile(c_values, len(a_values))[:, None]
    g = a.shape[0]
    # level and trend as affine maps of (1, l0, b0), one row per grid point
    level = np.tile(np.array([0.0, 1.0, 0.0]), (g, 1))
    trend = np.tile(np.array([0.0, 0.0, 1.0]), (g, 1))
    design = np.empty((g, n, 3))
    unit = np.zeros((g, 3))
    for t in range(n):
        step = level + trend
        design[:, t, :] = step
        unit[:, 0] = y[t]
        new_level = a * unit + (1 - a) * step
        trend = c * (new_level - level) + (1 - c) * trend
        level = new_level
    resid = y[None, :] - design[:, :, 0]
    basis = design[:, :, 1:]
    normal = np.einsum("gti,gtj->gij", basis, basis)
    rhs = np.einsum("gti,gt->gi", basis, resid)
    state = np.einsum("gij,gj->gi", np.linalg.pinv(normal), rhs)
    err = resid - np.einsum("gti,gi->gt", basis, state)
    sse = np.einsum("gt,gt->g", err, err)
    order = np.lexsort((c[:, 0], a[:, 0], np.round(sse, 6)))
    i = order[0]
    l_n = level[i, 0] + level[i, 1:] @ state[i]
    b_n = trend[i, 0] + trend[i, 1:] @ state[i]
    return float(a[i, 0]), float(c[i, 0]), float(l_n), float(b_n), float(sse[i])


def holt_fit(y: np.ndarray, grid: tuple[float, ...] = GRID, refine: int = 10) -> tuple[float, float, float, float, float]:
    """Best (a, c, final level, final trend, sse) for the series ``y``.

    A coarse grid over [0, 1] finds the region, then a grid ``refine`` times finer around the best
    coarse point refines it; the initial state is exact least squares at every point.
    """
    coarse = np.array(grid)
    a0, c0, *rest = fit_on_grid(y, coarse, coarse)
    if refine <= 1 or len(grid) < 2:
        return (a0, c0, *rest)
    step = (coarse[1] - coarse[0]) / refine
    span = np.arange(-refine, refine + 1) * step
    fine_a = np.unique(np.clip(a0 + span, 0.0, 1.0))
    fine_c = np.unique(np.clip(c0 + span, 0.0, 1.0))
    return fit_on_grid(y, fine_a, fine_c)


FORECAST_SCHEMA = ("centre_cout_id long, compte_id long, periode date, prevision double")


def _forecast_batches(horizon: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for centre, compte, serie in zip(batch["centre_cout_id"], batch["compte_id"], batch["serie"]):
                y = np.array([p["valeur"] for p in serie], dtype=float)
                _, _, l_n, b_n, _ = holt_fit(y)
                last = serie[-1]["periode"]
                for h in range(1, horizon + 1):
                    month = last.month - 1 + h
                    out.append((centre, compte, dt.date(last.year + month // 12, month % 12 + 1, 1),
                                l_n + h * b_n))
            yield pd.DataFrame(out, columns=["centre_cout_id", "compte_id", "periode", "prevision"])
    return run


def holt_forecast(series: DataFrame, horizon: int = 3, generated_at: dt.datetime | None = None) -> DataFrame:
    """Forecast ``horizon`` months after each eligible series' last month, rounded to cents, not clamped."""
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    eligible = series.filter(F.col("eligible")).select("centre_cout_id", "compte_id", "serie")
    # A series is small in bytes but long in work: an explicit number keeps the fits from being merged into one task.
    tasks = series.sparkSession.sparkContext.defaultParallelism
    fitted = eligible.repartition(tasks, "centre_cout_id", "compte_id").mapInPandas(_forecast_batches(horizon), FORECAST_SCHEMA)
    return fitted.select(
        "periode", "centre_cout_id", "compte_id",
        F.round(F.col("prevision").cast("decimal(38,10)"), 2).cast(MONEY).alias("montant_reel_prevu"),
        F.lit(METHOD).alias("methode"), F.lit(stamp).cast("timestamp").alias("genere_le"))


ship_by_value(__name__)
