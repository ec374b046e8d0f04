"""Jobs without reference SQL, checked against brute-force computations on the sf0.01 feeds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import duck, sf_dir

from pilotage.operators import forecast, matching
from pilotage.plans import analytics, legacy
from pilotage.plans.analytics import DRIFT_SPLIT_SQL
from pilotage.plans.context import Warehouse, with_warehouse
from pilotage.plans.ingest import STAGE_CRM_SALES_SQL

DATA = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def halves():
    con = duck(DATA)
    sales = con.sql(STAGE_CRM_SALES_SQL).df()
    split = con.sql(DRIFT_SPLIT_SQL).df()
    return sales.merge(split, on="vente_id")


def ecdf_gap(a, b):
    values = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), values, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), values, side="right") / len(b)
    return values, fa, fb


def test_ks_statistic(spark, halves):
    got = {r.column_name: r for r in analytics.drift_ks(spark, DATA).collect()}
    for col in ("montant_reel", "quantite"):
        ref = halves.loc[halves.moitie == "reference", col].dropna().astype(float).to_numpy()
        cur = halves.loc[halves.moitie == "courant", col].dropna().astype(float).to_numpy()
        _, fa, fb = ecdf_gap(ref, cur)
        assert got[col].n_ref == len(ref) and got[col].n_cur == len(cur)
        assert abs(got[col].statistic - np.max(np.abs(fa - fb))) < 1e-12


def test_wasserstein_distance(spark, halves):
    got = {r.column_name: r for r in analytics.drift_wasserstein(spark, DATA).collect()}
    for col in ("montant_reel", "quantite"):
        ref = halves.loc[halves.moitie == "reference", col].dropna().astype(float).to_numpy()
        cur = halves.loc[halves.moitie == "courant", col].dropna().astype(float).to_numpy()
        values, fa, fb = ecdf_gap(ref, cur)
        area = float(np.sum(np.abs(fa - fb)[:-1] * np.diff(values)))
        assert abs(got[col].distance - area / ref.std()) < 1e-9


def category_counts(halves, col):
    keys = halves[col].astype(object).where(halves[col].notna(), None)
    table = {}
    for key, half in zip(keys, halves.moitie):
        table.setdefault(key, [0, 0])[0 if half == "reference" else 1] += 1
    return np.array(list(table.values()), dtype=float)


def test_chi_square_statistic(spark, halves):
    got = {r.column_name: r for r in analytics.drift_chi_square(spark, DATA).collect()}
    for col in ("centre_cout_id", "produit_id", "source"):
        counts = category_counts(halves, col)
        expected = counts.sum(axis=1, keepdims=True) * counts.sum(axis=0, keepdims=True) / counts.sum()
        stat = float(((counts - expected) ** 2 / expected).sum())
        assert got[col].k == len(counts) and got[col].df == len(counts) - 1
        assert abs(got[col].statistic - stat) < 1e-6 * max(1.0, stat)
    assert got["source"].statistic == 0.0 and got["source"].p_value == 1.0


def test_jensen_shannon_distance(spark, halves):
    got = {r.column_name: r for r in analytics.drift_jensen_shannon(spark, DATA).collect()}
    for col in ("centre_cout_id", "produit_id", "source"):
        counts = category_counts(halves, col)
        p, q = counts[:, 0] / counts[:, 0].sum(), counts[:, 1] / counts[:, 1].sum()
        m = (p + q) / 2

        def kl(x):
            return float(np.sum(np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / m), 0.0)))

        assert abs(got[col].distance - math.sqrt((kl(p) + kl(q)) / 2)) < 1e-9


def test_approx_active_customers_within_five_percent(spark):
    exact = duck(DATA).sql(with_warehouse(
        "SELECT date_trunc('month', date_vente)::DATE m, count(DISTINCT client_id) n, count(*) s FROM stg_sale GROUP BY m")).fetchall()
    got = {r.mois: r for r in analytics.approx_active_customers(spark, DATA).collect()}
    assert len(got) == len(exact)
    for month, n, s in exact:
        assert got[month].nb_ventes == s
        assert abs(got[month].nb_clients_approx - n) <= 0.05 * n


def test_name_pass_equals_exhaustive_scoring(spark):
    wh = Warehouse(spark, DATA)
    legacy_names = (wh.raw("legacy_customer").select(matching.normalize_name(F.col("rscli")).alias("nom"))
                    .filter(F.col("nom").isNotNull()).distinct())
    masters = matching._master_names(wh.crm_master)
    blocked = {(r.nom_legacy, r.client_id, r.score)
               for r in matching.best_candidates(matching.name_candidates(legacy_names, masters), masters).collect()
               if r.score >= matching.THRESHOLD}
    pairs = (legacy_names.withColumnRenamed("nom", "nom_legacy")
             .crossJoin(masters.select(F.col("nom").alias("nom_master"))))
    exhaustive = {(r.nom_legacy, r.client_id, r.score)
                  for r in matching.best_candidates(pairs, masters).collect() if r.score >= matching.THRESHOLD}
    assert blocked == exhaustive


def test_reconciliation_precision(spark):
    quality = legacy.match_quality(spark, DATA).first()
    assert quality.precision > 0.75


def plain_holt(y, grid):
    """Direct loop over the grid: least-squares initial state by numpy, then the recursion."""
    best = None
    for a in grid:
        for c in grid:
            def run(l0, b0):
                level, trend, preds = l0, b0, []
                for v in y:
                    preds.append(level + trend)
                    new_level = a * v + (1 - a) * (level + trend)
                    trend = c * (new_level - level) + (1 - c) * trend
                    level = new_level
                return np.array(preds), level, trend
            base, _, _ = run(0.0, 0.0)
            e1, _, _ = run(1.0, 0.0)
            e2, _, _ = run(0.0, 1.0)
            basis = np.stack([e1 - base, e2 - base], axis=1)
            x, *_ = np.linalg.lstsq(basis, y - base, rcond=None)
            preds, level, trend = run(*x)
            sse = float(np.sum((y - preds) ** 2))
            key = (round(sse, 6), a, c)
            if best is None or key < best[0]:
                best = (key, level, trend)
    return best[1], best[2]


def test_holt_grid_fit_matches_a_plain_loop():
    rng = np.random.default_rng(3)
    grid = np.array(forecast.GRID)
    for _ in range(3):
        y = 1000 + np.cumsum(rng.normal(10, 50, size=14))
        _, _, l_n, b_n, coarse_sse = forecast.fit_on_grid(y, grid, grid)
        level, trend = plain_holt(y, forecast.GRID)
        assert abs(l_n - level) < 1e-6 * max(1, abs(level)) and abs(b_n - trend) < 1e-6 * max(1, abs(trend))
        assert forecast.holt_fit(y)[4] <= coarse_sse + 1e-9


def test_build_series_orders_points(spark):
    rows = analytics.build_series(spark, DATA).collect()
    assert rows
    for r in rows:
        months = [p.periode for p in r.serie]
        assert months == sorted(months) and r.nb_points == len(months) and r.eligible == (len(months) >= 6)


def test_latest_budget_variance_preserves_both_totals(spark):
    from pilotage.operators import controlling
    from pilotage.plans import warehouse

    wh = Warehouse(spark, DATA)
    variance = warehouse.latest_budget_variance(spark, DATA).agg(F.sum("montant_reel").alias("r"),
                                                                 F.sum("montant_budget").alias("b")).first()
    actual = wh.monthly_actuals.agg(F.sum("montant_reel")).first()[0]
    budget = controlling.latest_budget(wh.budget).agg(F.sum("montant_budget")).first()[0]
    assert variance.r == actual and variance.b == budget
