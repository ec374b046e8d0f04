"""Warehouse jobs: conformed sales, monthly actuals, budget variance, allocation, budget phasing,
rolling forecast and the whole warehouse build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.operators import controlling, dimensional
from pilotage.plans.context import Warehouse, with_warehouse
from pilotage.sources.publish import materialize


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sales plus valid ERP lines, keys resolved; replaces the sales fact table."""
    wh = Warehouse(spark, data_dir)
    return materialize(wh.conformed_sales, wh.mart_path("fct_ventes_reel_conforme"))


def unified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sales fact: CRM sales plus migrated ERP lines of matched customers."""
    return Warehouse(spark, data_dir).unified_sales


def monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual sales per month, centre and account."""
    return Warehouse(spark, data_dir).monthly_actuals


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus budget per month, centre and account; replaces the variance mart."""
    wh = Warehouse(spark, data_dir)
    return materialize(wh.variance, wh.mart_path("fct_ecarts_reel_budget"))


def latest_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus the latest budget version of each month, centre and account.

    Where a month was revised, only the revision counts, so each actual appears once and the
    summed actual and budget both equal their sources' totals.
    """
    wh = Warehouse(spark, data_dir)
    return controlling.budget_variance(wh.monthly_actuals, controlling.latest_budget(wh.budget))


def actual_budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual beside the latest budget and the latest forecast, with both variances; replaces the comparison mart."""
    wh = Warehouse(spark, data_dir)
    compared = controlling.actual_budget_forecast(wh.monthly_actuals, wh.budget, wh.raw("budget_version"), wh.forecast)
    return materialize(compared, wh.mart_path("fct_reel_budget_forecast"))


def variance_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, budget and forecast rolled up the cost-centre tree: each region shows everything below it."""
    wh = Warehouse(spark, data_dir)
    covered = controlling.covered_centres(wh.centres, wh.mart_path("centres_couverts"))
    figures = actual_budget_forecast(spark, data_dir)
    return controlling.variance_by_hierarchy(figures, wh.centres, covered, wh.accepted("account"))


def year_end_landing(spark: SparkSession, data_dir: str, closed: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Actuals of closed months plus the latest forecast for the rest of the year, against the full-year budget."""
    wh = Warehouse(spark, data_dir)
    return controlling.year_end_landing(actual_budget_forecast(spark, data_dir), wh.monthly_actuals, closed)


def forecast_accuracy(spark: SparkSession, data_dir: str, closed: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Error of each forecast revision over the closed months it projected."""
    wh = Warehouse(spark, data_dir)
    return controlling.forecast_accuracy(wh.forecast, wh.monthly_actuals, closed)


def customer_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's yearly revenue across the legacy ERP and the CRM."""
    wh = Warehouse(spark, data_dir)
    return dimensional.customer_revenue(wh.crm_sales, wh.clean_erp, wh.crosswalk, wh.golden_customers)


def cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pro-rata spread of unassigned sales; replaces the allocation mart."""
    wh = Warehouse(spark, data_dir)
    return materialize(wh.allocation, wh.mart_path("fct_allocation_couts"))


def phase_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual budget bases phased over their year's months."""
    return controlling.phase_budget(Warehouse(spark, data_dir).budget)


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly budget projected after each revision date."""
    return controlling.rolling_forecast(Warehouse(spark, data_dir).budget)


def assert_not_empty(df: DataFrame, message: str) -> DataFrame:
    """``df`` unchanged, failing at run time when it has no row (checked inside the same plan)."""
    guard = df.agg(F.count(F.lit(1)).alias("_n")).select(
        F.when(F.col("_n") == 0, F.raise_error(F.lit(message))).cast("long").alias("_g"))
    marker = guard.filter(F.col("_g").isNotNull())
    first = df.columns[0]
    return df.unionByName(marker.select(*[F.lit(None).cast(t).alias(c) if c != first
                                          else F.col("_g").cast(t).alias(c) for c, t in df.dtypes]))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts carrying both actuals and budget; fails when there is none."""
    wh = Warehouse(spark, data_dir)
    shared = controlling.shared_accounts(wh.conformed_sales, wh.budget)
    return assert_not_empty(shared, "no account carries both actual sales and budget")


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: CRM customers plus legacy-only ones."""
    return Warehouse(spark, data_dir).golden_customers


# Stored tables in the order they are built, with the warehouse frame that each one holds.
STORED_FRAMES = {
    "stg_crm__dimensions": "crm_dimensions", "stg_crm__fact_ventes_reel": "crm_sales",
    "stg_finance__fact_budget": "budget", "stg_finance__fact_forecast": "forecast",
    "stg_logs__app_events": "events", "dim_centre_cout": "centres", "dim_compte": "accounts",
    "erp_lignes_nettoyees": "clean_erp", "fact_ventes_erp_migre": "migrated_lines",
    "fct_ventes_reel_conforme": "conformed_sales", "dim_client": "golden_customers",
    "fct_ventes_reel": "unified_sales", "fct_ecarts_reel_budget": "variance",
    "fct_allocation_couts": "allocation",
}


def build_warehouse(wh: Warehouse) -> DataFrame:
    """Write every staging table, dimension, fact and mart, then return each table's row count.

    Tables are written in dependency order and each written table replaces its lazy frame in the
    warehouse, so later tables are built from storage instead of recomputing their lineage. The
    customer crosswalk is written by the warehouse itself the first time it is used.
    """
    from pilotage.operators.dimensional import date_dimension
    from pilotage.plans.checks import quality_results

    written = {}
    for name, attribute in STORED_FRAMES.items():
        table = materialize(getattr(wh, attribute), wh.mart_path(name))
        wh.use_table(attribute, table)
        written[name] = table
    extra = {
        "dim_produit": wh.accepted("product"),
        "dim_version_budget": wh.versions,
        "dim_date": date_dimension(wh.spark),
        "fct_budget": wh.budget,
        "fct_forecast": wh.forecast,
        "data_tests": quality_results(wh),
    }
    for name, df in extra.items():
        written[name] = materialize(df, wh.mart_path(name))
    written["client_reconciliation"] = wh.crosswalk
    counts = [df.agg(F.count(F.lit(1)).alias("nb_lignes")).select(F.lit(name).alias("table_name"), "nb_lignes")
              for name, df in written.items()]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def build_finance_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the whole warehouse, returning each table's row count."""
    return build_warehouse(Warehouse(spark, data_dir))


# Reference SQL (DuckDB) -------------------------------------------------------------------------


def _round_ratio_sql(n: str, d: str, k: int) -> str:
    """round(10^k * n / d) half away from zero on HUGEINT operands, as an integer."""
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * {10 ** k} * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


CONFORMED_SALES_SQL = with_warehouse("SELECT * FROM conformed")
MONTHLY_ACTUALS_SQL = with_warehouse("SELECT * FROM actuals")
BUDGET_VARIANCE_SQL = with_warehouse("SELECT * FROM variance")
ALLOCATION_CTES_SQL = f""",
per_centre AS (SELECT centre_cout_id, CAST(sum(montant_reel) AS DECIMAL(18,2)) AS ca FROM conformed
               WHERE centre_cout_id IS NOT NULL GROUP BY centre_cout_id),
tot AS (SELECT sum(ca) FILTER (WHERE centre_cout_id <> 0) AS total,
               sum(ca) FILTER (WHERE centre_cout_id = 0) AS pool FROM per_centre),
allocation AS (
  SELECT centre_cout_id, ca AS ca_propre,
    CAST({_round_ratio_sql(_cents("ca"), _cents("total"), 4)} / 10000 AS DECIMAL(10,4)) AS cle_repartition,
    CAST({_round_ratio_sql(_cents("pool") + " * " + _cents("ca"), _cents("total") + " * 100", 2)} / 100
         AS DECIMAL(18,2)) AS montant_alloue
  FROM per_centre CROSS JOIN tot WHERE centre_cout_id <> 0)
"""
LATEST_BUDGET_VARIANCE_SQL = with_warehouse("""
, latest AS (SELECT periode, centre_cout_id, compte_id, arg_max(montant_budget, version_id) AS montant_budget
             FROM (SELECT periode, centre_cout_id, compte_id, version_id, sum(montant_budget)::DECIMAL(18,2) AS montant_budget
                   FROM stg_budget GROUP BY ALL) GROUP BY ALL),
j AS (SELECT coalesce(a.periode, b.periode) AS periode, coalesce(a.centre_cout_id, b.centre_cout_id) AS centre_cout_id,
             coalesce(a.compte_id, b.compte_id) AS compte_id, a.montant_reel, b.montant_budget
      FROM actuals a FULL OUTER JOIN latest b
        ON a.periode = b.periode AND a.centre_cout_id = b.centre_cout_id AND a.compte_id = b.compte_id)
SELECT periode, centre_cout_id, compte_id, montant_reel, montant_budget,
       CAST(montant_reel - montant_budget AS DECIMAL(18,2)) AS ecart,
       CASE WHEN montant_budget <> 0 AND montant_reel IS NOT NULL THEN
         CAST(sign(montant_reel - montant_budget) * sign(montant_budget)
              * ((2000 * abs(CAST((montant_reel - montant_budget) * 100 AS HUGEINT))
                  + abs(CAST(montant_budget * 100 AS HUGEINT)))
                 // (2 * abs(CAST(montant_budget * 100 AS HUGEINT)))) AS DOUBLE) / 10 END AS ecart_pct
FROM j""")
COMPARISON_CTES_SQL = """
, budget_side AS (
  SELECT * FROM (SELECT date_trunc('month', periode)::DATE AS periode, centre_cout_id, compte_id, version_id,
                        date_validation, sum(montant_budget)::DECIMAL(18,2) AS montant_budget
                 FROM stg_budget LEFT JOIN budget_version USING (version_id) GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY periode, centre_cout_id, compte_id
                             ORDER BY date_validation DESC NULLS LAST, version_id DESC NULLS LAST) = 1),
forecast_side AS (
  SELECT * FROM (SELECT date_trunc('month', periode_cible)::DATE AS periode, centre_cout_id, compte_id, date_revision,
                        sum(montant_forecast)::DECIMAL(18,2) AS montant_forecast
                 FROM stg_forecast GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY periode, centre_cout_id, compte_id ORDER BY date_revision DESC NULLS LAST) = 1),
all_keys AS (SELECT periode, centre_cout_id, compte_id FROM actuals
             UNION SELECT periode, centre_cout_id, compte_id FROM budget_side
             UNION SELECT periode, centre_cout_id, compte_id FROM forecast_side),
comparison AS (
  SELECT k.*, a.montant_reel, b.montant_budget, f.montant_forecast,
         (a.montant_reel - b.montant_budget)::DECIMAL(18,2) AS ecart_budget,
         (a.montant_reel - f.montant_forecast)::DECIMAL(18,2) AS ecart_forecast
  FROM all_keys k
  LEFT JOIN actuals a ON a.periode IS NOT DISTINCT FROM k.periode
    AND a.centre_cout_id IS NOT DISTINCT FROM k.centre_cout_id AND a.compte_id IS NOT DISTINCT FROM k.compte_id
  LEFT JOIN budget_side b ON b.periode IS NOT DISTINCT FROM k.periode
    AND b.centre_cout_id IS NOT DISTINCT FROM k.centre_cout_id AND b.compte_id IS NOT DISTINCT FROM k.compte_id
  LEFT JOIN forecast_side f ON f.periode IS NOT DISTINCT FROM k.periode
    AND f.centre_cout_id IS NOT DISTINCT FROM k.centre_cout_id AND f.compte_id IS NOT DISTINCT FROM k.compte_id)
"""
ACTUAL_BUDGET_FORECAST_SQL = with_warehouse(COMPARISON_CTES_SQL + "SELECT * FROM comparison")
VARIANCE_BY_HIERARCHY_SQL = with_warehouse(COMPARISON_CTES_SQL + """
SELECT t.centre_cout_id, t.libelle, c.periode, g.nature, count(DISTINCT c.centre_cout_id) AS nb_centres,
       sum(c.montant_reel)::DECIMAL(18,2) AS montant_reel, sum(c.montant_budget)::DECIMAL(18,2) AS montant_budget,
       sum(c.montant_forecast)::DECIMAL(18,2) AS montant_forecast,
       (sum(c.montant_reel) - sum(c.montant_budget))::DECIMAL(18,2) AS ecart
FROM (WITH RECURSIVE below(top, centre) AS (
        SELECT centre_cout_id, centre_cout_id FROM dim_centre
        UNION SELECT top, d.centre_cout_id FROM below JOIN dim_centre d ON d.centre_parent_id = centre)
      SELECT * FROM below) p
JOIN dim_centre t ON t.centre_cout_id = p.top JOIN comparison c ON c.centre_cout_id = p.centre
LEFT JOIN acc_account g ON g.compte_id = c.compte_id
GROUP BY t.centre_cout_id, t.libelle, c.periode, g.nature""")
YEAR_END_LANDING_SQL = with_warehouse(COMPARISON_CTES_SQL + """
SELECT centre_cout_id, compte_id, realise, reste_prevu,
       CASE WHEN realise IS NOT NULL OR reste_prevu IS NOT NULL THEN coalesce(realise, 0) + coalesce(reste_prevu, 0) END AS atterrissage,
       budget, atterrissage - budget AS ecart, mois_sans_prevision
FROM (SELECT centre_cout_id, compte_id, sum(montant_reel) FILTER (WHERE month(periode) <= 9) AS realise,
             sum(montant_forecast) FILTER (WHERE month(periode) > 9) AS reste_prevu, sum(montant_budget) AS budget,
             3 - count(montant_forecast) FILTER (WHERE month(periode) > 9) AS mois_sans_prevision
      FROM comparison WHERE year(periode) = 2025 AND EXISTS (FROM actuals a WHERE a.compte_id IS NOT DISTINCT FROM comparison.compte_id)
      GROUP BY ALL)""")
FORECAST_ACCURACY_SQL = with_warehouse(f""",
planned AS (SELECT date_revision, date_trunc('month', periode_cible)::DATE AS periode, centre_cout_id, compte_id, sum(montant_forecast) AS prevu
            FROM stg_forecast WHERE date_revision IS NOT NULL AND periode_cible < DATE '2025-10-01'
              AND compte_id IN (SELECT compte_id FROM actuals) GROUP BY ALL),
sums AS (SELECT date_revision, p.centre_cout_id, p.compte_id, count(*) AS nb_mois, sum(prevu) AS prevu,
                sum(coalesce(montant_reel, 0)) AS reel, sum(abs(prevu - coalesce(montant_reel, 0))) AS ecart_absolu
         FROM planned p LEFT JOIN actuals a USING (periode, centre_cout_id, compte_id) GROUP BY ALL)
SELECT *, {_round_ratio_sql(_cents("ecart_absolu"), _cents("abs(reel)"), 4)} / 10000 AS taux_erreur FROM sums""")
COST_ALLOCATION_SQL = with_warehouse(ALLOCATION_CTES_SQL + "SELECT * FROM allocation")
PHASE_BUDGET_SQL = with_warehouse(f""",
bases AS (SELECT centre_cout_id, compte_id, version_id, {_cents("sum(montant_budget)")} AS s,
                 count(montant_budget) AS n, year(min(periode)) AS annee
          FROM stg_budget GROUP BY centre_cout_id, compte_id, version_id),
months AS (SELECT * FROM bases CROSS JOIN range(1, 13) AS r(m))
SELECT centre_cout_id, compte_id, version_id, make_date(annee, CAST(m AS INTEGER), 1) AS periode,
  CASE WHEN n > 0 THEN CAST({_round_ratio_sql("s * (27 + 2 * (m % 4))", "CAST(n AS HUGEINT) * 30 * 100", 2)} / 100
                            AS DECIMAL(18,2)) END AS montant
FROM months""")
ROLLING_FORECAST_SQL = with_warehouse(f""",
means AS (SELECT centre_cout_id, compte_id, {_cents("sum(montant_budget)")} AS s, count(montant_budget) AS n
          FROM stg_budget GROUP BY centre_cout_id, compte_id),
revs AS (SELECT * FROM (VALUES (DATE '2025-07-01'), (DATE '2025-08-01'), (DATE '2025-09-01')) AS v(date_revision))
SELECT centre_cout_id, compte_id, date_revision,
  CAST(date_trunc('month', date_revision) + to_months(CAST(h AS INTEGER)) AS DATE) AS periode_cible,
  CASE WHEN n > 0 THEN CAST({_round_ratio_sql("s", "CAST(n AS HUGEINT) * 100", 2)} / 100 AS DECIMAL(18,2)) END
    AS montant_forecast
FROM means CROSS JOIN revs CROSS JOIN range(1, 7) AS r(h)""")
SHARED_ACCOUNTS_SQL = with_warehouse("""
SELECT DISTINCT compte_id FROM conformed WHERE compte_id IS NOT NULL
INTERSECT SELECT DISTINCT compte_id FROM stg_budget WHERE compte_id IS NOT NULL""")
