"""Analytics jobs: series building and Holt forecasts of actuals, sales drift checks, active customers."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.parsing import month_start
from pilotage.operators import behaviour, drift, forecast
from pilotage.plans.context import AS_OF, PRODUCT_ERRORS_SQL, Warehouse, with_warehouse
from pilotage.plans.ingest import STAGE_EVENTS_SQL
from pilotage.sources.publish import materialize

log = logging.getLogger(__name__)

NUMERIC = ("montant_reel", "quantite")
CATEGORICAL = ("centre_cout_id", "produit_id", "source")


def series(wh: Warehouse, as_of: dt.date = AS_OF, min_points: int = 6) -> DataFrame:
    """Monthly actual series of the published variance for ``as_of``."""
    return forecast.build_series(wh.governed_variance(as_of), min_points)


def build_series(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, min_points: int = 6) -> DataFrame:
    """Ordered monthly actuals per centre and account, flagged when long enough to forecast."""
    return series(Warehouse(spark, data_dir), as_of, min_points)


def forecast_actuals(spark: SparkSession, data_dir: str, horizon: int = 3, as_of: dt.date = AS_OF,
                     generated_at: dt.datetime | None = None) -> DataFrame:
    """Fit every eligible series, replace the forecast table and record how many series were too short."""
    wh = Warehouse(spark, data_dir)
    all_series = materialize(series(wh, as_of), wh.mart_path("series_reel"))
    counts = all_series.agg(F.count_if(F.col("eligible")).alias("fitted"),
                            F.count_if(~F.col("eligible")).alias("skipped")).first()
    log.info("forecast: %s series fitted, %s skipped as too short", counts["fitted"], counts["skipped"])
    out = materialize(forecast.holt_forecast(all_series, horizon, generated_at), wh.mart_path("ml_forecast_reel"))
    summary = {"fitted": counts["fitted"], "skipped_too_short": counts["skipped"], "horizon": horizon}
    spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode("overwrite").text(
        wh.mart_path("ml_forecast_reel_run"))
    return out


def halves(wh: Warehouse) -> DataFrame:
    """Staged CRM sales tagged with their chronological half."""
    sales = wh.crm_sales
    split = drift.chronological_split(sales, ["date_vente", "vente_id"], "vente_id")
    return sales.join(split, "vente_id")


def drift_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older (reference) and recent (courant) half of the staged sales."""
    wh = Warehouse(spark, data_dir)
    return drift.chronological_split(wh.crm_sales, ["date_vente", "vente_id"], "vente_id")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov drift of sale amount and quantity between the halves."""
    return drift.drift_ks(halves(Warehouse(spark, data_dir)), NUMERIC)


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square drift of centre, product and source frequencies between the halves."""
    return drift.drift_chi_square(halves(Warehouse(spark, data_dir)), CATEGORICAL)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Wasserstein distance of sale amount and quantity between the halves."""
    return drift.drift_wasserstein(halves(Warehouse(spark, data_dir)), NUMERIC)


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of centre, product and source frequencies between the halves."""
    return drift.drift_jensen_shannon(halves(Warehouse(spark, data_dir)), CATEGORICAL)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift result per tracked column and the overall verdict; written as the run's report."""
    wh = Warehouse(spark, data_dir)
    tagged = halves(wh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = drift.drift_report(tagged, NUMERIC, CATEGORICAL)
        return materialize(report, wh.mart_path("drift_report"))
    finally:
        tagged.unpersist()


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewed products went on to cart, purchase attempt and purchase, per month and family."""
    wh = Warehouse(spark, data_dir)
    return behaviour.purchase_funnel(wh.events, wh.accepted("product"))


def approx_active_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++), exact sale counts."""
    sales = Warehouse(spark, data_dir).crm_sales
    return sales.groupBy(month_start(F.col("date_vente")).alias("mois")).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("nb_clients_approx"),
        F.count(F.lit(1)).alias("nb_ventes"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

DRIFT_SPLIT_SQL = with_warehouse("""
SELECT vente_id, CASE WHEN row_number() OVER (ORDER BY date_vente, vente_id) <= (count(*) OVER ()) // 2
                      THEN 'reference' ELSE 'courant' END AS moitie
FROM stg_sale""")

PURCHASE_FUNNEL_SQL = f"""WITH e AS ({STAGE_EVENTS_SQL}),
v AS (SELECT client_id, produit_id, min(event_ts) AS t FROM e
      WHERE event_type = 'view_product' AND produit_id IS NOT NULL GROUP BY ALL HAVING t IS NOT NULL),
c AS (SELECT client_id, produit_id, min(event_ts) AS t FROM e JOIN v USING (client_id, produit_id)
      WHERE event_type = 'add_to_cart' AND event_ts > v.t GROUP BY ALL),
a AS (SELECT client_id, produit_id, min(event_ts) AS t FROM e JOIN c USING (client_id, produit_id)
      WHERE event_type = 'purchase_attempt' AND event_ts > c.t GROUP BY ALL),
s AS (SELECT client_id, produit_id, min(event_ts) AS t FROM e JOIN a USING (client_id, produit_id)
      WHERE event_type = 'purchase_success' AND event_ts > a.t GROUP BY ALL)
SELECT date_trunc('month', v.t)::DATE AS mois, famille, count(*) AS nb_vues, count(c.t) AS nb_paniers,
       count(a.t) AS nb_tentatives, count(s.t) AS nb_achats,
       CAST(((20000 * count(s.t) + count(*)) // (2 * count(*))) / 10000 AS DECIMAL(10,4)) AS taux_achat
FROM v LEFT JOIN c USING (client_id, produit_id) LEFT JOIN a USING (client_id, produit_id)
LEFT JOIN s USING (client_id, produit_id)
LEFT JOIN (SELECT * FROM crm_product WHERE len({PRODUCT_ERRORS_SQL}) = 0) p USING (produit_id) GROUP BY ALL"""
