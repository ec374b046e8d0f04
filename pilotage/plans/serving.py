"""Serving jobs: dashboard figures, alerts, the closing extract, governed reads and publication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StructField, StructType

from pilotage.functions.money import MONEY
from pilotage.operators import controlling, governance, reports
from pilotage.plans.context import AS_OF, Warehouse, with_warehouse
from pilotage.plans.warehouse import ALLOCATION_CTES_SQL
from pilotage.sources.publish import materialize, publish_partitioned, read_commit, read_table, write_single_csv
from pilotage.sources.schemas import RAW_TABLES

VARIANCE = "fct_ecarts_reel_budget"
VARIANCE_SCHEMA = StructType([
    StructField("periode", DateType()), StructField("centre_cout_id", LongType()),
    StructField("compte_id", LongType()), StructField("montant_reel", DecimalType(18, 2)),
    StructField("montant_budget", DecimalType(18, 2)), StructField("ecart", DecimalType(18, 2)),
    StructField("ecart_pct", DoubleType())])


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the executive dashboard."""
    wh = Warehouse(spark, data_dir)
    return reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance)


def revenue_by_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per centre and (hashed) manager, largest first."""
    wh = Warehouse(spark, data_dir)
    return reports.revenue_by_centre(wh.conformed_sales, wh.centres)


def revenue_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per centre manager, centres without one left out."""
    wh = Warehouse(spark, data_dir)
    return reports.revenue_by_centre(wh.conformed_sales, wh.centres, managed_only=True)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month."""
    return reports.revenue_by_month(Warehouse(spark, data_dir).conformed_sales)


def variance_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance rows, actuals and budget per account nature."""
    wh = Warehouse(spark, data_dir)
    return reports.variance_by_nature(wh.variance, wh.accounts)


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw feed."""
    wh = Warehouse(spark, data_dir)
    return reports.table_volumes({name: wh.raw(name) for name in RAW_TABLES})


def variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-centre profile of the variance mart."""
    wh = Warehouse(spark, data_dir)
    return reports.variance_profile(wh.variance, wh.centres)


def top_variances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest absolute variances with labels."""
    wh = Warehouse(spark, data_dir)
    return reports.top_variances(wh.variance, wh.centres, wh.accounts, k)


def top_centre_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre with the highest summed variance."""
    wh = Warehouse(spark, data_dir)
    return reports.top_centre_by_variance(wh.variance, wh.centres)


def allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pro-rata allocation with centre labels, largest first."""
    wh = Warehouse(spark, data_dir)
    return reports.allocation_report(wh.allocation, wh.centres)


def budget_overrun_alerts(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Months, centres and accounts departing from budget beyond the threshold."""
    wh = Warehouse(spark, data_dir)
    return controlling.budget_alerts(wh.variance, wh.centres, wh.accounts, threshold)


def monthly_closing_extract(spark: SparkSession, data_dir: str, closing_month: str | None = None) -> DataFrame:
    """Write the closing pack ``cloture/liasse_ecarts_<YYYY-MM>.csv`` and return its rows."""
    wh = Warehouse(spark, data_dir)
    month = closing_month or dt.date.today().strftime("%Y-%m")
    pack = materialize(reports.closing_extract(wh.variance), wh.mart_path("cloture_liasse"))
    ordered = pack.orderBy("periode", "centre_cout_id", "compte_id", "montant_budget")
    write_single_csv(ordered, f"{wh.root}/cloture", f"liasse_ecarts_{month}.csv")
    return ordered


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most n unchanged rows of the sales feed."""
    return reports.preview(Warehouse(spark, data_dir).raw("crm_sale"), n)


def apply_retention(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Variance rows still inside the retention window for ``as_of``."""
    return Warehouse(spark, data_dir).governed_variance(as_of)


def governed_variance_read(spark: SparkSession, data_dir: str, profile: str = "finance-viewer",
                           columns: Sequence[str] | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the variance, then give the rows and columns a reader profile may see of it."""
    wh = Warehouse(spark, data_dir)
    publish_variance(wh, as_of)
    wanted = VARIANCE_SCHEMA.fieldNames() if columns is None else columns
    return governance.read_published(spark, serving_path(wh, VARIANCE), profile, wanted)


def access_audit(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the variance, then report the rows and actual total each profile can see of it, or its refusal."""
    wh = Warehouse(spark, data_dir)
    publish_variance(wh, as_of)
    return governance.access_audit(read_table(spark, serving_path(wh, VARIANCE)))


def serving_path(wh: Warehouse, name: str) -> str:
    """Folder of a published table."""
    return f"{wh.root}/serving/{name}"


def publish_variance(wh: Warehouse, as_of: dt.date = AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Publish the variance by month with its access rules; returns what became of each month.

    ``rows`` are published instead of the warehouse's own variance; retention for ``as_of`` applies to both.
    """
    kept = governance.retention(wh.variance if rows is None else rows, as_of)
    return publish_partitioned(kept, serving_path(wh, VARIANCE), VARIANCE_SCHEMA, properties={
        "policy": asdict(governance.DEFAULT_POLICY), "retention_days": governance.RETENTION_DAYS,
        "as_of": as_of.isoformat()})


def publish(wh: Warehouse, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the governed variance and both dimensions; returns the published variance."""
    publish_variance(wh, as_of)
    materialize(wh.centres, serving_path(wh, "dim_centre_cout"))
    materialize(wh.accounts, serving_path(wh, "dim_compte"))
    return read_table(wh.spark, serving_path(wh, VARIANCE)).select(*VARIANCE_SCHEMA.fieldNames())


def publish_governed_variance(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the governed variance and its dimensions."""
    return publish(Warehouse(spark, data_dir), as_of)


def republish_changed_months(spark: SparkSession, data_dir: str, before: dt.date = dt.date(2026, 7, 21),
                             as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the variance without the newest budget version, then with it, and report what each month needed.

    Only months whose rows changed are written again; expired ones are dropped.
    """
    wh = Warehouse(spark, data_dir)
    versions = wh.raw("budget_version")
    newest = versions.orderBy(F.col("date_validation").desc_nulls_last(), F.col("version_id").desc()).limit(1)
    unrevised = wh.budget.join(F.broadcast(newest.select("version_id")), "version_id", "left_anti")
    publish_variance(wh, before, controlling.budget_variance(wh.monthly_actuals, unrevised))
    statuses = {"created": "cree", "removed": "supprime", "unchanged": "inchange", "changed": "modifie"}
    named = F.create_map(*[F.lit(x) for pair in statuses.items() for x in pair])
    return publish_variance(wh, as_of).select(
        F.to_date(F.concat("partition", F.lit("-01"))).alias("mois"), F.col("rows_before").alias("nb_avant"),
        F.col("rows_after").alias("nb_apres"), named[F.col("status")].alias("statut"))


def money_columns(df: DataFrame) -> tuple[str, ...]:
    """Columns that hold amounts: confidential wherever they are published."""
    return tuple(name for name, kind in df.dtypes if kind == MONEY)


# Published marts: the warehouse frame behind each, the amount that its audit totals, and its schema.
GOVERNED_MARTS = {
    "fct_ventes_reel": ("conformed_sales", "montant_reel",
                        "id_ligne string, date_vente date, centre_cout_id long, compte_id long, produit_id long, "
                        "client_id long, montant_reel decimal(18,2), source string"),
    "fct_budget": ("budget", "montant_budget",
                   "budget_id long, periode date, centre_cout_id long, compte_id long, version_id long, "
                   "montant_budget decimal(18,2)"),
    "fct_forecast": ("forecast", "montant_forecast",
                     "forecast_id long, periode_cible date, date_revision date, centre_cout_id long, compte_id long, "
                     "montant_forecast decimal(18,2)"),
    "fct_allocation_couts": ("allocation", "montant_alloue",
                             "centre_cout_id long, ca_propre decimal(18,2), cle_repartition decimal(10,4), "
                             "montant_alloue decimal(18,2)"),
}


def publish_governed_marts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish every finance mart with its access rules, then report what each profile sees in the published copies."""
    wh = Warehouse(spark, data_dir)
    for name, (frame, _, schema) in GOVERNED_MARTS.items():
        df = getattr(wh, frame).to(StructType.fromDDL(schema))
        policy = governance.AccessPolicy(tagged=money_columns(df))
        wh.use_table(frame, materialize(df, serving_path(wh, name), properties={"policy": asdict(policy)}))
    publish_variance(wh, as_of)
    audits = []
    for name, amount in {VARIANCE: "montant_reel", **{n: a for n, (_, a, _) in GOVERNED_MARTS.items()}}.items():
        path = serving_path(wh, name)
        policy = governance.policy_of(read_commit(spark, path).properties)
        audit = governance.access_audit(read_table(spark, path), amount=amount, policy=policy, total="total")
        audits.append(audit.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, audits)


def storage_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish, then report rows, size, partitioning and retention of each published table."""
    wh = Warehouse(spark, data_dir)
    publish(wh, as_of)
    names = (VARIANCE, "dim_centre_cout", "dim_compte")
    stored = {name: (read_table(spark, serving_path(wh, name)), read_commit(spark, serving_path(wh, name))) for name in names}
    return governance.storage_report({
        name: (df, commit.partition_by, commit.properties.get("retention_days")) for name, (df, commit) in stored.items()})


# Reference SQL (DuckDB) -------------------------------------------------------------------------

_LABELLED_CENTRES = "JOIN dim_centre c ON c.centre_cout_id = v.centre_cout_id"
_ACCEPTED_ACCOUNTS = "JOIN acc_account a ON a.compte_id = v.compte_id"

EXECUTIVE_KPIS_SQL = with_warehouse("""
SELECT (SELECT CAST(sum(montant_reel) AS DECIMAL(18,2)) FROM conformed) AS ca_total,
       (SELECT count(DISTINCT client_id) FROM conformed WHERE source = 'CRM') AS clients_actifs,
       (SELECT count(*) FROM dim_centre) AS nb_centres,
       (SELECT CAST(sum(montant_budget) AS DECIMAL(18,2)) FROM stg_budget) AS budget_total,
       (SELECT CAST(sum(montant_forecast) AS DECIMAL(18,2)) FROM stg_forecast) AS forecast_total,
       (SELECT CAST(sum(ecart) AS DECIMAL(18,2)) FROM variance) AS ecart_total""")
REVENUE_BY_CENTRE_SQL = with_warehouse("""
SELECT c.libelle AS centre, c.responsable, CAST(sum(s.montant_reel) AS DECIMAL(18,2)) AS ca
FROM conformed s JOIN dim_centre c ON c.centre_cout_id = s.centre_cout_id
GROUP BY c.libelle, c.responsable ORDER BY ca DESC NULLS LAST, centre, c.responsable NULLS FIRST""")
REVENUE_BY_MANAGER_SQL = with_warehouse("""
SELECT c.libelle AS centre, c.responsable, CAST(sum(s.montant_reel) AS DECIMAL(18,2)) AS ca
FROM conformed s JOIN dim_centre c ON c.centre_cout_id = s.centre_cout_id WHERE c.responsable IS NOT NULL
GROUP BY c.libelle, c.responsable ORDER BY ca DESC NULLS LAST, centre, c.responsable""")
REVENUE_BY_MONTH_SQL = with_warehouse("""
SELECT strftime(date_vente, '%Y-%m') AS mois, CAST(sum(montant_reel) AS DECIMAL(18,2)) AS ca
FROM conformed GROUP BY mois ORDER BY mois NULLS LAST""")
VARIANCE_BY_NATURE_SQL = with_warehouse(f"""
SELECT a.nature, count(*) AS nb_lignes, CAST(sum(v.montant_reel) AS DECIMAL(18,2)) AS reel,
       CAST(sum(v.montant_budget) AS DECIMAL(18,2)) AS budget
FROM variance v {_ACCEPTED_ACCOUNTS} GROUP BY a.nature""")
TABLE_VOLUMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS nb_lignes FROM {t}" for t in RAW_TABLES)
VARIANCE_PROFILE_SQL = with_warehouse("""
SELECT p.centre_cout_id, c.libelle AS centre, p.nb_lignes, p.total_reel, p.total_budget, p.premiere_periode,
       p.derniere_periode, p.ecart_pct_moyen, p.nb_comptes FROM (
    SELECT centre_cout_id, count(*) AS nb_lignes, CAST(sum(montant_reel) AS DECIMAL(18,2)) AS total_reel,
           CAST(sum(montant_budget) AS DECIMAL(18,2)) AS total_budget, min(periode) AS premiere_periode,
           max(periode) AS derniere_periode, avg(ecart_pct) AS ecart_pct_moyen,
           count(DISTINCT compte_id) AS nb_comptes
    FROM variance GROUP BY centre_cout_id) p LEFT JOIN dim_centre c ON c.centre_cout_id = p.centre_cout_id""")
TOP_VARIANCES_SQL = with_warehouse(f"""
SELECT c.libelle AS centre, a.libelle AS compte, strftime(v.periode, '%Y-%m') AS periode, v.montant_reel AS reel,
       v.montant_budget AS budget, v.ecart, v.ecart_pct
FROM variance v {_LABELLED_CENTRES} {_ACCEPTED_ACCOUNTS}
WHERE v.ecart IS NOT NULL
ORDER BY abs(v.ecart) DESC, v.periode NULLS LAST, v.centre_cout_id, v.compte_id LIMIT 10""")
TOP_CENTRE_BY_VARIANCE_SQL = with_warehouse(f"""
SELECT c.libelle AS centre, CAST(sum(v.ecart) AS DECIMAL(18,2)) AS total_ecart
FROM variance v {_LABELLED_CENTRES} GROUP BY c.libelle ORDER BY total_ecart DESC NULLS LAST, centre LIMIT 1""")
ALLOCATION_REPORT_SQL = with_warehouse(ALLOCATION_CTES_SQL + """
SELECT c.libelle AS centre, a.ca_propre, a.cle_repartition, a.montant_alloue
FROM allocation a JOIN dim_centre c ON c.centre_cout_id = a.centre_cout_id
ORDER BY a.montant_alloue DESC NULLS LAST, centre""")
BUDGET_OVERRUN_ALERTS_SQL = with_warehouse(f"""
SELECT v.periode, c.libelle AS centre, a.libelle AS compte, v.montant_reel, v.montant_budget, v.ecart, v.ecart_pct,
       '⚠️ Dépassement budgétaire — ' || c.libelle || ' / ' || a.libelle || ' (' || strftime(v.periode, '%Y-%m-%d')
       || ') : réel ' || CAST(v.montant_reel AS VARCHAR) || '€ vs budget ' || CAST(v.montant_budget AS VARCHAR)
       || '€, écart ' || printf('%.1f', v.ecart_pct) || '%' AS message
FROM variance v {_LABELLED_CENTRES} {_ACCEPTED_ACCOUNTS}
WHERE v.ecart_pct IS NOT NULL AND abs(v.ecart_pct) > 20
ORDER BY abs(v.ecart_pct) DESC, v.periode NULLS LAST, centre, compte""")
MONTHLY_CLOSING_EXTRACT_SQL = with_warehouse("""
SELECT * FROM variance WHERE montant_reel IS NOT NULL AND montant_budget IS NOT NULL
ORDER BY periode, centre_cout_id, compte_id, montant_budget""")
APPLY_RETENTION_SQL = with_warehouse("""
SELECT * FROM variance
WHERE periode IS NULL OR periode + INTERVAL 1 MONTH > DATE '2026-08-21' - INTERVAL 730 DAY""")
GOVERNED_VARIANCE_READ_SQL = APPLY_RETENTION_SQL
PUBLISH_GOVERNED_VARIANCE_SQL = APPLY_RETENTION_SQL
ACCESS_AUDIT_SQL = with_warehouse("""
, kept AS (SELECT * FROM variance
           WHERE periode IS NULL OR periode + INTERVAL 1 MONTH > DATE '2026-08-21' - INTERVAL 730 DAY),
t AS (SELECT count(*) AS n, CAST(sum(montant_reel) AS DECIMAL(18,2)) AS s FROM kept)
SELECT p.profile, CASE WHEN p.granted THEN t.n ELSE 0 END AS nb_lignes, p.granted AS montants_lisibles,
       CASE WHEN p.granted THEN t.s END AS total_reel
FROM (VALUES ('finance-viewer', true), ('direction-viewer', true), ('pdg-viewer', true), ('rh-viewer', false))
     AS p(profile, granted) CROSS JOIN t""")
