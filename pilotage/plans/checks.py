"""Data-test jobs over accepted feed rows and the conformed facts, and the test report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY
from pilotage.operators import contracts as C
from pilotage.operators import quality
from pilotage.plans.context import Warehouse, with_warehouse
from pilotage.sources.publish import materialize, stage

log = logging.getLogger(__name__)

KEY_TESTS = (
    ("crm_customer", "customer", "client_id"),
    ("crm_product", "product", "produit_id"),
    ("crm_sale", "sale", "vente_id"),
    ("cost_centre", "centre", "centre_cout_id"),
    ("gl_account", "account", "compte_id"),
    ("budget_line", "budget", "budget_id"),
    ("forecast_line", "forecast", "forecast_id"),
)


def _relationship_tests(wh: Warehouse) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    acc = wh.accepted
    spec = [
        ("crm_sale.client_id", "crm_customer.client_id", lambda: (acc("sale"), "client_id", acc("customer"), "client_id")),
        ("crm_sale.produit_id", "crm_product.produit_id", lambda: (acc("sale"), "produit_id", acc("product"), "produit_id")),
        ("budget_line.centre_cout_id", "cost_centre.centre_cout_id",
         lambda: (acc("budget"), "centre_cout_id", acc("centre"), "centre_cout_id")),
        ("budget_line.compte_id", "gl_account.compte_id", lambda: (acc("budget"), "compte_id", acc("account"), "compte_id")),
        ("conformed_sales.centre_cout_id", "dim_cost_centre.centre_cout_id",
         lambda: (wh.conformed_sales, "centre_cout_id", wh.centres, "centre_cout_id")),
        ("conformed_sales.compte_id", "gl_account.compte_id",
         lambda: (wh.conformed_sales, "compte_id", acc("account"), "compte_id")),
    ]
    out = []
    for child, parent, build in spec:
        def run(child=child, parent=parent, build=build):
            c, col, p, field = build()
            return quality.check_relationship(c, child, col, p, parent, field)
        out.append((child, parent, run))
    return out


def key_failures(wh: Warehouse) -> DataFrame:
    """Failing keys of the not-null and unique tests on accepted feed rows."""
    frames = []
    for table, feed, column in KEY_TESTS:
        frames.append(quality.check_key(wh.accepted(feed), table, column))
    return _union(frames)


def relationship_failures(wh: Warehouse) -> DataFrame:
    """Dangling child keys of every declared relationship."""
    return _union([run() for _, _, run in _relationship_tests(wh)])


ACCEPTED_VALUES = (
    ("crm_customer", "customer", "segment", C.SEGMENTS),
    ("crm_product", "product", "famille", C.FAMILIES),
    ("gl_account", "account", "nature", C.NATURES),
)
SALE_SOURCES = ("CRM", "ERP_LEGACY")


def accepted_values_failures(wh: Warehouse) -> DataFrame:
    """Values outside their accepted list, per tested column."""
    frames = [quality.check_accepted_values(wh.accepted(feed), table, col, values)
              for table, feed, col, values in ACCEPTED_VALUES]
    frames.append(quality.check_accepted_values(wh.conformed_sales, "conformed_sales", "source", SALE_SOURCES))
    return _union(frames)


def invariant_failures(wh: Warehouse) -> DataFrame:
    """Rows breaking a row rule of migrated lines or accepted events."""
    lines = wh.clean_erp
    events = wh.accepted("event").select("log_id", C.parsed_object(F.col("doc")).alias("_obj"))
    has_message = F.map_contains_key(F.col("_obj"), "message")
    is_error = F.try_variant_get(F.col("_obj")["event_type"], "$", "string") == "error"
    return _union([
        quality.check_invariant(lines, "invalid_without_reason",
                                F.col("ligne_valide") | F.col("motif_rejet").isNotNull(), F.col("numpce")),
        quality.check_invariant(lines, "negative_net_amount", F.col("montant_ht") >= 0, F.col("numpce")),
        quality.check_invariant(events, "message_mismatch", has_message == is_error, F.col("log_id")),
    ])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


Test = tuple[str, str]


def _run_tests(tests: dict[str, Test], failures: Callable[[], DataFrame]) -> list[tuple[str, str, int | None, bool]]:
    """(test_name, target, failures, ran) of tests that share one pass, which yields (key, nb) rows.

    Whatever stops the pass, in planning or at run time, is reported as these tests not having run.
    """
    try:
        rows = failures().groupBy("key").agg(F.sum("nb").alias("nb")).collect()
    except (PySparkException, Py4JJavaError) as error:
        log.warning("data tests %s did not run: %s", sorted(tests.values()), error)
        return [(*test, None, False) for test in tests.values()]
    found = {row["key"]: int(row["nb"] or 0) for row in rows}
    return [(*test, found.get(key, 0), True) for key, test in tests.items()]


INVARIANT_RULES = ("invalid_without_reason", "negative_net_amount", "message_mismatch")


def quality_results(wh: Warehouse, parallel_tests: int = 4) -> DataFrame:
    """Report of every declared test (keys, relationships, accepted values, row invariants)."""
    one = F.lit("").alias("key")
    passes: list[tuple[dict[str, Test], Callable[[], DataFrame]]] = []
    for table, feed, column in KEY_TESTS:
        target = f"{table}.{column}"
        passes.append(({"not_null": ("not_null", target), "unique": ("unique", target)},
                       lambda f=feed, t=table, c=column: quality.check_key(wh.accepted(f), t, c).select(
                           F.col("test").alias("key"), "nb")))
    for child, _parent, run in _relationship_tests(wh):
        passes.append(({"": ("relationships", child)}, lambda run=run: run().select(one, "nb")))
    for table, feed, column, values in ACCEPTED_VALUES:
        passes.append(({"": ("accepted_values", f"{table}.{column}")}, lambda f=feed, t=table, c=column, v=values:
                       quality.check_accepted_values(wh.accepted(f), t, c, v).select(one, "nb")))
    passes.append(({"": ("accepted_values", "conformed_sales.source")}, lambda: quality.check_accepted_values(
        wh.conformed_sales, "conformed_sales", "source", SALE_SOURCES).select(one, "nb")))
    passes.append(({rule: ("row_invariant", rule) for rule in INVARIANT_RULES},
                   lambda: invariant_failures(wh).select(F.col("rule").alias("key"), F.lit(1).alias("nb"))))
    with ThreadPoolExecutor(max_workers=parallel_tests) as pool:
        results = [row for rows in pool.map(lambda tests: _run_tests(*tests), passes) for row in rows]
    return quality.quality_report(wh.spark.createDataFrame(
        results, "test_name string, target string, failures long, ran boolean"))


def key_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and uniqueness test failures of the staged keys."""
    return key_failures(Warehouse(spark, data_dir))


def relationship_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential-integrity test failures between facts and dimensions."""
    return relationship_failures(Warehouse(spark, data_dir))


def row_invariant_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of migrated lines and events breaking a business invariant."""
    return invariant_failures(Warehouse(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail or error for every data test, with the share passed."""
    return quality_results(Warehouse(spark, data_dir))


# Control of rows and amounts --------------------------------------------------------------------

CONTROL = ("flow string, nb_source long, nb_rejetees long, nb_ecartees long, nb_fait long, "
           "montant_attendu decimal(18,2), montant_fait decimal(18,2), equilibre boolean")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount.cast(MONEY)), F.lit(0)).cast(MONEY).alias("total")


def reconcile(wh: Warehouse) -> DataFrame:
    """Whether every row and amount of the sales, budget and forecast feeds is found again in its stored fact.

    Facts are read as stored. A row that isn't in its fact has to be a reject, an ERP line of an unknown
    centre, or a repeat of a budget or forecast line.
    """
    one = F.count(F.lit(1)).alias("rows")
    valid = F.col("ligne_valide")
    sale, erp = wh.accepted("sale"), wh.clean_erp
    budget, forecast = wh.accepted("budget").distinct(), wh.accepted("forecast").distinct()
    expected = {
        "crm_sale": ("sale", sale.agg(one, _total(F.col("montant_reel")))),
        "erp_export_line": ("erp", erp.where(valid).agg(one, _total(F.col("montant_ht")))),
        "budget_line": ("budget", budget.agg(one, _total(F.col("montant_budget")))),
        "forecast_line": ("forecast", forecast.agg(one, _total(F.col("montant_forecast")))),
    }
    sales = wh.mart("fct_ventes_reel_conforme")
    facts = {
        "crm_sale": sales.where("source = 'CRM'").agg(one, _total(F.col("montant_reel"))),
        "erp_export_line": sales.where("source = 'ERP_LEGACY'").agg(one, _total(F.col("montant_reel"))),
        "budget_line": wh.mart("fct_budget").agg(one, _total(F.col("montant_budget"))),
        "forecast_line": wh.mart("fct_forecast").agg(one, _total(F.col("montant_forecast"))),
    }

    def control(flow: str) -> tuple:
        feed, wanted = expected[flow]
        judged = wh.validated(feed).agg(one, F.count_if(F.size(C.ERRORS) > 0).alias("rejected")).first()
        kept, stored = wanted.first(), facts[flow].first()
        left_out = judged["rows"] - judged.rejected - kept["rows"]
        found = judged["rows"] == judged.rejected + left_out + stored["rows"] and kept.total == stored.total
        return flow, judged["rows"], judged.rejected, left_out, stored["rows"], kept.total, stored.total, found

    with ThreadPoolExecutor(max_workers=len(expected)) as pool:
        return wh.spark.createDataFrame(list(pool.map(control, expected)), CONTROL)


def reconcile_source_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales, budget and forecast facts, then check them row for row and cent for cent against their feeds."""
    wh = Warehouse(spark, data_dir)
    for name, facts in (("fct_ventes_reel_conforme", wh.conformed_sales), ("fct_budget", wh.budget), ("fct_forecast", wh.forecast)):
        materialize(facts, wh.mart_path(name))
    return reconcile(wh)


# Result comparison ---------------------------------------------------------------------------

MONTHLY_REVENUE_ANSWER = """
SELECT SUM(montant_reel) AS total, DATE_FORMAT(date_vente, 'yyyy-MM') AS mois_vente
FROM fct_ventes_reel GROUP BY DATE_FORMAT(date_vente, 'yyyy-MM')
"""


def register_views(wh: Warehouse) -> None:
    """Expose the warehouse tables as session views for ad hoc SQL answers."""
    wh.conformed_sales.createOrReplaceTempView("fct_ventes_reel")
    wh.variance.createOrReplaceTempView("fct_ecarts_reel_budget")
    wh.centres.createOrReplaceTempView("dim_centre_cout")
    wh.accounts.createOrReplaceTempView("dim_compte")
    wh.allocation.createOrReplaceTempView("fct_allocation_couts")


def result_set_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a hand-written SQL answer for monthly revenue equals the dashboard operator's result."""
    from pilotage.operators import reports

    wh = Warehouse(spark, data_dir)
    register_views(wh)
    return quality.compare_results(spark.sql(MONTHLY_REVENUE_ANSWER), reports.revenue_by_month(wh.conformed_sales))


# Stock questions asked of the warehouse, each with an answer written as SQL over the warehouse
# views (as a text-to-SQL tool would produce) and checked against the library's own operator.
BENCHMARK = (
    ("q01", "Chiffre d'affaires total ?", "SELECT SUM(montant_reel) FROM fct_ventes_reel", "kpi_revenue"),
    ("q02", "Chiffre d'affaires par mois ?",
     "SELECT DATE_FORMAT(date_vente, 'yyyy-MM') m, SUM(montant_reel) FROM fct_ventes_reel GROUP BY 1", "by_month"),
    ("q03", "Chiffre d'affaires par centre ?",
     "SELECT c.libelle, c.responsable, SUM(s.montant_reel) FROM fct_ventes_reel s "
     "JOIN dim_centre_cout c ON s.centre_cout_id = c.centre_cout_id GROUP BY c.libelle, c.responsable", "by_centre"),
    ("q04", "Quel centre a le plus grand écart cumulé ?",
     "SELECT c.libelle, SUM(e.ecart) t FROM fct_ecarts_reel_budget e JOIN dim_centre_cout c "
     "ON e.centre_cout_id = c.centre_cout_id GROUP BY c.libelle ORDER BY t DESC NULLS LAST, c.libelle LIMIT 1",
     "top_centre"),
    ("q05", "Réel et budget par nature de compte ?",
     "SELECT a.nature, COUNT(*), SUM(e.montant_reel), SUM(e.montant_budget) FROM fct_ecarts_reel_budget e "
     "JOIN dim_compte a ON e.compte_id = a.compte_id GROUP BY a.nature", "by_nature"),
    ("q06", "Nombre de centres, membre inconnu compris ?", "SELECT COUNT(*) FROM dim_centre_cout", "n_centres"),
    ("q07", "Répartition du non affecté par centre ?",
     "SELECT c.libelle, a.ca_propre, a.cle_repartition, a.montant_alloue FROM fct_allocation_couts a "
     "JOIN dim_centre_cout c ON a.centre_cout_id = c.centre_cout_id", "allocation"),
    ("q08", "Écart total sur les lignes renseignées des deux côtés ?",
     "SELECT SUM(ecart) FROM fct_ecarts_reel_budget WHERE ecart IS NOT NULL", "ecart_total"),
    # Answers as a tool also gives them: one counts sales instead of customers, one divides by zero.
    ("q09", "Combien de clients ont acheté ?", "SELECT COUNT(client_id) FROM fct_ventes_reel WHERE source = 'CRM'", "n_customers"),
    ("q10", "Chiffre d'affaires moyen par vente ?",
     "SELECT SUM(montant_reel) / (COUNT(*) - COUNT(1)) FROM fct_ventes_reel", "mean_sale"),
)


def _expected(wh: Warehouse, kind: str) -> DataFrame:
    from pilotage.operators import reports

    if kind == "kpi_revenue":
        return reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance).select("ca_total")
    if kind == "by_month":
        return reports.revenue_by_month(wh.conformed_sales)
    if kind == "by_centre":
        return reports.revenue_by_centre(wh.conformed_sales, wh.centres)
    if kind == "top_centre":
        return reports.top_centre_by_variance(wh.variance, wh.centres)
    if kind == "by_nature":
        return reports.variance_by_nature(wh.variance, wh.accounts)
    if kind == "n_centres":
        return reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance).select("nb_centres")
    if kind == "allocation":
        return reports.allocation_report(wh.allocation, wh.centres)
    if kind == "ecart_total":
        return reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance).select("ecart_total")
    if kind == "n_customers":
        return reports.executive_kpis(wh.conformed_sales, wh.centres, wh.budget, wh.forecast, wh.variance).select("clients_actifs")
    if kind == "mean_sale":
        return wh.conformed_sales.agg(F.avg("montant_reel"))
    raise ValueError(kind)


def stored_result(result: Callable[[], DataFrame], case_id: str, path: str) -> DataFrame | None:
    """A result's canonical rows under its case, run and stored; None when it fails, in planning or at run time."""
    try:
        df = result()
        rows = quality.canonical_rows(df).select(F.lit(case_id).alias("case_id"), F.lit(len(df.columns)).alias("width"), "cells")
        return stage(rows, path)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("case %s did not run: %s", case_id, error)
        return None


def execution_accuracy_of(wh: Warehouse, cases=BENCHMARK, parallel_cases: int = 4) -> DataFrame:
    """Per case whether the SQL answer returns the expected result (a failing query is wrong), and the share."""
    spark, path = wh.spark, wh.mart_path("benchmark_results")
    register_views(wh)

    def run(case: tuple[str, str, str, str]) -> tuple[DataFrame | None, DataFrame]:
        case_id, _, sql, kind = case
        wanted = stored_result(lambda: _expected(wh, kind), case_id, path)
        if wanted is None:
            raise RuntimeError(f"the expected result of case {case_id} did not run")
        return stored_result(lambda: spark.sql(sql), case_id, path), wanted

    with ThreadPoolExecutor(max_workers=parallel_cases) as pool:
        results = list(pool.map(run, cases))
    rows = [(case_id, question, sql, got is not None) for (case_id, question, sql, _), (got, _) in zip(cases, results)]
    asked = spark.createDataFrame(rows, "case_id string, question string, requete string, ran boolean")
    none = results[0][1].limit(0)
    got, wanted = _union([none] + [g for g, _ in results if g is not None]), _union([w for _, w in results])
    return quality.execution_accuracy(asked, got, wanted).drop("ran")


def execution_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stock questions whose SQL answer returns the expected result."""
    return execution_accuracy_of(Warehouse(spark, data_dir))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

KEY_TEST_FAILURES_SQL = with_warehouse("""
SELECT 'crm_customer' AS table_name, 'client_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_customer WHERE client_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crm_customer', 'client_id', 'unique', CAST(client_id AS VARCHAR), count(*) FROM acc_customer WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'crm_product' AS table_name, 'produit_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_product WHERE produit_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crm_product', 'produit_id', 'unique', CAST(produit_id AS VARCHAR), count(*) FROM acc_product WHERE produit_id IS NOT NULL GROUP BY produit_id HAVING count(*) > 1
UNION ALL
SELECT 'crm_sale' AS table_name, 'vente_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_sale WHERE vente_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'crm_sale', 'vente_id', 'unique', CAST(vente_id AS VARCHAR), count(*) FROM acc_sale WHERE vente_id IS NOT NULL GROUP BY vente_id HAVING count(*) > 1
UNION ALL
SELECT 'cost_centre' AS table_name, 'centre_cout_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_centre WHERE centre_cout_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'cost_centre', 'centre_cout_id', 'unique', CAST(centre_cout_id AS VARCHAR), count(*) FROM acc_centre WHERE centre_cout_id IS NOT NULL GROUP BY centre_cout_id HAVING count(*) > 1
UNION ALL
SELECT 'gl_account' AS table_name, 'compte_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_account WHERE compte_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'gl_account', 'compte_id', 'unique', CAST(compte_id AS VARCHAR), count(*) FROM acc_account WHERE compte_id IS NOT NULL GROUP BY compte_id HAVING count(*) > 1
UNION ALL
SELECT 'budget_line' AS table_name, 'budget_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_budget WHERE budget_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'budget_line', 'budget_id', 'unique', CAST(budget_id AS VARCHAR), count(*) FROM acc_budget WHERE budget_id IS NOT NULL GROUP BY budget_id HAVING count(*) > 1
UNION ALL
SELECT 'forecast_line' AS table_name, 'forecast_id' AS column_name, 'not_null' AS test, CAST(NULL AS VARCHAR) AS valeur, count(*) AS nb FROM acc_forecast WHERE forecast_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'forecast_line', 'forecast_id', 'unique', CAST(forecast_id AS VARCHAR), count(*) FROM acc_forecast WHERE forecast_id IS NOT NULL GROUP BY forecast_id HAVING count(*) > 1""")
RELATIONSHIP_TEST_FAILURES_SQL = with_warehouse("""
SELECT 'crm_sale.client_id' AS child, 'crm_customer.client_id' AS parent, CAST(c.client_id AS VARCHAR) AS valeur, count(*) AS nb FROM acc_sale c WHERE c.client_id IS NOT NULL AND c.client_id NOT IN (SELECT client_id FROM acc_customer WHERE client_id IS NOT NULL) GROUP BY c.client_id
UNION ALL
SELECT 'crm_sale.produit_id' AS child, 'crm_product.produit_id' AS parent, CAST(c.produit_id AS VARCHAR) AS valeur, count(*) AS nb FROM acc_sale c WHERE c.produit_id IS NOT NULL AND c.produit_id NOT IN (SELECT produit_id FROM acc_product WHERE produit_id IS NOT NULL) GROUP BY c.produit_id
UNION ALL
SELECT 'budget_line.centre_cout_id' AS child, 'cost_centre.centre_cout_id' AS parent, CAST(c.centre_cout_id AS VARCHAR) AS valeur, count(*) AS nb FROM acc_budget c WHERE c.centre_cout_id IS NOT NULL AND c.centre_cout_id NOT IN (SELECT centre_cout_id FROM acc_centre WHERE centre_cout_id IS NOT NULL) GROUP BY c.centre_cout_id
UNION ALL
SELECT 'budget_line.compte_id' AS child, 'gl_account.compte_id' AS parent, CAST(c.compte_id AS VARCHAR) AS valeur, count(*) AS nb FROM acc_budget c WHERE c.compte_id IS NOT NULL AND c.compte_id NOT IN (SELECT compte_id FROM acc_account WHERE compte_id IS NOT NULL) GROUP BY c.compte_id
UNION ALL
SELECT 'conformed_sales.centre_cout_id' AS child, 'dim_cost_centre.centre_cout_id' AS parent, CAST(c.centre_cout_id AS VARCHAR) AS valeur, count(*) AS nb FROM conformed c WHERE c.centre_cout_id IS NOT NULL AND c.centre_cout_id NOT IN (SELECT centre_cout_id FROM dim_centre WHERE centre_cout_id IS NOT NULL) GROUP BY c.centre_cout_id
UNION ALL
SELECT 'conformed_sales.compte_id' AS child, 'gl_account.compte_id' AS parent, CAST(c.compte_id AS VARCHAR) AS valeur, count(*) AS nb FROM conformed c WHERE c.compte_id IS NOT NULL AND c.compte_id NOT IN (SELECT compte_id FROM acc_account WHERE compte_id IS NOT NULL) GROUP BY c.compte_id""")
