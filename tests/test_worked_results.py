"""Results worked out by hand for facts, staging, data tests, drift reports and catalog tags."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck, sf_dir

from pilotage.operators import catalog, controlling, dimensional, drift, matching, migration, quality, reports, staging
from pilotage.plans import checks, dashboards, legacy, warehouse
from pilotage.plans.context import Warehouse

DAY = dt.date(2024, 3, 5)
LINE = "numpce string, cdcli string, compte_code string, date_piece date, montant_ht decimal(18,2), montant_tva decimal(18,2), montant_ttc decimal(18,2), centre_cout_libelle string, ligne_valide boolean, motif_rejet string"


def line(document, customer, amount, centre="Ventes", valid=True):
    return document, customer, "707000", DAY, Decimal(amount), Decimal(0), Decimal(amount), centre, valid, None if valid else "centre_cout_inconnu"


@pytest.fixture()
def migrated(spark):
    rows = [line("V1", "00001", "10.00"), line("V2", "00002", "20.00"), line("V3", "00003", "30.00"), line("V4", "00001", "40.00", None, False),
            line("V5", "00001", "-5.50", "Non affecté")]
    crosswalk = spark.createDataFrame([("00001", 7, 100.0, "siret"), ("00002", None, None, None)],
                                      "cdcli string, client_crm_id_propose long, score double, methode string")
    return migration.apply_crosswalk(spark.createDataFrame(rows, LINE), crosswalk)


def test_crosswalk_gives_unmatched_lines_no_customer_and_score_0(migrated):
    got = {r.numpce: (r.client_crm_id_propose, r.score_matching, r.methode_matching) for r in migrated.collect()}
    assert got == {"V1": (7, 100.0, "siret"), "V2": (None, 0.0, None), "V3": (None, 0.0, None), "V4": (7, 100.0, "siret"), "V5": (7, 100.0, "siret")}


def test_unified_sales_take_valid_lines_of_matched_customers_only(spark, migrated):
    sales = spark.createDataFrame([(1, DAY, 5, 17, 3, 9, Decimal("1.25"), 2, "CRM")],
                                  "vente_id long, date_vente date, centre_cout_id long, compte_id long, produit_id long, client_id long, montant_reel decimal(18,2), quantite int, source string")
    centres = spark.createDataFrame([(1, "Ventes"), (0, "Non affecté")], "centre_cout_id long, libelle string")
    accounts = spark.createDataFrame([(16, "Ventes produits"), (17, "Autres")], "compte_id long, libelle string")
    rows = {tuple(r) for r in dimensional.unified_sales(sales, migrated, centres, accounts).collect()}
    assert rows == {("1", DAY, 5, 17, 3, 9, Decimal("1.25"), "CRM"), ("V1", DAY, 1, 16, None, 7, Decimal("10.00"), "ERP_LEGACY"),
                    ("V5", DAY, 0, 16, None, 7, Decimal("-5.50"), "ERP_LEGACY")}


def test_passed_through_marts_equal_their_staging(spark):
    budget = spark.createDataFrame([(1, "2024-02-01", 5, 16, 1, 10.005), (1, "2024-02-01", 5, 16, 1, 10.005), (2, "2024-02-30", 5, 16, 2, 1.0)],
                                   "budget_id long, periode string, centre_cout_id long, compte_id long, version_id long, montant_budget double")
    rows = sorted(tuple(r) for r in staging.stage_budget(budget).collect())
    assert [r[:5] for r in rows] == [(1, dt.date(2024, 2, 1), 5, 16, 1), (2, None, 5, 16, 2)] and rows[1][5] == Decimal("1.00")


def test_calendar_parts(spark):
    days = dimensional.date_dimension(spark, dt.date(2024, 2, 28), dt.date(2024, 4, 1)).orderBy("date").collect()
    assert len(days) == 34 and tuple(days[1]) == (dt.date(2024, 2, 29), 2024, 2, 1, dt.date(2024, 2, 1))
    assert tuple(days[-1]) == (dt.date(2024, 4, 1), 2024, 4, 2, dt.date(2024, 4, 1))


def test_values_and_invariants_that_fail(spark):
    rows = spark.createDataFrame([("a", 1), ("b", -1), ("b", 2), (None, None)], "kind string, amount int")
    assert [tuple(r) for r in quality.check_accepted_values(rows, "t", "kind", ["a"]).collect()] == [("t", "kind", "accepted_values", "b", 2)]
    assert [tuple(r) for r in quality.check_invariant(rows, "positive", F.col("amount") > 0, F.col("kind")).collect()] == [("positive", "b")]


def test_invariants_of_lines_and_events(spark):
    wh = Warehouse(spark, sf_dir("sf0.001"))
    wh.use_table("clean_erp", spark.createDataFrame([line("V1", "1", "-1.00"), line("V2", "1", "2.00", None, False), (*line("V3", "1", "2.00", None, False)[:9], None)], LINE))
    # Made-up events: a message without an error, an error without a message, and one as it should be.
    docs = [("e1", '{"event_type": "login", "message": "x"}'), ("e2", '{"event_type": "error"}'), ("e3", '{"event_type": "error", "message": "x"}')]
    wh.use_loaded("event", spark.createDataFrame(docs, "log_id string, doc string"))
    got = {tuple(r) for r in checks.invariant_failures(wh).collect()}
    assert got == {("negative_net_amount", "V1"), ("invalid_without_reason", "V3"), ("message_mismatch", "e1"), ("message_mismatch", "e2")}


def test_drift_report_chooses_tests_by_size_and_gives_a_verdict(spark):
    rows = [("reference" if i < 40 else "courant", float(i % 40 + (100 if i >= 40 else 0)), "same") for i in range(80)]
    halves = spark.createDataFrame(rows, "moitie string, amount double, kind string")
    small = {r.column_name: r for r in drift.drift_report(halves, ["amount"], ["kind"]).collect()}
    assert (small["amount"].method, small["amount"].statistic, small["amount"].drifted) == ("ks", 1.0, True)
    assert (small["kind"].method, small["kind"].p_value, small["kind"].drifted) == ("chi_square", 1.0, False)
    assert {(r.share, r.dataset_drift) for r in small.values()} == {(0.5, True)}
    large = {r.column_name: r for r in drift.drift_report(halves, ["amount"], ["kind"], small_baseline=39, share_threshold=0.6).collect()}
    # A shift by 100 over the population deviation of 0 to 39.
    assert large["amount"].method == "wasserstein" and large["amount"].statistic == pytest.approx(100 / ((40**2 - 1) / 12) ** 0.5)
    assert (large["kind"].method, large["kind"].statistic, large["kind"].dataset_drift) == ("jensen_shannon", 0.0, False)


def test_preview_and_personal_data(spark):
    rows = spark.range(50).withColumn("x", F.col("id") * 2)
    seen = reports.preview(rows, 7).collect()
    assert len(seen) == 7 and all(r.x == 2 * r.id for r in seen) and reports.preview(rows, 99).count() == 50
    columns = catalog.catalog_of(spark, {"a": rows.withColumn("EMail", F.lit("")), "b": rows, "c": rows.withColumn("email_sent", F.lit(1))})
    assert [tuple(r) for r in catalog.tag_personal_data(columns).collect()] == [("a", "pii")]
    linked = catalog.catalog_of(spark, {"client": rows, "order": rows.withColumn("client_id", F.lit(1)), "orders": rows.withColumn("order_id", F.lit(1))})
    assert {tuple(r) for r in catalog.infer_foreign_keys(linked).collect()} == {("order", "client_id", "client", "id"), ("orders", "order_id", "order", "id")}


def test_migration_report_counts_what_it_wrote(spark):
    data = sf_dir("sf0.001")
    report, wh = legacy.migrate_erp_legacy(spark, data).first(), Warehouse(spark, data)
    lines = wh.mart("fact_ventes_erp_migre")
    assert (report.lignes, report.valides, report.invalides) == (lines.count(), lines.where("ligne_valide").count(), lines.where("not ligne_valide").count())
    assert report.lignes == wh.accepted("erp").count() and report.codes_legacy == wh.raw("legacy_customer").count()
    assert report.tp + report.fp == report.codes_siret + report.codes_nom


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(warehouse.year_end_landing, warehouse.YEAR_END_LANDING_SQL), (warehouse.forecast_accuracy, warehouse.FORECAST_ACCURACY_SQL)])
def test_landing_and_accuracy_equal_reference_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, sf_dir(scale)), duck(sf_dir(scale)), sql)


def test_landing_of_known_and_missing_parts(spark):
    amounts = "periode date, centre_cout_id long, compte_id long, montant_reel decimal(18,2), montant_budget decimal(18,2), montant_forecast decimal(18,2)"
    def month(m, centre, *parts):
        return (dt.date(2025, m, 1), centre, 16, *[None if p is None else Decimal(p) for p in parts])
    figures = spark.createDataFrame([month(1, 1, 10, 5, 99), month(11, 1, 77, 5, 20), month(12, 2, None, None, 3), month(2, 3, None, 8, None)], amounts)
    got = {r.centre_cout_id: tuple(r)[2:] for r in controlling.year_end_landing(figures, figures, dt.date(2025, 10, 1)).collect()}
    assert got == {1: (10, 20, 30, 10, 20, 1), 2: (None, 3, 3, None, None, 1), 3: (None, None, None, 8, None, 2)}


def test_customer_history_finds_the_owner_of_every_sale(spark):
    sales = spark.createDataFrame([(7, DAY, Decimal(1)), (7, DAY, Decimal(1)), (None, None, Decimal(2))], "client_id long, date_vente date, montant_reel decimal(18,2)")
    lines = spark.createDataFrame([line("V1", "a", 10), line("V2", "b", 20), line("V3", "c", 30), line("V4", "a", 99, None, False)], LINE)
    crosswalk = spark.createDataFrame([("a", "A", 7), ("b", "B", None)], "cdcli string, rscli string, client_crm_id_propose long")
    customers = spark.createDataFrame([(7, "Seven", "CRM"), (10001, "B", "ERP_LEGACY_ONLY")], "client_id long, libelle string, source string")
    got = {tuple(r) for r in dimensional.customer_revenue(sales, lines, crosswalk, customers).collect()}
    assert got == {(7, 2024, "Seven", 3, 2, 10, 12), (10001, 2024, "B", 1, 0, 20, 20), (None, 2024, None, 1, 0, 30, 30), (None, None, None, 1, 2, 0, 2)}


def test_dashboards_are_filled_from_stored_marts(spark):
    import json
    data = sf_dir("sf0.001")
    report = {r.bloc: r for r in dashboards.export_dashboards(spark, data).collect()}
    assert len(report) == 10 and report["evolution_mensuelle"].total == report["kpis"].total
    with open(f"{Warehouse(spark, data).root}/dashboards/dashboards.json".replace("file:", ""), encoding="utf-8") as file:
        document = {block["bloc"]: block for block in json.load(file)}
    assert {name: len(block["lignes"]) for name, block in document.items()} == {name: r.nb_lignes for name, r in report.items()}


def test_a_lookup_can_skip_most_row_groups(spark):
    wh = Warehouse(spark, sf_dir("sf0.1"))
    stored = legacy.store_erp_lines(wh, {"parquet.block.size": "65536", "parquet.page.size": "8192", "parquet.block.size.row.check.min": "100"})
    raw = wh.raw("erp_export_line")
    wanted = [r.numpce for r in raw.select("numpce").distinct().orderBy("numpce").limit(10).collect()]
    found, expected = migration.record_lookup(stored, wanted), migration.record_lookup(raw, wanted)
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 0
    groups = [pq.ParquetFile(f.replace("file://", "")).metadata for f in stored.inputFiles()]
    spans = [m.row_group(g).column(m.schema.names.index("numpce")).statistics for m in groups for g in range(m.num_row_groups)]
    touched = sum(any(s.min <= w <= s.max for w in wanted) for s in spans)
    assert len(spans) >= 4 and touched <= len(spans) // 4


def test_match_quality_of_known_proposals(spark):
    rows = spark.createDataFrame([(1, 1), (2, 3), (4, None), (None, 5), (None, None)], "client_crm_id_verite long, client_crm_id_propose long")
    got = matching.match_quality(rows).first()
    assert (got.tp, got.fp, got.fn, got.precision, got.recall) == (1, 2, 1, pytest.approx(1 / 3), 0.5)
