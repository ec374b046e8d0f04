"""Exports, raw loads, foreign keys, control totals, snapshots and answer checks against values worked out apart."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from support import duck, sf_dir

from pilotage.operators import catalog, contracts, drift
from pilotage.plans import catalog as catalog_jobs
from pilotage.plans import checks, ingest, warehouse
from pilotage.plans.context import FEEDS, Warehouse
from pilotage.sources import bronze, files
from pilotage.sources.publish import materialize, read_table
from pilotage.sources.schemas import RAW_SCHEMAS

SMALL = sf_dir("sf0.001")


def test_unreadable_cells_are_dead_lettered_with_their_text(spark, tmp_path):
    # Made-up export lines with quotes, a line break, a bad amount and a bad parent centre.
    (tmp_path / "cost_centre").mkdir()
    (tmp_path / "cost_centre" / "a.csv").write_text(
        'centre_cout_id,code,libelle,responsable,centre_parent_id\n1,CC001," Siège ""A"", Paris\nNord",Ann,\n'
        "2,CC002,Lyon,,1\n3,CC003,Nice,Bob,n/a\n4x,CC004,Brest,Eve,1\n", encoding="utf-8")
    schema = RAW_SCHEMAS["cost_centre"]
    rows = files.scan_export(spark, str(tmp_path / "cost_centre"), schema, ",", "UTF-8", contracts.UNREADABLE)
    judged = contracts.validate(rows, contracts.CENTRE, unreadable=contracts.UNREADABLE).orderBy("code").collect()
    assert judged[0].libelle == ' Siège "A", Paris\nNord' and judged[0].centre_parent_id is None and judged[1].responsable == ""
    assert [r.errors for r in judged] == [[], ["responsable:minLength"], ["centre_parent_id:type"], ["centre_cout_id:type"]]
    assert [r.cellules_illisibles for r in judged[2:]] == [{"centre_parent_id": "n/a"}, {"centre_cout_id": "4x"}]
    assert contracts.accepted(contracts.validate(rows, contracts.CENTRE, unreadable=contracts.UNREADABLE)).columns == schema.fieldNames()


def test_exported_files_give_the_same_verdicts_as_the_feeds(spark, tmp_path):
    wh = Warehouse(spark, SMALL)
    for table, separator, encoding in ingest.EXPORT_FILES.values():
        files.write_csv_legacy(wh.raw(table), f"{tmp_path}/{table}", encoding, separator)
    report = {r.flow: r for r in ingest.ingest_exports(wh, str(tmp_path), "20260103T000000Z").collect()}
    assert len(report) == 6
    for feed in ("account", "budget", "forecast", "erp"):
        row, validated = report[FEEDS[feed].flow], wh.validated(feed)
        assert (row.accepted, row.rejected) == (wh.accepted(feed).count(), contracts.rejected(validated).count())
    texts = wh.accepted("account").select(F.length(F.concat("code_compte", "libelle", "nature")).alias("n"))
    assert report["finance/dim_compte"].nb_caracteres == texts.agg(F.sum("n")).first()[0]


def test_all_flows_are_loaded_and_staged_from_their_raw_tables(spark):
    # Another spelling of the folder has output of its own, where these late runs don't hide those of other tests.
    stamp, data = "20991231T000000Z", sf_dir("./sf0.001")
    rows = {r.flow: r for r in ingest.load_all_flows_to_raw(spark, data, stamp).collect()}
    wh = Warehouse(spark, data)
    assert len(rows) == 10 and {r.run_ts for r in rows.values()} == {stamp} and {r.statut for r in rows.values()} == {"charge"}
    assert rows["crm/fact_ventes_reel"].nb_lignes == wh.accepted("sale").count()
    for name, frame in (("stg_finance__fact_budget", wh.budget), ("stg_crm__fact_ventes_reel", wh.crm_sales), ("stg_logs__app_events", wh.events)):
        staged = wh.mart(name)
        assert staged.dtypes == frame.dtypes and staged.exceptAll(frame).isEmpty() and frame.exceptAll(staged).isEmpty()
    # A newer run that accepted nothing leaves the raw table as it was.
    empty = contracts.validate(wh.raw("gl_account").where("compte_id > 40"), contracts.ACCOUNT)
    ingest.land_rows(wh, "account", empty, "20991231T000001Z")
    path = ingest.raw_path(wh.root, "finance/dim_compte")
    before = read_table(spark, path).count()
    assert ingest.load_newest_run(wh, "account") == ("finance/dim_compte", "finance_dim_compte", "20991231T000001Z", 0, "vide")
    assert read_table(spark, path).count() == before == 40
    fs, folder = bronze.filesystem(spark, bronze.run_path(wh.root, "bronze", "finance/dim_compte", "20991231T000001Z"))
    assert not fs.exists(folder)


def test_a_lost_row_or_cent_upsets_the_control(spark):
    assert [r.equilibre for r in checks.reconcile_source_to_marts(spark, SMALL).collect()] == [True] * 4
    wh = Warehouse(spark, SMALL)
    lost = wh.budget.where(F.col("budget_id") != wh.budget.agg(F.min("budget_id")).first()[0])
    materialize(lost, wh.mart_path("fct_budget"))
    first = wh.forecast.agg(F.min("forecast_id")).first()[0]
    off = wh.forecast.withColumn("montant_forecast", (F.col("montant_forecast") + F.when(F.col("forecast_id") == first, 0.01).otherwise(0)).cast("decimal(18,2)"))
    materialize(off, wh.mart_path("fct_forecast"))
    rows = {r.flow: r for r in checks.reconcile(wh).collect()}
    assert [rows[f].equilibre for f in ("crm_sale", "erp_export_line", "budget_line", "forecast_line")] == [True, True, False, False]
    assert rows["budget_line"].nb_fait == wh.budget.count() - 1


DISCOVERED_SQL = """SELECT count(c.v), count(c.v) - count(k.v), count(DISTINCT k.v) * 1.0 / (SELECT count(*) FROM {kt})
FROM (SELECT {c} AS v FROM {t}) c LEFT JOIN (SELECT {k} AS v FROM {kt}) k ON c.v = k.v WHERE c.v IS NOT NULL"""


def test_foreign_keys_are_those_of_a_comparison_of_all_columns(spark):
    data = sf_dir("odd")
    found = {tuple(r)[:4]: r for r in catalog_jobs.discover_foreign_keys(spark, data).collect()}
    con, kinds = duck(data), {}
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            if f.dataType.simpleString() in ("bigint", "string"):
                kinds[table, f.name] = f.dataType.simpleString()
    keys = []
    for t, c in kinds:
        rows, filled, distinct = con.execute(f"SELECT count(*), count({c}), count(DISTINCT {c}) FROM {t}").fetchone()
        keys += [(t, c)] if rows and rows == filled == distinct else []
    expected = set()
    for (t, c), kind in kinds.items():
        for kt, k in keys:
            if kinds[kt, k] == kind and (t, c) != (kt, k):
                rows, orphans, used = con.execute(DISCOVERED_SQL.format(t=t, c=c, kt=kt, k=k)).fetchone()
                if rows and (rows - orphans) * 100 >= 95 * rows:
                    expected.add((t, c, kt, k))
                    row = found[t, c, kt, k]
                    assert (row.nb_lignes, row.nb_orphelines) == (rows, orphans)
                    assert row.part_utilisee == pytest.approx(used, abs=5.1e-5) and row.couverture == pytest.approx(1 - orphans / rows, abs=5.1e-5)
    assert set(found) == expected and ("crm_sale", "client_id", "crm_customer", "client_id") in expected


def test_a_snapshot_is_stored_once_and_a_changed_table_shows_up(spark, tmp_path):
    wh = Warehouse(spark, SMALL)
    wh.mart_path = lambda name: f"{tmp_path}/{name}"
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    before = spark.createDataFrame([(1, "a", "x")], "id int, a string, b string")
    after = spark.createDataFrame([(1, None, 2.0)], "id long, a string, c double")
    for _ in range(2):
        history = catalog_jobs.take_snapshot(wh, {"t": before}, first)
    assert history.count() == 3
    history = catalog_jobs.take_snapshot(wh, {"t": after}, second)
    changes = {(r.column_name, r.change) for r in catalog.snapshot_diff(history, first, second).collect()}
    assert changes == {("id", "retyped"), ("a", "emptied"), ("b", "removed"), ("c", "added")}


def test_wrong_and_failing_answers_lower_the_accuracy(spark):
    rows = {r.case_id: r for r in checks.execution_accuracy(spark, SMALL).collect()}
    assert {case for case, r in rows.items() if not r.correct} == {"q09", "q10"} and len(rows) == 10
    assert {r.execution_accuracy for r in rows.values()} == {0.8}


def test_only_text_that_is_one_object_is_an_event(spark):
    # A made-up event that names its customer twice.
    doc = ('{"timestamp": "2025-01-01T00:00:00", "event_type": "login", "niveau": "info", "client_id": "x", "client_id": 7, '
           '"session_id": "s", "user_agent": "u"}')
    docs = [doc, f" {doc}\n", doc + "x", doc + doc, f"{doc},{doc}", f"[{doc}]", doc[:-1], "", None]
    rows = spark.createDataFrame(list(enumerate(docs)), "log_id int, doc string")
    judged = contracts.validate_documents(rows, contracts.EVENT).orderBy("log_id").collect()
    assert [r.errors for r in judged] == [[], []] + [["doc:parse"]] * 7


@pytest.mark.parametrize("dof", [1, 7, 500, 19_999, 20_001, 10**6, 10**8])
@pytest.mark.parametrize("z", [-4.0, -1.0, 0.0, 0.5, 3.0])
def test_chi_square_tail_is_right_at_any_degrees_of_freedom(dof, z):
    statistic = dof + z * math.sqrt(2 * dof)
    if statistic <= 0:
        return
    got = drift._chi2_sf(statistic, dof)
    # Simpson's rule over the density, in units of its standard deviation.
    width, steps = min(40.0, 40.0 + z), 40_000
    def density(x):
        return math.exp((dof / 2 - 1) * math.log(x) - x / 2 - dof / 2 * math.log(2) - math.lgamma(dof / 2)) if x > 0 else 0.0
    if dof < 10**6:
        scale = math.sqrt(2 * dof)
        xs = [statistic + scale * width * i / steps for i in range(steps + 1)]
        area = sum((1 if i in (0, steps) else 4 if i % 2 else 2) * density(x) for i, x in enumerate(xs)) * scale * width / steps / 3
        assert got == pytest.approx(area, abs=1e-6)
    else:
        # For many degrees of freedom: the normal tail with Edgeworth's corrections for skewness and kurtosis.
        skew, kurtosis = math.sqrt(8 / dof), 12 / dof
        phi = math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail = math.erfc(z / math.sqrt(2)) / 2 + phi * (skew / 6 * (z * z - 1) + kurtosis / 24 * (z**3 - 3 * z) + skew**2 / 72 * (z**5 - 10 * z**3 + 15 * z))
        assert got == pytest.approx(tail, abs=1e-6)
