"""Hand-worked cases for the operators, on small rows built here (names and ids are made up)."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pilotage.functions.hashing import anonymize
from pilotage.functions.names import normalize_name
from pilotage.operators import contracts as C
from pilotage.operators import controlling, dimensional, drift, forecast, governance, matching, migration, quality, reports

D = Decimal


def variance_of(spark, actual_rows, budget_rows):
    actuals = spark.createDataFrame(actual_rows, "periode date, centre_cout_id long, compte_id long, montant_reel decimal(18,2)")
    budget = spark.createDataFrame(budget_rows, "periode date, centre_cout_id long, compte_id long, version_id long, montant_budget decimal(18,2)")
    return {(r.centre_cout_id, r.montant_budget): r for r in controlling.budget_variance(actuals, budget).collect()}


def test_variance_percent_rounds_half_away_from_zero(spark):
    m = dt.date(2025, 1, 1)
    rows = variance_of(spark, [(m, 1, 16, D("247658.00"))], [(m, 1, 16, 1, D("152759.00"))])
    assert rows[(1, D("152759.00"))].ecart_pct == 62.1
    assert rows[(1, D("152759.00"))].ecart == D("94899.00")


def test_variance_one_sided_and_zero_budget(spark):
    m = dt.date(2025, 1, 1)
    rows = variance_of(spark, [(m, 1, 16, D("100.00")), (m, 2, 16, D("100.00"))], [(m, 2, 16, 1, D("0.00"))])
    assert rows[(1, None)].ecart is None and rows[(1, None)].ecart_pct is None
    assert rows[(2, D("0.00"))].ecart == D("100.00") and rows[(2, D("0.00"))].ecart_pct is None


def test_variance_repeats_actual_per_budget_version_and_null_keys_never_match(spark):
    m = dt.date(2025, 7, 1)
    actuals = [(m, 1, 16, D("10.00")), (None, 1, 16, D("5.00"))]
    budget = [(m, 1, 16, 2, D("8.00")), (m, 1, 16, 3, D("9.00")), (None, 1, 16, 2, D("1.00"))]
    got = variance_of(spark, actuals, budget)
    assert got[(1, D("8.00"))].montant_reel == D("10.00") and got[(1, D("9.00"))].montant_reel == D("10.00")
    assert got[(1, D("1.00"))].montant_reel is None
    assert got[(1, None)].montant_reel == D("5.00")


def sales_frame(spark, rows):
    return spark.createDataFrame(rows, "centre_cout_id long, montant_reel decimal(18,2)")


def test_allocation_three_equal_centres(spark):
    rows = [(1, D("10.00")), (2, D("10.00")), (3, D("10.00")), (0, D("100.00"))]
    out = controlling.cost_allocation(sales_frame(spark, rows)).collect()
    assert len(out) == 3
    assert all(r.cle_repartition == D("0.3333") and r.montant_alloue == D("33.33") for r in out)


def test_allocation_without_pool_keeps_keys_and_null_amounts(spark):
    out = controlling.cost_allocation(sales_frame(spark, [(1, D("30.00")), (2, D("10.00"))])).collect()
    keys = {r.centre_cout_id: r for r in out}
    assert keys[1].cle_repartition == D("0.7500") and keys[2].cle_repartition == D("0.2500")
    assert all(r.montant_alloue is None for r in out)


def test_allocation_zero_total_gives_nulls(spark):
    out = controlling.cost_allocation(sales_frame(spark, [(1, D("10.00")), (2, D("-10.00")), (0, D("5.00"))])).collect()
    assert all(r.cle_repartition is None and r.montant_alloue is None for r in out)


def test_phase_budget_seasonal_factor(spark):
    budget = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 1, 1, D("3000.00"))],
                                   "periode date, centre_cout_id long, compte_id long, version_id long, montant_budget decimal(18,2)")
    got = {r.periode.month: r.montant for r in controlling.phase_budget(budget).collect()}
    assert [got[m] for m in (1, 2, 3, 4)] == [D("2900.00"), D("3100.00"), D("3300.00"), D("2700.00")]
    assert len(got) == 12


def test_rolling_forecast_projects_mean_after_each_revision(spark):
    budget = spark.createDataFrame([(1, 1, D("10.00")), (1, 1, D("20.01"))],
                                   "centre_cout_id long, compte_id long, montant_budget decimal(18,2)")
    out = controlling.rolling_forecast(budget, revisions=(dt.date(2025, 7, 1),), horizon=6).collect()
    assert sorted(r.periode_cible for r in out) == [dt.date(2025, m, 1) for m in range(8, 13)] + [dt.date(2026, 1, 1)]
    assert {r.montant_forecast for r in out} == {D("15.01")}


def test_alerts_strictly_above_threshold_largest_first(spark):
    m = dt.date(2025, 1, 1)
    variance = spark.createDataFrame(
        [(m, 1, 16, D("120.00"), D("100.00"), D("20.00"), 20.0), (m, 2, 16, D("120.10"), D("100.00"), D("20.10"), 20.1),
         (m, 1, 17, D("75.00"), D("100.00"), D("-25.00"), -25.0)],
        "periode date, centre_cout_id long, compte_id long, montant_reel decimal(18,2), montant_budget decimal(18,2), ecart decimal(18,2), ecart_pct double")
    centres = spark.createDataFrame([(1, "Ventes"), (2, "Marketing")], "centre_cout_id long, libelle string")
    accounts = spark.createDataFrame([(16, "Ventes produits"), (17, "Autres produits")], "compte_id long, libelle string")
    out = controlling.budget_alerts(variance, centres, accounts).collect()
    assert [r.ecart_pct for r in out] == [-25.0, 20.1]
    assert out[0].message == ("⚠️ Dépassement budgétaire — Ventes / Autres produits (2025-01-01) : réel 75.00€ vs "
                              "budget 100.00€, écart -25.0%")


ERP_COLUMNS = "cdsoc string, numpce string, cdcli string, rscli string, cdcc string, cdcpt string, dtpce string, qte string, mtht string, mttva string, mtttc string, flgano string"


def erp_line(cdcc="CC1", dtpce="05/01/2023", mtht="3265,50"):
    return ("0001", "V000001", "00024", "DUPONT SARL", cdcc, "758000", dtpce, "7", mtht, "653,10", "3918,60", "0")


def test_erp_contract_dates(spark):
    lines = spark.createDataFrame([erp_line(dtpce="00/00/0000"), erp_line(dtpce="31/02/2024")], ERP_COLUMNS)
    judged = {r.dtpce: r for r in C.validate(lines, C.ERP_LINE).collect()}
    assert judged["00/00/0000"].errors == ["dtpce:pattern"]
    assert judged["31/02/2024"].errors == []
    cleaned = migration.clean_erp_lines(C.accepted(C.validate(lines, C.ERP_LINE))).collect()
    assert len(cleaned) == 1 and cleaned[0].date_piece is None and cleaned[0].ligne_valide


def test_erp_centre_codes(spark):
    lines = spark.createDataFrame([erp_line(cdcc=" CC1 "), erp_line(cdcc=""), erp_line(cdcc="02"), erp_line(cdcc="cc1")],
                                  ERP_COLUMNS)
    got = [(r.centre_cout_libelle, r.ligne_valide, r.motif_rejet) for r in migration.clean_erp_lines(lines).collect()]
    assert got == [("Ventes", True, None), ("Non affecté", True, None), (None, False, "centre_cout_inconnu"),
                   (None, False, "centre_cout_inconnu")]


def test_erp_amounts_keep_sign_and_comma(spark):
    lines = spark.createDataFrame([erp_line(mtht="-12,05")], ERP_COLUMNS)
    assert migration.clean_erp_lines(lines).first().montant_ht == D("-12.05")


def events(spark, docs):
    return spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "log_id string, doc string")


BASE_EVENT = '"timestamp": "2024-01-01T00:00:00", "event_type": "view_product", "niveau": "info", "client_id": 5, "session_id": "s", "user_agent": "agent"'


def test_event_contract_keeps_missing_null_and_mistyped_apart(spark):
    docs = ["{" + BASE_EVENT + "}", "{" + BASE_EVENT + ', "produit_id": null}', "{" + BASE_EVENT + ', "produit_id": "1"}',
            "{" + BASE_EVENT + ', "produit_id": 12.0}', '{"timestamp": 5}', '{"a": 1', "[1, 2]",
            "{" + BASE_EVENT + ', "ip": "10.0.0.1"}', "{" + BASE_EVENT.replace('"client_id": 5', '"client_id": 0') + "}"]
    got = [r.errors for r in C.validate_documents(events(spark, docs), C.EVENT).orderBy(F.col("log_id").cast("int")).collect()]
    assert got[0] == [] and got[3] == []
    assert got[1] == ["produit_id:type"] and got[2] == ["produit_id:type"]
    assert got[4] == sorted(["timestamp:type", "event_type:required", "niveau:required", "client_id:required",
                             "session_id:required", "user_agent:required"])
    assert got[5] == ["doc:parse"] and got[6] == ["doc:parse"]
    assert got[7] == ["ip:additionalProperties"]
    assert got[8] == ["client_id:minimum"]


def test_typed_contract_null_breaks_type_and_enum(spark):
    customers = spark.createDataFrame([(1, "CLI00001", "Société A", None, "12345678901234"),
                                       (0, "CLI0001", "", "PME", "1234567890123")],
                                      "client_id long, code string, libelle string, segment string, siret string")
    got = [r.errors for r in C.validate(customers, C.CUSTOMER).orderBy(F.col("client_id").desc()).collect()]
    assert got[0] == ["segment:enum", "segment:type"]
    assert got[1] == ["client_id:minimum", "code:pattern", "libelle:minLength", "siret:pattern"]


def test_pattern_must_match_whole_value(spark):
    df = spark.createDataFrame([("0001\n",)], "cdsoc string")
    contract = C.Contract("t", (C.Rule("cdsoc", "string", pattern=r"^[0-9]{4}$"),))
    assert C.validate(df, contract).first().errors == ["cdsoc:pattern"]


def test_hash_of_name(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "name string")
    got = [r.h for r in df.select(anonymize(F.col("name"), "").alias("h")).collect()]
    assert got[0] == "Salarie_ca978112ca"
    assert got[1].startswith("Salarie_") and len(got[1]) == 18
    assert got[2] is None


def test_date_dimension_spans_five_years(spark):
    assert dimensional.date_dimension(spark).count() == 1826


@pytest.mark.parametrize("raw,expected", [("Lefèvre S.A.R.L.", "LEFEVRE"), ("Petit et Fils", "PETIT"),
                                          ("Martin Sanchez", "MARTINNCHEZ"), ("Cœur", "CUR"), ("㎏ Nord", "KG NORD"), ("𝐀bc", "ABC"), ("  Ã‰ric   SAS ", "ARIC"),
                                          (None, None)])
def test_normalize_name(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "name string")
    assert df.select(normalize_name(F.col("name")).alias("n")).first().n == expected


def test_golden_customers_number_legacy_only_codes(spark):
    crm = spark.createDataFrame([(5, "CLI00005", "Alpha", "PME", "12345678901234")],
                                "client_id long, code string, libelle string, segment string, siret string")
    crosswalk = spark.createDataFrame([("CLI7", "Ruiz", None), ("00009", "Ruiz", None), ("00003", "Aubert", None),
                                       ("00004", "Alpha", 5)],
                                      "cdcli string, rscli string, client_crm_id_propose long")
    got = {r.client_id: (r.code, r.libelle, r.source) for r in dimensional.golden_customers(crm, crosswalk).collect()}
    assert got[10001] == ("00003", "Aubert", "ERP_LEGACY_ONLY")
    assert got[10002] == ("00009", "Ruiz", "ERP_LEGACY_ONLY")
    assert len(got) == 3


def test_default_account_must_be_unique(spark):
    two = spark.createDataFrame([(16, "Ventes produits"), (99, "Ventes produits")], "compte_id long, libelle string")
    with pytest.raises(Exception, match="exactly one account"):
        dimensional.default_account(two).collect()


def test_holt_continues_a_line_and_skips_short_series(spark):
    points = [(1, 16, dt.date(2024, m, 1), D(100 + 10 * (m - 1))) for m in range(1, 13)]
    points += [(2, 16, dt.date(2024, 1, 1), D(5)), (2, 16, dt.date(2024, 2, 1), D(6))]
    rows = spark.createDataFrame(points, "centre_cout_id long, compte_id long, periode date, montant_reel decimal(18,2)")
    series = forecast.build_series(rows, min_points=6)
    assert {r.centre_cout_id: r.eligible for r in series.collect()} == {1: True, 2: False}
    out = forecast.holt_forecast(series, 3, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).orderBy("periode").collect()
    assert [r.periode for r in out] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    for r, want in zip(out, (220, 230, 240)):
        assert abs(float(r.montant_reel_prevu) - want) <= 0.01 * want


def halves_frame(spark, ref, cur):
    rows = [(i, "reference", float(v)) for i, v in enumerate(ref)] + [(len(ref) + i, "courant", float(v)) for i, v in enumerate(cur)]
    return spark.createDataFrame(rows, "vente_id long, moitie string, x double")


def test_ks_detects_shift_and_identical_halves(spark):
    import random
    rnd = random.Random(7)
    ref = [rnd.gauss(100, 10) for _ in range(200)]
    cur = [rnd.gauss(1000, 10) for _ in range(200)]
    shifted = drift.drift_ks(halves_frame(spark, ref, cur), ["x"]).first()
    assert shifted.statistic == 1.0 and shifted.p_value < 0.01 and shifted.drifted
    same = drift.drift_ks(halves_frame(spark, ref, ref), ["x"]).first()
    assert same.statistic == 0.0 and same.p_value == 1.0 and not same.drifted


def test_ks_p_value_matches_the_kolmogorov_series(spark):
    df = spark.createDataFrame([(d,) for d in (0.05, 0.1, 0.2)], "d double")
    got = [r.p for r in df.select(drift.ks_p_value(F.col("d"), F.lit(200.0), F.lit(200.0)).alias("p")).collect()]
    for d, p in zip((0.05, 0.1, 0.2), got):
        lam = d * math.sqrt(100.0)
        exact = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 2000))
        assert abs(p - min(1.0, max(0.0, exact))) < 0.005


def test_chi_square_tail():
    assert abs(drift._chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(drift._chi2_sf(11.070497693516351, 5) - 0.05) < 1e-9
    assert abs(drift._chi2_sf(2.0, 4) - 0.7357588823428847) < 1e-9


def test_wasserstein_of_a_shift(spark):
    out = drift.drift_wasserstein(halves_frame(spark, [0, 1, 2, 3], [1, 2, 3, 4]), ["x"]).first()
    assert abs(out.distance - 1.0 / math.sqrt(1.25)) < 1e-9


def test_jensen_shannon_of_disjoint_categories(spark):
    rows = [(1, "reference", "a"), (2, "courant", "b")]
    df = spark.createDataFrame(rows, "vente_id long, moitie string, c string")
    out = drift.drift_jensen_shannon(df, ["c"]).first()
    assert abs(out.distance - math.sqrt(math.log(2))) < 1e-9


def test_compare_results_ignores_order_names_and_cents(spark):
    a = spark.createDataFrame([(100.001, 2), (50.0, 1)], "x double, n long")
    b = spark.createDataFrame([(1, 50.0), (2, 100.0)], "k long, v double")
    assert quality.compare_results(a, b).first().equal
    c = spark.createDataFrame([(1, 50.0), (2, 100.5)], "k long, v double")
    assert not quality.compare_results(a, c).first().equal
    d = spark.createDataFrame([(1, 50.0)], "k long, v double")
    assert not quality.compare_results(a, d).first().equal


VARIANCE_DDL = "periode date, centre_cout_id long, compte_id long, montant_reel decimal(18,2), montant_budget decimal(18,2), ecart decimal(18,2), ecart_pct double"


def test_access_rules(spark):
    v = spark.createDataFrame([(dt.date(2025, 1, 1), 1, 16, D("10.00"), D("8.00"), D("2.00"), 25.0),
                               (dt.date(2025, 2, 1), 1, 16, D("5.00"), None, None, None)], VARIANCE_DDL)
    audit = {r.profile: r for r in governance.access_audit(v).collect()}
    assert audit["finance-viewer"].nb_lignes == 2 and audit["finance-viewer"].total_reel == D("15.00")
    assert audit["rh-viewer"].nb_lignes == 0 and not audit["rh-viewer"].montants_lisibles
    assert audit["rh-viewer"].total_reel is None
    with pytest.raises(governance.AccessRefused):
        governance.governed_read(v, "rh-viewer", ["periode", "montant_reel"])
    assert governance.governed_read(v, "rh-viewer", ["periode", "ecart_pct"]).count() == 0
    read = governance.governed_read(v, "pdg-viewer", ["periode", "ecart_pct"])
    assert read.count() == 2
    with pytest.raises(Exception):
        read.filter("montant_reel > 0").collect()


def test_retention_expires_a_month_by_its_end(spark):
    v = spark.createDataFrame([(dt.date(2024, 7, 1), 1, 16, None, None, None, None),
                               (dt.date(2024, 8, 1), 1, 16, None, None, None, None),
                               (None, 1, 16, None, None, None, None)], VARIANCE_DDL)
    kept = {r.periode for r in governance.retention(v, dt.date(2026, 8, 21)).collect()}
    assert kept == {dt.date(2024, 8, 1), None}


def test_top_variances_breaks_ties_by_keys(spark):
    m = dt.date(2025, 1, 1)
    v = spark.createDataFrame([(m, 2, 16, D("1.00"), D("0.00"), D("1.00"), None), (m, 1, 16, D("1.00"), D("2.00"), D("-1.00"), -50.0)],
                              VARIANCE_DDL)
    centres = spark.createDataFrame([(1, "A"), (2, "B")], "centre_cout_id long, libelle string")
    accounts = spark.createDataFrame([(16, "Ventes produits")], "compte_id long, libelle string")
    out = reports.top_variances(v, centres, accounts, k=1).collect()
    assert [(r.centre, r.periode) for r in out] == [("A", "2025-01")]


def test_lookup_by_list_and_by_frame(spark):
    centres = spark.createDataFrame([(1, "Ventes"), (2, "Marketing"), (3, "Production")], "centre_cout_id long, libelle string")
    assert [r.libelle for r in migration.lookup(centres, "centre_cout_id", [2]).collect()] == ["Marketing"]
    keys = spark.createDataFrame([(1,), (3,), (3,), (9,)], "id long")
    assert sorted(r.libelle for r in migration.lookup(centres, "centre_cout_id", keys).collect()) == ["Production", "Ventes"]


def test_centre_code_stripped_of_any_surrounding_whitespace(spark):
    lines = spark.createDataFrame([erp_line(cdcc="\tCC3 \n"), erp_line(cdcc=" \t ")], ERP_COLUMNS)
    got = [r.centre_cout_libelle for r in migration.clean_erp_lines(lines).collect()]
    assert got == ["Production", "Non affecté"]


def test_names_that_only_share_a_word_are_no_candidates(spark):
    legacy = spark.createDataFrame([("MANUFACTURE GILPERLAN",)], "nom string")
    master = spark.createDataFrame([("MANUFACTURE BOVADANCO",), ("MANUFACTURE GILPERLEN",)], "nom string")
    found = matching.name_candidates(legacy, master)
    assert {r.nom_master for r in found.collect()} == {"MANUFACTURE GILPERLEN"}
    # Few bytes make many pairs, so the join keeps its partitions.
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
