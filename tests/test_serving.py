"""Publication, storage report, closing pack and governed reads over the sf0.01 feeds."""

import csv
import datetime as dt
import glob
import os

import pytest
from support import sf_dir

from pilotage.operators import governance
from pilotage.operators.governance import AccessRefused
from pilotage.plans import serving
from pilotage.plans.context import Warehouse
from pilotage.sources.publish import read_commit, read_table

DATA = sf_dir("sf0.01")


def test_publication_is_partitioned_by_month_within_retention(spark):
    published = serving.publish_governed_variance(spark, DATA, as_of=dt.date(2026, 8, 21))
    expected = serving.apply_retention(spark, DATA, as_of=dt.date(2026, 8, 21))
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0
    root = f"{Warehouse(spark, DATA).root}/serving"
    commit = read_commit(spark, f"{root}/fct_ecarts_reel_budget")
    months = sorted(folder.rsplit("/")[-1] for folder in commit.folders)
    assert months and all(m >= "mois=2024-08" or m == "mois=__HIVE_DEFAULT_PARTITION__" for m in months)
    assert read_commit(spark, f"{root}/dim_centre_cout").partition_by is None


def test_storage_report_describes_published_tables(spark):
    report = {r.table_name: r for r in serving.storage_report(spark, DATA).collect()}
    fact = report["fct_ecarts_reel_budget"]
    assert fact.nb_lignes == serving.apply_retention(spark, DATA).count()
    assert fact.partition == "mois" and fact.retention_jours == 730 and fact.taille_mo > 0
    assert report["dim_compte"].partition is None and report["dim_compte"].retention_jours is None
    wh = Warehouse(spark, DATA)
    assert (report["dim_centre_cout"].nb_lignes, report["dim_compte"].nb_lignes) == (wh.centres.count(), 40)


def test_closing_pack_is_one_ordered_csv_file(spark):
    rows = serving.monthly_closing_extract(spark, DATA, closing_month="2025-09").collect()
    folder = f"{Warehouse(spark, DATA).root}/cloture".replace("file:", "")
    path = f"{folder}/liasse_ecarts_2025-09.csv"
    assert os.path.isfile(path)
    with open(path, encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["periode", "centre_cout_id", "compte_id", "montant_reel", "montant_budget", "ecart", "ecart_pct"]
    assert len(lines) - 1 == len(rows)
    assert [line[:3] for line in lines[1:]] == [[str(r.periode), str(r.centre_cout_id), str(r.compte_id)] for r in rows]
    again = serving.monthly_closing_extract(spark, DATA, closing_month="2025-09").count()
    assert again == len(rows) and len(glob.glob(f"{folder}/liasse_ecarts_2025-09.csv")) == 1


def test_ungranted_profile_is_refused_tagged_columns(spark):
    with pytest.raises(AccessRefused):
        serving.governed_variance_read(spark, DATA, profile="rh-viewer")
    untagged = serving.governed_variance_read(spark, DATA, profile="rh-viewer", columns=["periode", "ecart_pct"])
    assert untagged.count() == 0
    granted = serving.governed_variance_read(spark, DATA, profile="direction-viewer")
    assert granted.count() == serving.apply_retention(spark, DATA).count()
    assert serving.governed_variance_read(spark, DATA, profile="rh-viewer", columns=[]).count() == 0
    assert serving.governed_variance_read(spark, DATA, profile="pdg-viewer", columns=[]).count() == granted.count()


def test_every_mart_is_published_with_the_rules_that_its_readers_meet(spark):
    rows = {(r.table_name, r.profile): r for r in serving.publish_governed_marts(spark, DATA).collect()}
    assert len(rows) == 20
    wh = Warehouse(spark, DATA)
    for name, frame, amount in (("fct_ventes_reel", wh.conformed_sales, "montant_reel"), ("fct_budget", wh.budget, "montant_budget"),
                                ("fct_allocation_couts", wh.allocation, "montant_alloue")):
        total = frame.agg({amount: "sum"}).first()[0]
        seen, refused = rows[name, "pdg-viewer"], rows[name, "rh-viewer"]
        assert (seen.nb_lignes, seen.montants_lisibles, seen.total) == (frame.count(), True, total)
        assert (refused.nb_lignes, refused.montants_lisibles, refused.total) == (0, False, None)
        path = serving.serving_path(wh, name)
        assert governance.read_published(spark, path, "pdg-viewer", [amount]).count() == seen.nb_lignes
        with pytest.raises(AccessRefused):
            governance.read_published(spark, path, "rh-viewer", [amount])


def test_a_budget_revision_rewrites_only_the_months_that_it_changed(spark):
    report = {r.mois: r for r in serving.republish_changed_months(spark, DATA).collect()}
    assert report[dt.date(2024, 7, 1)].statut == "supprime" and report[dt.date(2025, 1, 1)].statut == "inchange"
    assert {report[dt.date(2025, m, 1)].statut for m in range(7, 13)} == {"modifie"}
    wh = Warehouse(spark, DATA)
    published = read_table(spark, serving.serving_path(wh, "fct_ecarts_reel_budget")).drop("mois")
    expected = serving.apply_retention(spark, DATA)
    assert published.exceptAll(expected).isEmpty() and expected.exceptAll(published).isEmpty()
    assert {r.status for r in serving.publish_variance(wh).collect()} == {"unchanged"}
