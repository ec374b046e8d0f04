"""Lineage searches, feed landings and data-test reports on small inputs worked out by hand."""

import pytest
from pyspark.sql import functions as F
from support import sf_dir

from pilotage.operators import catalog, controlling
from pilotage.plans import checks, ingest
from pilotage.plans.context import Warehouse
from pilotage.sources import bronze

EDGES = [("raw", "a", "prep", "a"), ("raw", "a", "prep", "a"), ("prep", "a", "fact", "x"), ("raw", "b", "fact", "x"),
         ("fact", "x", "report", "x"), ("report", "x", "prep", "a"), ("other", "z", "other", "y")]


@pytest.mark.parametrize("start,direction,expected", [
    (("raw", "a"), "downstream", {("prep", "a", 1), ("fact", "x", 2), ("report", "x", 3)}),
    (("fact", "x"), "upstream", {("prep", "a", 1), ("raw", "b", 1), ("raw", "a", 2), ("report", "x", 2), ("fact", "x", 3)}),
    (("raw", None), "downstream", {("prep", None, 1), ("fact", None, 1), ("report", None, 2)}),
    (("absent", "a"), "upstream", set()),
])
def test_lineage_closure_ends_on_cycles_with_shortest_depths(spark, tmp_path, start, direction, expected):
    edges = spark.createDataFrame(EDGES, "src_table string, src_column string, dst_table string, dst_column string")
    rows = catalog.lineage_closure(edges, str(tmp_path), *start, direction).collect()
    assert len(rows) == len(expected)
    assert {(r.table_name, r.column_name, r.depth) for r in rows} == expected


def test_covered_centres_follow_the_tree_through_cycles(spark, tmp_path):
    centres = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)],
                                    "centre_cout_id long, centre_parent_id long")
    pairs = [tuple(r) for r in controlling.covered_centres(centres, str(tmp_path)).collect()]
    assert sorted(pairs) == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3), (4, 4), (4, 5), (5, 4), (5, 5), (6, 6)]


def test_a_rerun_replaces_the_landed_run_and_its_record(spark):
    wh, stamp = Warehouse(spark, sf_dir("sf0.001")), "20260102T030405Z"
    first = ingest.land_feed(wh, "account", stamp)
    assert ingest.land_feed(wh, "account", stamp) == first
    accepted, rejected = first
    assert accepted + rejected == wh.raw("gl_account").count() and rejected == 3
    for zone, rows in (("bronze", accepted), ("rejects", rejected)):
        assert spark.read.json(bronze.run_path(wh.root, zone, "finance/dim_compte", stamp)).count() == rows
    record = spark.read.json(bronze.run_path(wh.root, "runs", "finance/dim_compte", stamp)).collect()
    assert [(r.accepted, r.rejected) for r in record] == [first]


def test_a_run_without_accepted_rows_leaves_a_record(spark):
    wh, stamp = Warehouse(spark, sf_dir("sf0.001") + "/"), "20260102T030406Z"
    wh.raw = lambda name: spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet").where("compte_id > 40")
    assert ingest.land_feed(wh, "account", stamp) == (0, 3)
    record = spark.read.json(bronze.run_path(wh.root, "runs", "finance/dim_compte", stamp)).first()
    assert (record.accepted, record.rejected) == (0, 3)


def test_tests_that_cannot_run_are_reported_as_errors(spark):
    wh = Warehouse(spark, sf_dir("sf0.001"))
    wh.use_table("conformed_sales", wh.conformed_sales.withColumn(
        "source", F.when(F.raise_error(F.lit("made up for the test")).isNull(), F.col("source"))))
    report = {(r.test_name, r.target): r for r in checks.quality_results(wh).collect()}
    broken = report["accepted_values", "conformed_sales.source"]
    assert broken.status == "error" and report["unique", "gl_account.compte_id"].status == "pass"
    passed = sum(r.status == "pass" for r in report.values())
    assert broken.passed_share == pytest.approx(passed / len(report), abs=5e-5)
