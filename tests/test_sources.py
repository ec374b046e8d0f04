"""Readers and writers: exact round trips through the export formats, bronze runs and raw loads."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from support import sf_dir

from pilotage.plans import ingest
from pilotage.plans.context import Warehouse
from pilotage.sources import bronze, files
from pilotage.sources.schemas import RAW_SCHEMAS
from pilotage.sources.tables import read_raw


def test_legacy_csv_round_trip_keeps_empty_fields(spark):
    lines = read_raw(spark, sf_dir("sf0.01"), "erp_export_line")
    folder = tempfile.mkdtemp(prefix="legacy-csv-")
    files.write_csv_legacy(lines, f"{folder}/export", encoding="windows-1252")
    back = files.scan_csv_legacy(spark, f"{folder}/export", lines.columns, encoding="windows-1252")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    assert back.filter(F.col("cdcc") == "").count() > 0


def test_typed_csv_casts_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="typed-csv-")
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write("id,montant,libelle\n1,12.50,Société\n,,\n3,abc,x\n")
    rows = files.scan_csv_typed(spark, f"{folder}/a.csv", ["id", "montant", "libelle"], integers=["id"],
                                decimals=["montant"]).collect()
    assert [tuple(r) for r in rows] == [(1, __import__("decimal").Decimal("12.50"), "Société"), (None, None, None),
                                        (3, None, "x")]


def test_jsonl_and_documents(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-")
    # made-up log documents for the test, one with a store id and one truncated
    with open(f"{folder}/docs.jsonl", "w", encoding="utf-8") as fh:
        fh.write('{"_id": "x1", "a": 1, "b": null}\n\n{"a": 2}\n{"a": 3\n')
    docs = [r.doc for r in files.scan_documents(spark, f"{folder}/docs.jsonl").collect()]
    assert json.loads(docs[0]) == {"a": 1, "b": None} and json.loads(docs[1]) == {"a": 2} and docs[2] == '{"a": 3'
    rows = files.scan_jsonl(spark, f"{folder}/docs.jsonl", RAW_SCHEMAS["app_log"]).count()
    assert rows == 3


def test_bronze_run_reload(spark):
    data = sf_dir("sf0.001")
    wh = Warehouse(spark, data)
    report = {r.flow: r for r in ingest.ingest_feeds(spark, data, "20260101T000000Z").collect()}
    sales = report["crm/fact_ventes_reel"]
    assert sales.accepted + sales.rejected == wh.raw("crm_sale").count()
    again = {r.flow: r for r in ingest.ingest_feeds(spark, data, "20260101T000000Z").collect()}
    assert again == report
    loaded = ingest.load_latest_run(spark, wh.root, "sale", dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    assert loaded.count() == sales.accepted
    assert loaded.select("id").distinct().count() == sales.accepted
    first = json.loads(loaded.first().data)
    assert isinstance(first["vente_id"], int) and len(first["date"]) == 10 and isinstance(first["montant_reel"], float)
    schema = bronze.json_schema_of(RAW_SCHEMAS["crm_sale"])
    run, rows = bronze.read_latest_run(spark, wh.root, "crm/fact_ventes_reel", schema)
    assert run == "20260101T000000Z" and rows.count() == sales.accepted


def test_bronze_runs_are_compressed_and_read_back(spark):
    import os
    root = tempfile.mkdtemp(prefix="bronze-")
    rows = spark.createDataFrame([(n, None if n % 7 == 0 else "same text " * 20) for n in range(500)], "id long, text string")
    assert bronze.write_run(rows, root, "bronze", "flow", "20240101T000000Z") == 500
    folder = bronze.run_path(root, "bronze", "flow", "20240101T000000Z")
    assert sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)) < 500 * 200 / 4
    assert sorted(bronze.read_run(spark, root, "flow", "20240101T000000Z", rows.schema).collect()) == sorted(rows.collect())
