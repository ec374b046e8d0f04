"""Stored tables: replacement in one step, readers of earlier versions, partial publication."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from pilotage.sources import publish


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_table_is_replaced_for_new_readers_and_kept_for_old_ones(spark, tmp_path):
    path = str(tmp_path / "mart")
    with pytest.raises(publish.TableMissing):
        publish.read_table(spark, path)
    first = publish.materialize(spark.range(3), path)
    other = publish.read_table(spark.newSession(), path)
    publish.materialize(spark.range(5).selectExpr("id", "'x' as text"), path, properties={"owner": "control"})
    assert first.count() == other.count() == 3
    assert rows_of(publish.read_table(spark, path)) == [(i, "x") for i in range(5)]
    assert publish.read_commit(spark, path).properties == {"owner": "control"} and publish.commits(spark, path) == [1, 2]
    publish.materialize(spark.range(0), path)
    assert rows_of(publish.read_table(spark, path)) == []


def test_a_written_version_that_was_not_committed_is_not_read(spark, tmp_path):
    path = str(tmp_path / "mart")
    publish.materialize(spark.range(3), path)
    publish.write_version(spark.range(9), path)
    assert publish.read_table(spark, path).count() == 3


def test_unused_folders_are_those_that_no_recent_reader_needs(spark, tmp_path):
    path = str(tmp_path / "mart")
    publish.materialize(spark.range(1), path)
    publish.materialize(spark.range(2), path)
    between = dt.datetime.now(dt.timezone.utc)
    publish.materialize(spark.range(3), path)
    folders = [next(iter(publish.read_commit(spark, path, n).folders)) for n in (1, 2, 3)]
    assert publish.unused_folders(spark, path, between) == [folders[0]]
    assert sorted(publish.unused_folders(spark, path, dt.datetime.now(dt.timezone.utc))) == sorted(folders[:2])
    assert publish.unused_folders(spark, path, between - dt.timedelta(days=1)) == []


SCHEMA = StructType().add("periode", "date").add("centre", "long").add("montant", "decimal(18,2)")


def months(spark, path, rows):
    df = spark.createDataFrame(rows, "periode string, centre int, montant double")
    report = publish.publish_partitioned(df.selectExpr("date(periode) periode", "centre", "montant"), path, SCHEMA)
    return {r.partition: (r.rows_before, r.rows_after, r.status) for r in report.collect()}


def test_a_publication_writes_only_months_that_changed(spark, tmp_path):
    path = str(tmp_path / "served")
    first = [("2025-01-01", 1, 1.5), ("2025-01-09", 1, 1.5), ("2025-02-01", 1, 2.0), ("2025-03-01", 2, 3.0), (None, 4, 4.0)]
    assert months(spark, path, first) == {m: (0, n, "created") for m, n in (("2025-01", 2), ("2025-02", 1), ("2025-03", 1), (None, 1))}
    kept = publish.read_commit(spark, path).folders
    # January in another order, February changed, March gone, April new.
    second = [first[1], first[0], ("2025-02-01", 1, 2.01), ("2025-04-01", 2, 3.0), (None, 4, 4.0)]
    assert months(spark, path, second) == {
        "2025-01": (2, 2, "unchanged"), "2025-02": (1, 1, "changed"), "2025-03": (1, 0, "removed"),
        "2025-04": (0, 1, "created"), None: (1, 1, "unchanged")}
    now = publish.read_commit(spark, path).folders
    assert {f.split("=")[-1] for f in kept if f in now} == {"2025-01", "__HIVE_DEFAULT_PARTITION__"}
    stored = publish.read_table(spark, path).where("mois is not null")
    assert [str(r.montant) for r in stored.orderBy("periode").collect()] == ["1.50", "1.50", "2.01", "3.00"]
    # The same rows, one of them once more.
    assert months(spark, path, [*second, second[0]])["2025-01"] == (2, 3, "changed")
    assert {status for _, _, status in months(spark, path, []).values()} == {"removed"}
    assert publish.read_table(spark, path).count() == 0


def test_a_publication_gives_way_to_another_writer(spark, tmp_path):
    path = str(tmp_path / "served")
    publish.materialize(spark.range(1), path)
    with pytest.raises(publish.TableChanged):
        publish._commit(spark, path, after=0, schema="{}", partition_by=None, folders={})
