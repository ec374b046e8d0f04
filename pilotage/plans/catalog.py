"""Catalog jobs over the raw feeds and the warehouse: personal-data tags, foreign keys, lineage, snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.operators import catalog
from pilotage.plans.context import Warehouse
from pilotage.sources.publish import commits, materialize, read_table
from pilotage.sources.schemas import RAW_TABLES
from pilotage.sources.tables import table_path


def stored(wh: Warehouse, name: str) -> DataFrame:
    """A raw feed under the schema of its own files."""
    return wh.spark.read.parquet(table_path(wh.data_dir, name))


def raw_catalog(wh: Warehouse) -> DataFrame:
    """Catalog of the raw feeds (system ``raw``), one row per column that their files have."""
    return catalog.catalog_of(wh.spark, {name: stored(wh, name) for name in RAW_TABLES})


def tag_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feeds holding a column named ``email``, tagged ``pii``."""
    return catalog.tag_personal_data(raw_catalog(Warehouse(spark, data_dir)))


def infer_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys guessed from ``x_id`` column names in the raw catalog."""
    return catalog.infer_foreign_keys(raw_catalog(Warehouse(spark, data_dir)))


def lineage_closure(spark: SparkSession, data_dir: str, table: str = "commun.calendrier",
                    column: str | None = "jour", direction: str = "downstream") -> DataFrame:
    """All that a table or column feeds (or, upstream, comes from); by default what the shared calendar's day touches."""
    edges = spark.read.parquet(table_path(data_dir, "lineage_edge"))
    path = Warehouse(spark, data_dir).mart_path("lineage_closure")
    return catalog.lineage_closure(edges, path, table, column, direction)


STAGED_AS = {"crm_sale": "stg_crm__fact_ventes_reel", "budget_line": "stg_finance__fact_budget",
             "forecast_line": "stg_finance__fact_forecast", "app_log": "stg_logs__app_events"}


def take_snapshot(wh: Warehouse, tables: dict[str, DataFrame], taken_at: dt.datetime) -> DataFrame:
    """Add the catalog of some tables to the stored history, once per time stamp, and return the history."""
    path = wh.mart_path("schema_snapshots")
    history = read_table(wh.spark, path) if commits(wh.spark, path) else None
    if history is not None and not history.where(F.col("snapshot_ts") == F.lit(taken_at).cast("timestamp")).isEmpty():
        return history
    return materialize(catalog.add_snapshot(history, catalog.profiled(tables), taken_at), path)


def schema_snapshot_diff(spark: SparkSession, data_dir: str,
                         before: dt.datetime = dt.datetime(2026, 1, 1),
                         after: dt.datetime = dt.datetime(2026, 2, 1)) -> DataFrame:
    """Columns added, removed, retyped or emptied when feeds become staging tables.

    The feeds as received are stored as the ``before`` snapshot and the same feeds once staged as the
    ``after`` snapshot. A stamp that the stored history has already is not taken again.
    """
    wh = Warehouse(spark, data_dir)
    take_snapshot(wh, {name: stored(wh, name) for name in STAGED_AS}, before)
    staged = {"crm_sale": wh.crm_sales, "budget_line": wh.budget, "forecast_line": wh.forecast, "app_log": wh.events}
    return catalog.snapshot_diff(take_snapshot(wh, staged, after), before, after)


def discover_foreign_keys(spark: SparkSession, data_dir: str, percent: int = 95) -> DataFrame:
    """Foreign keys that the feeds' own values show, with coverage and orphans."""
    wh = Warehouse(spark, data_dir)
    return catalog.discover_foreign_keys({name: wh.raw(name) for name in RAW_TABLES}, wh.mart_path("column_values"), percent)
