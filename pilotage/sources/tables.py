"""Scans of the raw feeds, one Parquet table each, always under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pilotage.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of one raw feed's Parquet table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema; Parquet pushes filters and prunes columns."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
