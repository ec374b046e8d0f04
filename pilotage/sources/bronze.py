"""Bronze runs, dead letters and raw loads.

Accepted rows of a flow land under ``<root>/bronze/<flow>/<run_ts>/`` as JSON lines and rejects
under ``<root>/rejects/<flow>/<run_ts>/``. Writing a run overwrites exactly that run's folder, so a
rerun after a stop replaces it instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pilotage.sources.publish import filesystem

RUN_TS_FORMAT = "%Y%m%dT%H%M%SZ"


def run_stamp(at: dt.datetime | None = None) -> str:
    """Run stamp ``yyyyMMdd'T'HHmmss'Z'`` in UTC."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return at.strftime(RUN_TS_FORMAT)


def stamp_time(run_ts: str) -> dt.datetime:
    """The time that a run stamp stands for."""
    return dt.datetime.strptime(run_ts, RUN_TS_FORMAT).replace(tzinfo=dt.timezone.utc)


def run_path(root: str, zone: str, flow: str, run_ts: str) -> str:
    """Folder of one run of a flow in a zone (bronze or rejects)."""
    return f"{root}/{zone}/{flow}/{run_ts}"


def as_json_ready(df: DataFrame) -> DataFrame:
    """Dates become ISO text; every other column is written as is."""
    return df.select(*[F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
                       if isinstance(f.dataType, DateType) else F.col(f.name) for f in df.schema.fields])


def write_run(df: DataFrame, root: str, zone: str, flow: str, run_ts: str) -> int:
    """Write one run of a flow as gzipped JSON lines (explicit nulls kept), replacing that run if present.

    Returns the number of rows, counted while they are written. A run without rows leaves no folder.
    """
    path, seen = run_path(root, zone, flow, run_ts), Observation()
    counted = as_json_ready(df).observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").option("ignoreNullFields", "false").json(path, compression="gzip")
    rows = int(seen.get.get("rows", 0))
    if not rows:
        fs, written = filesystem(df.sparkSession, path)
        fs.delete(written, True)
    return rows


def record_run(spark: SparkSession, root: str, flow: str, run_ts: str, accepted: int, rejected: int) -> None:
    """Store the row counts of a run under ``<root>/runs/<flow>/<run_ts>/``, empty runs included."""
    record = spark.createDataFrame([(flow, run_ts, accepted, rejected)],
                                   "flow string, run_ts string, accepted long, rejected long")
    record.write.mode("overwrite").json(run_path(root, "runs", flow, run_ts))


def list_runs(spark: SparkSession, root: str, flow: str, zone: str = "bronze") -> list[str]:
    """Completed runs of a flow that hold rows, oldest first (listing is metadata only)."""
    fs, base = filesystem(spark, f"{root}/{zone}/{flow}")
    if not fs.exists(base):
        return []
    runs = []
    for status in fs.listStatus(base):
        if not status.isDirectory():
            continue
        sizes = {s.getPath().getName(): s.getLen() for s in fs.listStatus(status.getPath())}
        if "_SUCCESS" in sizes and any(size for name, size in sizes.items() if name.startswith("part-")):
            runs.append(status.getPath().getName())
    return sorted(runs)


def newest_record(spark: SparkSession, root: str, flow: str) -> tuple[str, int] | None:
    """(run stamp, accepted rows) of the flow's newest run, whether or not it held rows."""
    fs, base = filesystem(spark, f"{root}/runs/{flow}")
    stamps = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()) if fs.exists(base) else []
    if not stamps:
        return None
    record = spark.read.schema("accepted long").json(run_path(root, "runs", flow, stamps[-1])).first()
    return stamps[-1], record.accepted


def read_run(spark: SparkSession, root: str, flow: str, run_ts: str, schema: StructType) -> DataFrame:
    """Accepted rows of one run; a run that accepted none has no folder and gives no rows."""
    path = run_path(root, "bronze", flow, run_ts)
    fs, folder = filesystem(spark, path)
    return spark.read.schema(schema).json(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def read_latest_run(spark: SparkSession, root: str, flow: str, schema: StructType) -> tuple[str | None, DataFrame]:
    """(run stamp, rows) of the newest run of the flow that holds rows; no run gives (None, empty)."""
    runs = list_runs(spark, root, flow)
    if not runs:
        return None, spark.createDataFrame([], schema)
    latest = runs[-1]
    return latest, spark.read.schema(schema).json(run_path(root, "bronze", flow, latest))


def json_schema_of(schema: StructType) -> StructType:
    """Schema used to read a bronze run back: dates were written as text."""
    return StructType([StructField(f.name, StringType() if isinstance(f.dataType, DateType) else f.dataType, True)
                       for f in schema.fields])


def records_of(raw: DataFrame, schema: StructType) -> DataFrame:
    """The records of a raw table under their declared schema."""
    record = raw.select(F.from_json("data", json_schema_of(schema)).alias("r")).select("r.*")
    return record.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_raw(rows: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw-table form of a run: a distinct positive id, the load time and the record as one JSON object."""
    return rows.select(
        (F.monotonically_increasing_id() + 1).alias("id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("data"))
