"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.pilotage.output.dir"
SALT_CONF = "spark.pilotage.salt"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams remember every event id: keep that state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.legacy.javaCharsets": "true",
    # An object that repeats a key is still one JSON object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "pilotage", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which marts, bronze runs and reports are written.

    Taken from ``spark.pilotage.output.dir`` when set, else from the session's
    warehouse folder, which a cluster points at shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pilotage"
    return root.rstrip("/")


def anonymisation_salt(spark: SparkSession) -> str:
    """Salt for hashing personal names; supplied by the run, never stored."""
    return spark.conf.get(SALT_CONF, "") or ""
