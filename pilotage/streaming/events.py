"""The application log read as a stream.

Validation is stateless, so each micro-batch is judged row by row and appended: accepted rows
to bronze and rejects to the dead letter, each batch under its own batch folder, written with
overwrite so a replayed batch after a restart replaces itself. Staging keeps one row per
``log_id`` with streaming deduplication state (no watermark, so a late copy is still dropped and
a late event is still kept); the state store holds one key per distinct event.
Progress lives in checkpoint folders under the output folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.operators import contracts as C
from pilotage.operators import staging
from pilotage.session import output_root
from pilotage.sources.schemas import RAW_SCHEMAS
from pilotage.sources.tables import table_path


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a file stream: its folder of Parquet files, or the single file of that name."""
    path = table_path(data_dir, "app_log")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_folder = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(RAW_SCHEMAS["app_log"])
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "app_log.parquet").parquet(data_dir)


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{name}/{key}"


def validate_event_stream(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the validation stream to the end of the available input; returns (bronze, rejects) folders."""
    root = _stream_root(spark, data_dir, "app_events_validation")
    accepted_dir, rejected_dir = f"{root}/bronze", f"{root}/rejects"

    def land(batch: DataFrame, batch_id: int) -> None:
        # A file's split holds many times its size in documents: deal them out, so that no task keeps a whole split.
        judged = C.validate_documents(batch.hint("rebalance", "log_id"), C.EVENT).persist()
        try:
            judged.filter(F.size(C.ERRORS) == 0).write.mode("overwrite").parquet(f"{accepted_dir}/batch={batch_id}")
            judged.filter(F.size(C.ERRORS) > 0).write.mode("overwrite").parquet(f"{rejected_dir}/batch={batch_id}")
        finally:
            judged.unpersist()

    query = (_source(spark, data_dir).writeStream.foreachBatch(land)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return accepted_dir, rejected_dir


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log as a stream, then return every judged row from both sinks."""
    accepted_dir, rejected_dir = validate_event_stream(spark, data_dir)
    schema = "log_id string, doc string, errors array<string>, motif_rejet string, batch long"
    read = spark.read.schema(schema)
    return read.parquet(accepted_dir).unionByName(read.parquet(rejected_dir)).drop("batch")


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the typed event table incrementally from the log stream."""
    root = _stream_root(spark, data_dir, "app_events_staging")
    table = f"{root}/table"
    accepted = C.accepted(C.validate_documents(_source(spark, data_dir), C.EVENT))
    typed = staging.type_events(accepted.dropDuplicates(["log_id"]))
    query = (typed.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(typed.schema).parquet(table)
