"""Assign documents to training shards by jump consistent hashing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A key jumps about ln(shards) times; the chance of more jumps than this is below 1e-40 for a million shards.
MAX_JUMPS = 96
# Rows of a shard are numbered in this many slices, so that no task holds a whole shard.
SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of `key` among `shards`. Appending a shard moves keys only into the new one.

    A null key counts as one key of its own.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(2.0**53)
        landing = F.floor(F.least((state["next"] + 1) / draw, F.lit(float(shards)))).cast("long")
        jumped = F.struct(state["next"].alias("shard"), landing.alias("next"))
        return F.when(state["next"] < shards, jumped).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))

    def landed(state: Column) -> Column:
        return F.when(state["next"] >= shards, state["shard"]).otherwise(F.raise_error(F.lit("a key needs more jumps")).cast("long"))

    return F.aggregate(steps, start, jump, landed).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its shard, its gapless place there, and its shard once one more is appended.

    Equal rows keep one place each. A null text has size 1 and the checksum of an empty one. Other columns
    of `docs` are ignored, whatever their names.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    # Repeated rows are counted before the shuffle and spread out again after it, so they never meet in one task.
    counted = (
        rows.groupBy("doc_id", "size", "text_crc32")
        .agg(F.count("*").alias("copies"))
        .select(
            "*",
            jump_shard(F.col("doc_id"), shards).alias("shard"),
            jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
            F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(SLICES)).alias("slice"),
        )
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy("shard", "slice")
        .agg(F.sum("copies").alias("in_slice"))
        .select("shard", "slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("offset"))
    )
    inside = (
        Window.partitionBy("shard", "slice")
        .orderBy("doc_id", "size", "text_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("offset") + F.coalesce(F.sum("copies").over(inside), F.lit(0))
    placed = counted.join(offsets, ["shard", "slice"]).withColumn("first", first)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.explode(F.sequence("first", F.col("first") + F.col("copies") - 1)).alias("slot"),
        "grown_shard",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of eight shards."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 8)
