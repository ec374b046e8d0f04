"""Global order statistics without a single-partition window.

Rows are range-partitioned on the ordering key, each range is numbered (or summed) locally,
and the totals of all earlier ranges are added back. The per-range totals hold one row per
range partition, so the only unpartitioned window runs over at most ``buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotage.session import output_root

_BUCKET = "_range_bucket"


def _fixed(ranged: DataFrame) -> DataFrame:
    """Checkpoint range-partitioned rows, so that every later use sees the same ranges.

    Range bounds come from a sample of each plan; two uses with different columns would sample, and
    so cut, differently.
    """
    context = ranged.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{output_root(ranged.sparkSession)}/checkpoints")
    return ranged.checkpoint()


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: Sequence[str | Column], buckets: int | None, prefix: Sequence[str] = ()) -> DataFrame:
    cols = [F.col(c) if isinstance(c, str) else c for c in (*prefix, *order)]
    return _fixed(df.repartitionByRange(_buckets(df, buckets), *cols).withColumn(_BUCKET, F.spark_partition_id()))


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number",
                      buckets: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order`` (which must be unique).

    Rows are range-partitioned and sorted within each range, so a row's local rank is its record
    number inside its partition: ``monotonically_increasing_id`` keeps the partition index in its
    upper 31 bits and the record number in the lower 33. No second shuffle is needed; the sizes of
    the ranges (one row per range) give each range's offset.
    """
    cols = [F.col(c) for c in order]
    ranged = _fixed(df.repartitionByRange(_buckets(df, buckets), *cols).sortWithinPartitions(*cols)
                      .withColumn(_BUCKET, F.spark_partition_id())
                      .withColumn("_local", F.monotonically_increasing_id()
                                  - F.shiftleft(F.col(_BUCKET).cast("long"), 33) + 1))
    sizes = ranged.groupBy(_BUCKET).agg(F.max("_local").alias("_size"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), _BUCKET)
                  .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
                  .drop("_local", "_offset", _BUCKET))


def running_totals(df: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str],
                   buckets: int | None = None) -> DataFrame:
    """Per group, cumulative sums of ``sums`` up to and including each row in ``order`` (unique per
    group), plus ``next_<order>``: the following value in the group, null for the last row."""
    ranged = _ranged(df, [order], buckets, prefix=groups)
    per_bucket = ranged.groupBy(*groups, _BUCKET).agg(
        *[F.sum(c).alias(f"_b_{c}") for c in sums], F.min(order).alias("_b_first"))
    within_group = Window.partitionBy(*groups).orderBy(_BUCKET)
    earlier = within_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups, _BUCKET,
        *[F.coalesce(F.sum(f"_b_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums],
        F.lead("_b_first").over(within_group).alias("_next_first"))
    local = Window.partitionBy(*groups, _BUCKET).orderBy(order)
    running = Window.partitionBy(*groups, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.select(
        *df.columns, _BUCKET,
        *[F.sum(c).over(running).alias(f"_r_{c}") for c in sums],
        F.lead(order).over(local).alias("_next_local"))
    out = out.join(offsets, [*groups, _BUCKET])
    return out.select(
        *df.columns,
        *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in sums],
        F.coalesce(F.col("_next_local"), F.col("_next_first")).alias(f"next_{order}"))
