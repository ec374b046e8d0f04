"""Catalog and lineage tables: personal-data tags, inferred foreign keys, lineage closure and
schema snapshots. Inputs are tables: ``columns(system, table, column, ordinal, type)`` and
``edges(src_table, src_column, dst_table, dst_column)``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from pilotage.functions.money import share_rounded
from pilotage.functions.parsing import schema_change_message
from pilotage.sources.publish import stage

CATALOG_SCHEMA = StructType([
    StructField("system", StringType(), False), StructField("table", StringType(), False),
    StructField("column", StringType(), False), StructField("ordinal", IntegerType(), False),
    StructField("type", StringType(), False)])


def catalog_of(spark: SparkSession, tables: Mapping[str, DataFrame], system: str = "raw") -> DataFrame:
    """One row per column of each table, from the frames' schemas."""
    rows = [(system, name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def tag_personal_data(columns: DataFrame, names: Sequence[str] = ("email",), tag: str = "pii") -> DataFrame:
    """Tables holding a column named like one of ``names``, ignoring case."""
    wanted = columns.sparkSession.createDataFrame([(n.lower(),) for n in names], "name string")
    hits = columns.join(F.broadcast(wanted), F.lower(F.col("column")) == F.col("name"), "left_semi")
    return hits.select(F.col("table").alias("table_name")).distinct().withColumn("tag", F.lit(tag))


def infer_foreign_keys(columns: DataFrame) -> DataFrame:
    """``x_id`` in table t points to table x, else xs, of the same system having an ``id`` column (t excluded)."""
    refs = (columns.filter(F.col("column").rlike(r"\A[a-z0-9_]+_id\z"))
                   .select("system", F.col("table").alias("src_table"), F.col("column").alias("src_column"),
                           F.regexp_extract("column", r"\A(.+)_id\z", 1).alias("stem")))
    targets = columns.filter(F.col("column") == "id").select("system", F.col("table").alias("dst_table")).distinct()
    exact = refs.join(targets, (refs.system == targets.system) & (F.col("dst_table") == F.col("stem")))
    exact = exact.select(refs.system, "src_table", "src_column", "dst_table", F.lit(0).alias("pref"))
    plural = refs.join(targets, (refs.system == targets.system) & (F.col("dst_table") == F.concat("stem", F.lit("s"))))
    plural = plural.select(refs.system, "src_table", "src_column", "dst_table", F.lit(1).alias("pref"))
    both = exact.unionByName(plural).filter(F.col("dst_table") != F.col("src_table"))
    best = both.groupBy("system", "src_table", "src_column").agg(F.min_by("dst_table", "pref").alias("dst_table"))
    return best.select("src_table", "src_column", "dst_table", F.lit("id").alias("dst_column"))


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values of all long and text columns with their row counts: table, column, value, nb.

    Values carry their type, so equal texts of different types stay apart. Long texts are represented
    by their SHA-256.
    """
    frames = []
    for name, df in tables.items():
        columns = [(f.name, f.dataType) for f in df.schema.fields if isinstance(f.dataType, (LongType, StringType))]
        if not columns:
            continue
        cells = [F.struct(F.lit(c).alias("column"), _tagged(F.col(c), kind).alias("value")) for c, kind in columns]
        frames.append(df.select(F.lit(name).alias("table"), F.explode(F.array(*cells)).alias("cell")))
    cells = reduce(DataFrame.unionByName, frames)
    return cells.select("table", "cell.column", "cell.value").groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("nb"))


def _tagged(value: Column, kind: DataType) -> Column:
    if isinstance(kind, LongType):
        return F.concat(F.lit("n"), value.cast("string"))
    return F.when(F.octet_length(value) > 64, F.concat(F.lit("h"), F.sha2(value, 256))).otherwise(F.concat(F.lit("t"), value))


def discover_foreign_keys(tables: Mapping[str, DataFrame], path: str, percent: int = 95) -> DataFrame:
    """Pairs of a column and a key that holds at least ``percent`` percent of the column's non-null rows.

    A key is a column without nulls and repeats. Columns are first reduced to their distinct values; then
    one join by value shows for all pairs at once which rows find a key value, and how many key values are used.
    Names play no part. Value counts are written under ``path``.
    """
    values = stage(column_values(tables), path)
    column = ["table", "column"]
    # One row per column of the catalog, whatever the size of the tables.
    sizes = values.groupBy(*column).agg(
        F.sum("nb").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("nb"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct"))
    is_key = F.col("distinct") == F.col("rows")
    keys = sizes.where(is_key).select(F.col("table").alias("dst_table"), F.col("column").alias("dst_column"),
                                      F.col("distinct").alias("held"))
    sources = sizes.select(F.col("table").alias("src_table"), F.col("column").alias("src_column"), F.col("filled").alias("nb_lignes"))
    of_keys = values.join(F.broadcast(sizes.where(is_key).select(*column)), column).select(
        F.col("table").alias("dst_table"), F.col("column").alias("dst_column"), "value")
    of_columns = values.select(F.col("table").alias("src_table"), F.col("column").alias("src_column"), "value", "nb")
    pairs = of_columns.join(of_keys, "value").where(
        (F.col("src_table") != F.col("dst_table")) | (F.col("src_column") != F.col("dst_column")))
    found = pairs.groupBy("src_table", "src_column", "dst_table", "dst_column").agg(
        F.sum("nb").alias("matched"), F.count(F.lit(1)).alias("used"))
    measured = found.join(F.broadcast(sources), ["src_table", "src_column"]).join(F.broadcast(keys), ["dst_table", "dst_column"])
    return measured.where(F.col("matched") * 100 >= F.col("nb_lignes") * percent).select(
        "src_table", "src_column", "dst_table", "dst_column", "nb_lignes",
        (F.col("nb_lignes") - F.col("matched")).alias("nb_orphelines"),
        share_rounded(F.col("matched"), F.col("nb_lignes"), 4).alias("couverture"),
        share_rounded(F.col("used"), F.col("held"), 4).alias("part_utilisee"))


def lineage_closure(edges: DataFrame, path: str, table: str, column: str | None = None,
                    direction: str = "upstream") -> DataFrame:
    """Every node reachable from (table[, column]) upstream (its sources) or downstream (its impact).

    The search goes one step at a time from the nodes found last, so cycles end it and each node is
    reported once, with its shortest depth. Steps are written under ``path``. A start on a cycle
    reaches itself.
    """
    near, far = ("dst", "src") if direction == "upstream" else ("src", "dst")
    node = ["table_name", "column_name"]

    def end(side: str) -> list[Column]:
        return [F.col(f"{side}_table"), F.lit("") if column is None else F.col(f"{side}_column")]

    steps = edges.select(*[c.alias(f"from_{n}") for c, n in zip(end(near), node)],
                         *[c.alias(n) for c, n in zip(end(far), node)]).distinct()
    steps = stage(steps, path)
    start = (F.col("from_table_name") == table) & (F.col("from_column_name") == (column or ""))
    found = reached = stage(steps.where(start).select(*node, F.lit(1).alias("depth")), path)
    depth = 1
    while not found.isEmpty():
        depth += 1
        last = found.select(*[F.col(n).alias(f"from_{n}") for n in node])
        following = steps.join(last, last.columns).select(*node).distinct()
        found = stage(following.join(reached, node, "left_anti").withColumn("depth", F.lit(depth)), path)
        reached = reached.unionByName(found)
    return reached.select("table_name", F.nullif("column_name", F.lit("")).alias("column_name"), "depth",
                          F.lit(direction).alias("direction"))


SNAPSHOT_SCHEMA = StructType([StructField("snapshot_ts", TimestampType(), False), *CATALOG_SCHEMA.fields,
                              StructField("filled", LongType())])


def profiled(tables: Mapping[str, DataFrame], system: str = "raw") -> DataFrame:
    """The catalog of some tables with the number of non-null rows of each column (``filled``)."""
    spark = next(iter(tables.values())).sparkSession
    counts = [df.agg(*[F.count(f"`{c}`").alias(c) for c in df.columns]).select(
        F.lit(name).alias("table"), F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("filled"))
                                                        for c in df.columns])).alias("c")).select("table", "c.*")
              for name, df in tables.items()]
    return catalog_of(spark, tables, system).join(reduce(DataFrame.unionByName, counts), ["table", "column"], "left").select(
        *CATALOG_SCHEMA.fieldNames(), "filled")


def add_snapshot(history: DataFrame | None, current: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """History plus the current catalog stamped ``taken_at``, unless that stamp is already stored."""
    stamped = current.select(F.lit(taken_at).cast("timestamp").alias("snapshot_ts"), *SNAPSHOT_SCHEMA.fieldNames()[1:])
    if history is None:
        return stamped
    new = stamped.join(history.select("snapshot_ts").distinct(), "snapshot_ts", "left_anti")
    return history.unionByName(new)


def snapshot_diff(history: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Columns added, removed, retyped, or left without any value, between two snapshots."""
    key = ["system", "table", "column"]

    def taken(at: dt.datetime, suffix: str) -> DataFrame:
        rows = history.filter(F.col("snapshot_ts") == F.lit(at).cast("timestamp"))
        return rows.select(*key, F.col("type").alias(f"type_{suffix}"), F.col("filled").alias(f"filled_{suffix}"))

    change = (F.when(F.col("type_avant").isNull(), F.lit("added"))
               .when(F.col("type_apres").isNull(), F.lit("removed"))
               .when(F.col("type_avant") != F.col("type_apres"), F.lit("retyped"))
               .when((F.col("filled_avant") > 0) & (F.col("filled_apres") == 0), F.lit("emptied")))
    joined = taken(before, "avant").join(taken(after, "apres"), key, "full")
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        F.col("table").alias("table_name"), F.col("column").alias("column_name"), "change", "type_avant", "type_apres",
        schema_change_message(F.col("table"), F.col("change"), F.lit(after).cast("timestamp")).alias("message"))
