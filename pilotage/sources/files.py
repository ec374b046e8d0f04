"""Readers for the source systems: JDBC tables, typed and legacy CSV exports, JSON lines and
document-store exports. Every reader takes a declared schema or reads text; none infers types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole table or a ``(query) alias`` from a relational source.

    With a numeric ``partition_column`` and its bounds, the read is split into ``num_partitions``
    parallel range queries instead of one connection reading everything.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                        .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def scan_csv_typed(spark: SparkSession, path: str, columns: Sequence[str], integers: Sequence[str] = (),
                   decimals: Sequence[str] = (), decimal_type: str = "decimal(18,2)") -> DataFrame:
    """UTF-8 CSV with a header, read as text; listed columns are cast, an empty or bad value gives null."""
    text = StructType([StructField(c, StringType(), True) for c in columns])
    raw = spark.read.schema(text).option("header", "true").option("encoding", "UTF-8").csv(path)
    out = []
    for c in columns:
        col = F.when(F.trim(F.col(c)) != "", F.col(c))
        if c in integers:
            col = col.try_cast("long")
        elif c in decimals:
            col = col.try_cast(decimal_type)
        out.append(col.alias(c) if c in integers or c in decimals else F.col(c))
    return raw.select(*out)


def scan_csv_legacy(spark: SparkSession, path: str, columns: Sequence[str], encoding: str = "windows-1252",
                    separator: str = ";", header: bool = True) -> DataFrame:
    """Legacy export: every field text, ``;``-separated, cp1252 (or latin-1) encoded.

    An empty field is an empty string, never null, as the export writes it (Spark's CSV reader
    yields null for it, so nulls are put back to ''). ``windows-1252`` needs
    ``spark.sql.legacy.javaCharsets=true``.
    """
    text = StructType([StructField(c, StringType(), True) for c in columns])
    raw = (spark.read.schema(text).option("header", str(header).lower()).option("sep", separator)
                .option("encoding", encoding).option("escape", '"').option("multiLine", "true")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return raw.fillna("", subset=list(columns))


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def scan_export(spark: SparkSession, path: str, schema: StructType, separator: str, encoding: str,
                unreadable: str) -> DataFrame:
    """Exported CSV files under a declared schema of text and number columns.

    An empty cell is empty text, or null in a number column. A cell of a number column that holds
    anything else is null too, and the map column ``unreadable`` keeps its text under the column's name.
    Cells may hold line breaks, so a file is read by one task: large exports should be several files.
    """
    allow_java_charsets(spark)
    raw = scan_csv_legacy(spark, path, schema.fieldNames(), encoding, separator)
    numbers = [f for f in schema.fields if not isinstance(f.dataType, StringType)]

    def value(f: StructField) -> Column:
        return F.when(F.col(f.name).rlike(NUMBER), F.col(f.name).try_cast(f.dataType))

    failed = [F.when((F.col(f.name) != "") & value(f).isNull(), F.struct(F.lit(f.name).alias("k"), F.col(f.name).alias("v")))
              for f in numbers]
    texts = F.map_from_entries(F.array_compact(F.array(*failed))) if failed else F.create_map().cast("map<string,string>")
    return raw.select(*[value(f).alias(f.name) if f in numbers else F.col(f.name) for f in schema.fields],
                      texts.alias(unreadable))


def allow_java_charsets(spark: SparkSession) -> None:
    """Let the session read and write encodings such as windows-1252, which Spark refuses by default."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_csv_legacy(df: DataFrame, path: str, encoding: str = "windows-1252", separator: str = ";") -> None:
    """Write text columns in the legacy export layout (used to hand data back to the legacy system)."""
    allow_java_charsets(df.sparkSession)
    (df.write.mode("overwrite").option("header", "true").option("sep", separator).option("encoding", encoding)
       .option("emptyValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").csv(path))


def scan_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Newline-delimited JSON under a declared schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_documents(spark: SparkSession, path: str, id_field: str = "_id") -> DataFrame:
    """A document-store export (one JSON object per line) as ``doc`` text without its store id.

    Absent keys stay absent: each document is kept as text, re-serialised from its parsed object
    minus ``id_field``; unparsable lines are kept as they are, for the contract to reject.
    """
    lines = spark.read.text(path).filter(F.trim(F.col("value")) != "")
    obj = F.try_variant_get(F.try_parse_json(F.col("value")), "$", "map<string,variant>")
    without_id = F.map_filter(obj, lambda k, v: k != F.lit(id_field))
    doc = F.when(obj.isNull(), F.col("value")).otherwise(F.to_json(without_id))
    return lines.select(doc.alias("doc"))
