"""Stored tables that any session can open by path, and exports of single files.

A table is a folder with data under ``version=<id>`` and one small record per commit under
``_commits``. A write adds a version and then a record that names the folders it consists of, in one
step: readers find the old table or the new one, never none or a mix, and frames over an earlier
version stay valid. A version may share folders with earlier ones, so a publication can replace single
partitions. Folders that no recent commit names are listed by :func:`unused_folders`; removing
them is left to the storage's own housekeeping.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS = "_commits"


class TableMissing(LookupError):
    """Raised when nothing was ever committed at a path."""


class TableChanged(RuntimeError):
    """Raised when another writer committed between a partial replacement's read and its commit."""


@dataclass(frozen=True)
class Commit:
    """What a table consists of: its schema, partition column, folders and what is known of each."""

    number: int
    schema: str
    partition_by: str | None
    folders: dict[str, dict]
    written_at: str = ""
    properties: dict = field(default_factory=dict)


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = filesystem(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _rename(spark: SparkSession, source, target, overwrite: bool) -> None:
    """Rename a file in one step; without ``overwrite`` an existing target is an error."""
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename").getEnumConstants()
    chosen = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    chosen[0] = next(o for o in options if str(o) == ("OVERWRITE" if overwrite else "NONE"))
    context.rename(source, target, chosen)


def commits(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's commits, oldest first."""
    return [int(n.removesuffix(".json")) for n in _names(spark, f"{path}/{COMMITS}") if n[0].isdigit()]


def read_commit(spark: SparkSession, path: str, number: int | None = None) -> Commit:
    """One commit of a table, the newest by default."""
    numbers = commits(spark, path)
    if not numbers:
        raise TableMissing(f"no table at {path}")
    fs, record = filesystem(spark, f"{path}/{COMMITS}/{number or numbers[-1]:012d}.json")
    stream = fs.open(record)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Commit(**json.loads(text))


def _commit(spark: SparkSession, path: str, after: int | None = None, **content) -> Commit:
    """Store the next commit. With ``after``, it must directly follow that one."""
    while True:
        last = max(commits(spark, path), default=0)
        if after is not None and last != after:
            raise TableChanged(f"{path} was written by another job")
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        commit = Commit(number=last + 1, written_at=now, **content)
        fs, staged = filesystem(spark, f"{path}/{COMMITS}/_{uuid.uuid4().hex}")
        stream = fs.create(staged)
        stream.write(json.dumps(asdict(commit)).encode())
        stream.close()
        try:
            _rename(spark, staged, filesystem(spark, f"{path}/{COMMITS}/{last + 1:012d}.json")[1], overwrite=False)
            return commit
        except Py4JJavaError as error:
            fs.delete(staged, False)
            if "FileAlreadyExists" not in str(error.java_exception):
                raise


def _read(spark: SparkSession, path: str, commit: Commit) -> DataFrame:
    schema = StructType.fromJson(json.loads(commit.schema))
    if not commit.folders:
        return spark.createDataFrame([], schema)
    added = [StructField("version", StringType())]
    if commit.partition_by:
        added.append(StructField(commit.partition_by, StringType()))
    stored = StructType([f for f in schema.fields if f.name != commit.partition_by] + added)
    reader = spark.read.schema(stored).option("basePath", path)
    return reader.parquet(*[f"{path}/{folder}" for folder in commit.folders]).select(*[F.col(f"`{c}`") for c in schema.fieldNames()])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a stored table."""
    return _read(spark, path, read_commit(spark, path))


def write_version(df: DataFrame, path: str, partition_by: str | None = None, options: dict | None = None) -> Commit:
    """Write ``df`` under a version of its own, without making it the table's current one."""
    folder = f"version={uuid.uuid4().hex}"
    writer = df.write.options(**(options or {}))
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer.parquet(f"{path}/{folder}")
    folders = [folder]
    if partition_by:
        folders = [f"{folder}/{n}" for n in _names(df.sparkSession, f"{path}/{folder}") if n.startswith(f"{partition_by}=")]
    return Commit(0, df.schema.json(), partition_by, {f: {} for f in folders})


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result under ``path`` and read it back, which cuts the lineage."""
    return _read(df.sparkSession, path, write_version(df, path))


def materialize(df: DataFrame, path: str, partition_by: str | None = None, properties: dict | None = None,
                options: dict | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` in one step and return what was written.

    ``properties`` are kept with the table, ``options`` go to the Parquet writer.
    """
    written = write_version(df, path, partition_by, options)
    _commit(df.sparkSession, path, schema=written.schema, partition_by=partition_by, folders=written.folders,
            properties=properties or {})
    return _read(df.sparkSession, path, written)


REPORT = "partition string, rows_before long, rows_after long, status string"


def publish_partitioned(df: DataFrame, path: str, schema: StructType, month_col: str = "periode",
                        partition_col: str = "mois", properties: dict | None = None) -> DataFrame:
    """Bring a table partitioned by month up to ``df``, writing only the months whose rows changed.

    Rows are cast to ``schema``. Returns one row per month found before or after: its row counts and
    whether it was created, removed, changed or left unchanged. A month is unchanged when it holds the
    same rows equally often, told by order-free sums of two row hashes that each commit keeps. Its files
    are not touched. A null date is a month of its own.
    """
    spark = df.sparkSession
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                      F.date_format(F.col(month_col), "yyyy-MM").alias(partition_col))
    # Every use below has to see the same rows.
    rows = stage(typed, f"{path}/_staged")
    hashed = [F.sum(F.xxhash64(F.lit(seed), *schema.fieldNames()).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    found = rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *hashed).alias("print")).collect()
    after = {_folder(partition_col, r[0]): {"month": r[0], "rows": r["rows"], "print": r["print"]} for r in found}
    numbers = commits(spark, path)
    old = read_commit(spark, path) if numbers else None
    full = StructType([*schema.fields, StructField(partition_col, StringType())])
    comparable = old is not None and old.partition_by == partition_col and old.schema == full.json()
    before = {folder.rsplit("/", 1)[-1]: (folder, known) for folder, known in (old.folders.items() if comparable else ())}

    def status(part: str) -> str:
        if part not in before:
            return "created"
        if part not in after:
            return "removed"
        return "unchanged" if before[part][1]["print"] == after[part]["print"] and before[part][1]["rows"] == after[part]["rows"] else "changed"

    report = [(part, status(part)) for part in sorted({*before, *after})]
    folders = {before[part][0]: before[part][1] for part, state in report if state == "unchanged"}
    written = [part for part, state in report if state in ("created", "changed")]
    if written:
        months = spark.createDataFrame([(after[part]["month"],) for part in written], f"{partition_col} string")
        changed = rows.join(F.broadcast(months), rows[partition_col].eqNullSafe(months[partition_col]), "left_semi")
        # Spread by (month, first key) so a heavy month is written by several tasks.
        version = write_version(changed.repartition(partition_col, schema.fieldNames()[1]), path, partition_col)
        folders |= {folder: after[folder.rsplit("/", 1)[-1]] for folder in version.folders}
    _commit(spark, path, after=old.number if old else 0, schema=full.json(), partition_by=partition_col, folders=folders,
            properties=properties or {})
    counts = [((after.get(part) or before[part][1])["month"], before[part][1]["rows"] if part in before else 0,
               after[part]["rows"] if part in after else 0, state) for part, state in report]
    return spark.createDataFrame(counts, REPORT)


def _folder(column: str, value: str | None) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def unused_folders(spark: SparkSession, path: str, since: dt.datetime) -> list[str]:
    """Version folders that neither the current commit nor any written after ``since`` names.

    Readers that opened the table after ``since`` don't need them. Folders of a write still under way are
    listed too, so choose ``since`` well before any running job began.
    """
    numbers = commits(spark, path)
    recent = [read_commit(spark, path, n) for n in numbers[-1:]]
    for n in reversed(numbers[:-1]):
        # A commit was current until the next one was written.
        if dt.datetime.fromisoformat(recent[-1].written_at) < since:
            break
        recent.append(read_commit(spark, path, n))
    used = {folder for commit in recent for folder in commit.folders}
    held = []
    for version in (n for n in _names(spark, path) if n.startswith("version=")):
        parts = [f"{version}/{n}" for n in _names(spark, f"{path}/{version}") if "=" in n] or [version]
        held += [part for part in parts if part not in used]
    return held


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` in its order as one CSV file with header at ``folder/file_name``, replacing it."""
    return write_single_file(df.coalesce(1).write.option("header", "true").csv, df.sparkSession, folder, file_name)


def write_single_file(write, spark: SparkSession, folder: str, file_name: str) -> str:
    """Let ``write`` fill a staging folder with one part file and put that at ``folder/file_name``, replacing it.

    The staging folder is made for this call and removed afterwards.
    """
    staging = f"{folder}/_staging_{uuid.uuid4().hex}"
    write(staging)
    fs, staged = filesystem(spark, staging)
    part = next(s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-"))
    _rename(spark, part, filesystem(spark, f"{folder}/{file_name}")[1], overwrite=True)
    fs.delete(staged, True)
    return f"{folder}/{file_name}"
