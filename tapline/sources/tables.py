"""Input tables and published layer tables.

Layer tables (landing, silver, gold, quarantine, copies of the run history) are folders that
readers must never see half written. Every publish therefore writes a complete new snapshot
next to the old ones and then adds a commit record listing the partition folders that make
up the table from then on:

    <table>/data/snapshot=<id>/<key>=<value>/part-*      data, written once, never rewritten
    <table>/_log/commit=<id>/part-*.parquet              one row per partition folder in use

A reader takes the newest commit and reads exactly its folders. A write that fails, or a gate
that rejects the data before the commit, leaves the previous contents in place; a partition
refresh keeps the files of untouched partitions byte for byte because the new commit simply
lists their folders again. Nothing is deleted; retention of old snapshots is a matter for the
operator. Commit ids sort by time, and one writer per table is assumed.

Folder names cannot tell empty text from null. Text keys are therefore written by a reversible
code (`partition_text`), which readers undo, so filters on a key still leave out whole folders.

The folder lists come from Spark's own file listing (`DataFrame.inputFiles`) and hold one
entry per partition, so they stay small however large the table grows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SNAPSHOT_COL = "snapshot"
COMMIT_COL = "commit"
_LOG_SCHEMA = StructType([StructField("folder", StringType(), True), StructField(COMMIT_COL, StringType(), True)])
# A commit of an empty table still needs a row to be seen.
_NO_FOLDERS = ""


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw_json(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Scan line-delimited JSON with a declared schema: unknown keys are ignored, missing
    keys and JSON nulls read as null, and numbers in string fields keep their text."""
    return spark.read.schema(schema).option("mode", mode).json(path)


MARK = "="  # begins the folder text of keys that would otherwise read back as something else
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of null keys


def partition_text(key: Column) -> Column:
    """A text key as folder names hold it. Null stays null; empty text, the name of the null folder
    and text that begins with the mark get a mark in front."""
    return F.when((key == "") | (key == NULL_FOLDER) | key.startswith(MARK), F.concat(F.lit(MARK), key)).otherwise(key)


def partition_value(text: Column) -> Column:
    """The key that `partition_text` turned into `text`."""
    return F.when(text.startswith(MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def _files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Data files under `path` as Spark lists them (hidden and marker files excluded), as
    paths: listing gives URIs, whose percent escapes are undone once."""
    try:
        return [unquote(f) for f in spark.read.format(fmt).schema("x string").load(path).inputFiles()]
    except Exception as exc:
        if _missing(exc):
            return []
        raise


def current_folders(spark: SparkSession, path: str) -> list[str] | None:
    """Partition folders of the newest commit, relative to `<table>/data`; None if the
    table was never published."""
    marker = f"/{COMMIT_COL}="
    commits = {f.split(marker, 1)[1].split("/", 1)[0] for f in _files(spark, f"{path}/_log") if marker in f}
    if not commits:
        return None
    rows = spark.read.schema(_LOG_SCHEMA).parquet(f"{path}/_log/{COMMIT_COL}={max(commits)}").collect()
    return sorted(r.folder for r in rows if r.folder != _NO_FOLDERS)


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether the table at `path` has a commit."""
    return current_folders(spark, path) is not None


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read the current contents of a published table with a declared schema.

    `schema` lists the table's columns in their order, partition keys included; keys come
    back as text and are then cast to their declared type, so a value such as '001' is not
    taken for a number.
    """
    folders = current_folders(spark, path)
    if folders is None:
        raise FileNotFoundError(f"no published snapshot in {path}")
    if not folders:
        return spark.createDataFrame([], schema)
    data_path = f"{path}/data"
    read_schema = StructType(
        [f for f in schema.fields if f.name not in partition_by]
        + [StructField(SNAPSHOT_COL, StringType(), True)]
        + [StructField(p, StringType(), True) for p in partition_by]
    )
    rows = spark.read.schema(read_schema).option("basePath", data_path).format(fmt).load([f"{data_path}/{f}" for f in folders])
    value = lambda name: partition_value(rows[name]) if name in partition_by else rows[name]
    return rows.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# JSON would otherwise keep milliseconds only.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str) -> list[str]:
    """Write `df` as a new snapshot; return its partition folders relative to `data`."""
    spark = df.sparkSession
    snapshot = _new_id()
    out = df.withColumn(SNAPSHOT_COL, F.lit(snapshot))
    if partition_by:
        # Rebalance lets adaptive execution split a large partition value over several tasks
        # and files instead of sending all of it to one task, as repartition(key) would.
        out = out.hint("rebalance", *partition_by)
    if fmt == "json":
        out = out.withColumns({c: F.date_format(c, MICROSECONDS) for c, kind in df.dtypes if kind == "timestamp"})
    out = out.withColumns({k: partition_text(F.col(k)) for k in partition_by if dict(df.dtypes)[k] == "string"})
    out.write.mode("append").partitionBy(SNAPSHOT_COL, *partition_by).format(fmt).save(f"{path}/data")
    marker = f"/{SNAPSHOT_COL}={snapshot}"
    written = _files(spark, f"{path}/data{marker}", fmt)
    return sorted({f[f.index(marker) + 1: f.rindex("/")] for f in written if marker in f})


def _commit(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    rows = [(f,) for f in folders] or [(_NO_FOLDERS,)]
    spark.createDataFrame(rows, "folder string").coalesce(1).write.parquet(f"{path}/_log/{COMMIT_COL}={_new_id()}")


def _partition_of(folder: str) -> str:
    """The partition part of a folder, without its snapshot level."""
    return folder.split("/", 1)[1] if "/" in folder else ""


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace the whole table with `df`: partitions absent from `df` disappear."""
    _commit(df.sparkSession, path, _write_snapshot(df, path, partition_by, fmt))


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """The partitions of a published table, as their folders are named."""
    return sorted({_partition_of(f) for f in current_folders(spark, path) or []})


def publish_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", drop: Sequence[str] = ()) -> None:
    """Replace only the partitions present in `df` and leave out the partition folders in `drop`;
    all other partitions keep their files."""
    spark = df.sparkSession
    previous = current_folders(spark, path) or []
    fresh = _write_snapshot(df, path, partition_by, fmt)
    replaced = {_partition_of(f) for f in fresh}.union(drop)
    kept = [f for f in previous if _partition_of(f) not in replaced]
    _commit(spark, path, sorted(kept + fresh))
