"""Copies of the scheduler's run history for the monitoring queries.

A full snapshot reads the run table in parallel key ranges and writes it partitioned by run
date, with the pipeline table alongside. An incremental copy merges extracts of changed
rows by run id, keeps the newest version of each run, and records the greatest updated_at
merged so the next extract starts there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tapline.functions.time import utc_date
from tapline.operators.upsert import read_keyed, upsert
from tapline.schemas import DAG_RUN_SCHEMA
from tapline.session import work_dir
from tapline.sources.jdbc import read_ranges
from tapline.sources.tables import is_published, publish, read_input, read_published

EXTRACT_SEQ = "extract_seq"
WATERMARK_SCHEMA = StructType(
    [StructField("extract", StringType(), True), StructField("high_water", TimestampType(), True), StructField("seq", LongType(), True)]
)
SNAPSHOT_SCHEMA = StructType(DAG_RUN_SCHEMA.fields + [StructField("run_date", DateType(), True)])

# Where the example incremental copy splits dag_run on updated_at into two extracts.
CHANGE_EXTRACT_FROM = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _copy_schema() -> StructType:
    return StructType(DAG_RUN_SCHEMA.fields + [StructField(EXTRACT_SEQ, LongType(), True)])


def high_water(spark: SparkSession, copy_path: str) -> dt.datetime | None:
    """Greatest updated_at merged so far: where the next extract should start."""
    if not is_published(spark, f"{copy_path}/_watermark"):
        return None
    marks = read_published(spark, f"{copy_path}/_watermark", WATERMARK_SCHEMA)
    row = marks.agg(F.unix_micros(F.max("high_water")).alias("us")).first()
    return None if row["us"] is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row["us"])


def merge_extract(spark: SparkSession, extract: DataFrame, copy_path: str, name: str) -> None:
    """Upsert an extract of changed runs into the copy at `copy_path` by run id.

    The greater updated_at wins; on a tie the later extract wins. Merging the same extract
    again changes nothing, and its high-water mark is recorded after the merge.
    """
    marks = (
        read_published(spark, f"{copy_path}/_watermark", WATERMARK_SCHEMA)
        if is_published(spark, f"{copy_path}/_watermark")
        else spark.createDataFrame([], WATERMARK_SCHEMA)
    )
    previous = marks.filter(F.col("extract") == name).select("seq").first()
    seq = previous[0] if previous else (marks.agg(F.max("seq")).first()[0] or 0) + 1
    rows = extract.select(*DAG_RUN_SCHEMA.fieldNames()).withColumn(EXTRACT_SEQ, F.lit(seq).cast("long"))
    upsert(spark, rows, copy_path, "id", ("updated_at", EXTRACT_SEQ))
    mark = extract.agg(F.max("updated_at").alias("high_water")).select(
        F.lit(name).alias("extract"), "high_water", F.lit(seq).cast("long").alias("seq")
    )
    publish(marks.filter(F.col("extract") != name).unionByName(mark), f"{copy_path}/_watermark")


def read_copy(spark: SparkSession, copy_path: str) -> DataFrame:
    """The current rows of the run-table copy at `copy_path`."""
    return read_keyed(spark, copy_path, _copy_schema()).drop(EXTRACT_SEQ)


def run_history_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy dag_run as an initial extract (updated before CHANGE_EXTRACT_FROM) plus a merged
    change extract (updated from then on); return the copy."""
    runs = read_input(spark, data_dir, "dag_run")
    path = work_dir(spark, "run-copy") + "/dag_run"
    changed = F.col("updated_at") >= F.lit(CHANGE_EXTRACT_FROM)
    merge_extract(spark, runs.filter(~changed | F.col("updated_at").isNull()), path, "initial")
    merge_extract(spark, runs.filter(changed), path, "changes")
    return read_copy(spark, path)


def snapshot_run_history(spark: SparkSession, runs: DataFrame, dags: DataFrame, root: str) -> DataFrame:
    """Write the run table partitioned by run date and copy the pipeline table."""
    publish(runs.withColumn("run_date", utc_date("execution_date").cast("string")), f"{root}/dag_run", ("run_date",))
    publish(dags, f"{root}/dag")
    return read_published(spark, f"{root}/dag_run", SNAPSHOT_SCHEMA, ("run_date",))


def run_history_snapshot(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Snapshot dag_run and dag. The Parquet copy of the scheduler database stands in for
    it and is scanned in the same key ranges a JDBC read would use."""
    source = read_input(spark, data_dir, "dag_run")
    bounds = source.agg(F.min("id"), F.max("id")).first()
    runs = source if bounds[0] is None else read_ranges(
        lambda p: read_input(spark, data_dir, "dag_run").where(p), "id", int(bounds[0]), int(bounds[1]), parts
    )
    root = work_dir(spark, "run-snapshot")
    return snapshot_run_history(spark, runs, read_input(spark, data_dir, "dag"), root).select(*SNAPSHOT_SCHEMA.fieldNames())

