"""Streaming monitor of run counts per execution hour and state.

Run rows (snapshots of the scheduler's run table, in updated_at order) arrive as Parquet
files. Counts per (hour of execution_date, state) are kept in the state store and every
micro-batch appends the counts it changed; no watermark is set, so a run however late still
counts. The checkpoint makes restarts resume without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.functions.time import utc_hour_start
from tapline.schemas import DAG_RUN_SCHEMA
from tapline.streaming.landing import append_updates, start_query, current_counts

WINDOW_KEYS = ("window_start", "state")


def read_run_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Run-table files under `source` as a stream."""
    reader = spark.readStream.schema(DAG_RUN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_run_state_counts(
    spark: SparkSession, source: str, updates_path: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep run counts per UTC execution hour and state; each batch appends its changed counts."""
    runs = read_run_stream(spark, source, files_per_batch)
    counts = runs.groupBy(utc_hour_start("execution_date").alias("window_start"), "state").agg(
        F.count(F.lit(1)).alias("runs")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(append_updates(updates_path))
    return start_query(writer, checkpoint, once)


def current_run_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """The newest count of every (hour, state) in the table of updates."""
    return current_counts(spark, updates_path, WINDOW_KEYS, "runs")
