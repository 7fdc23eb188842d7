"""Streaming jobs over landing files as they arrive.

Landing files (Parquet with the raw fields and the two landing stamps) appear in a source
folder; each job reads them with Structured Streaming and keeps its progress and state in a
checkpoint folder, so a stopped job restarts where it left off without losing or repeating
rows. No watermark is set: late rows are never dropped.

* `stream_silver` types each micro-batch as silver and appends it to a Parquet table
  partitioned by country. The file sink's commit log makes the output exactly-once: a
  reader sees only files of committed batches.
* `stream_gold_counts` keeps running counts per (country, state, city, brewery_type) in
  the state store and appends each batch's updated counts to a table of updates; the
  current count of a key is its update from the latest batch.
* `stream_dedup` keeps each distinct landing row once: the state store remembers every row
  seen, and only rows never seen before are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from tapline.plans.silver import refine
from tapline.schemas import GOLD_KEYS, LANDING_SCHEMA, LANDING_STAMPS, PARTITION_KEY, RAW_FIELDS, SILVER_SCHEMA
from tapline.sources.tables import partition_text, partition_value

BATCH_ID = "batch_id"


def read_landing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing files under `source` as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_query(writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a streaming write with its checkpoint; `once` processes what is available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_silver(
    spark: SparkSession, source: str, silver_path: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append typed landing rows (with landed_at) to silver, partitioned by country."""
    rows = refine(read_landing_stream(spark, source, files_per_batch), ("landed_at",))
    rows = rows.withColumn(PARTITION_KEY, partition_text(F.col(PARTITION_KEY)))
    writer = rows.writeStream.format("parquet").partitionBy(PARTITION_KEY).outputMode("append").option("path", silver_path)
    return start_query(writer, checkpoint, once)


STREAM_SILVER_SCHEMA = StructType(SILVER_SCHEMA.fields + [StructField("landed_at", TimestampType(), True)])


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver written by `stream_silver`, columns in silver order plus landed_at. The sink's
    commit log limits the read to files of committed batches."""
    rows = spark.read.schema(STREAM_SILVER_SCHEMA).parquet(silver_path)
    rows = rows.withColumn(PARTITION_KEY, partition_value(F.col(PARTITION_KEY)))
    return rows.select(*STREAM_SILVER_SCHEMA.fieldNames())


def append_updates(path: str):
    """A micro-batch writer that appends the batch's rows, tagged with the batch id, to `path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again under the same batch id; readers take
        # one row per key from the newest batch, so a replay changes nothing.
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def stream_gold_counts(
    spark: SparkSession, source: str, updates_path: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Maintain gold counts over the landing stream; each batch appends its changed counts."""
    counts = read_landing_stream(spark, source, files_per_batch).groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(append_updates(updates_path))
    return start_query(writer, checkpoint, once)


def current_counts(spark: SparkSession, updates_path: str, keys: tuple[str, ...] = GOLD_KEYS, value: str = "count") -> DataFrame:
    """The newest count of every key in a table of per-batch updates."""
    updates = spark.read.parquet(updates_path)
    newest = updates.groupBy(*keys).agg(F.max_by(value, BATCH_ID).alias(value))
    return newest.select(*keys, value)


def stream_dedup(
    spark: SparkSession, source: str, landing_path: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append each distinct landing row (all 18 columns, null equal to null) once."""
    cols = (*RAW_FIELDS, *LANDING_STAMPS)
    distinct = read_landing_stream(spark, source, files_per_batch).dropDuplicates(list(cols))
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", landing_path)
    return start_query(writer, checkpoint, once)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume everything and stop; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
