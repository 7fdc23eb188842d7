"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapline.session import work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back. Later jobs do not compute it again,
    a lost executor loses nothing of it, and joins are planned by its true size. `batch_rows` is how
    many rows Python functions in `df` get at once, for rows that hold whole texts."""
    spark = df.sparkSession
    path = work_dir(spark, label)
    before = spark.conf.get(BATCH_ROWS)
    if batch_rows:
        spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.parquet(path)


def quoted(name: str) -> str:
    """A column's name as Spark reads it back, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def plain_names(columns: Sequence[str]) -> list[str]:
    """Stand-ins for column names while rows pass through Python, where Spark takes a dot in a name for
    the field of a struct."""
    return [f"c{i}" for i in range(len(columns))]
