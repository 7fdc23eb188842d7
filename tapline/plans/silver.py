"""Silver layer: landed raw records typed into a partitioned Parquet table.

Silver keeps every landed row as it came: no trimming, case folding or deduplication. The
two coordinate fields become doubles (unreadable text becomes null, with no range check) and
street is dropped because it repeats address_1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.coords import parse_coordinate
from tapline.operators.quality import missing_fields, null_counts, require_non_empty, require_not_null
from tapline.schemas import COORDINATE_FIELDS, PARTITION_KEY, REQUIRED_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from tapline.session import work_dir
from tapline.sources.tables import publish, read_input, read_published


def refine(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw records into silver columns, plus any extra columns named in `keep`."""
    return landing.select(
        *[parse_coordinate(F.col(c)).alias(c) if c in COORDINATE_FIELDS else F.col(c) for c in SILVER_FIELDS],
        *keep,
    )


def landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw records in `data_dir`."""
    return read_input(spark, data_dir, "brewery_landing")


def silver_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver as a lazy view over the landing table, for reports that need no written copy."""
    return refine(landing_table(spark, data_dir), keep)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read published silver with its declared schema: country stays text, columns keep
    their order."""
    return read_published(spark, path, SILVER_SCHEMA, (PARTITION_KEY,))


def write_silver(spark: SparkSession, landing: DataFrame, silver_path: str) -> DataFrame:
    """Type `landing` and replace the silver table at `silver_path` with it.

    Fails on an empty landing before anything is written; typing neither adds nor removes
    rows, so a non-empty landing always gives non-empty silver.
    """
    require_non_empty(landing, "landing")
    publish(refine(landing), silver_path, (PARTITION_KEY,))
    return read_silver(spark, silver_path)


def validate_silver(silver: DataFrame, label: str = "silver") -> DataFrame:
    """The silver gate: raise if any row lacks a required field."""
    return require_not_null(silver, REQUIRED_FIELDS, label)


def quarantine(silver: DataFrame) -> DataFrame:
    """Silver rows missing a required field, with the names of the missing fields."""
    return silver.filter(F.size(missing_fields(REQUIRED_FIELDS)) > 0).withColumn(
        "missing", missing_fields(REQUIRED_FIELDS)
    )


# Queries over the landing table in `data_dir` -------------------------------------------


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the landing into a freshly published silver table and read it back."""
    return write_silver(spark, landing_table(spark, data_dir), work_dir(spark, "silver") + "/silver")


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid and total row counts of silver, the figures the silver gate decides on."""
    return null_counts(silver_rows(spark, data_dir), REQUIRED_FIELDS)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the silver rows that miss a required field into their own table."""
    rows = quarantine(silver_rows(spark, data_dir))
    path = work_dir(spark, "quarantine") + "/invalid_rows"
    publish(rows, path)
    return read_published(spark, path, rows.schema)


def invalid_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a null per required field, and rows with any null (once each)."""
    silver = silver_rows(spark, data_dir)
    counts = silver.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in REQUIRED_FIELDS],
        F.count(F.when(F.size(missing_fields(REQUIRED_FIELDS)) > 0, 1)).alias("any"),
    )
    fields = [*REQUIRED_FIELDS, "any"]
    stacked = ", ".join(f"'{f}', `{f}`" for f in fields)
    return counts.selectExpr(f"stack({len(fields)}, {stacked}) as (field, null_rows)")
