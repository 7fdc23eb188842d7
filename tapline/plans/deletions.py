"""Current silver without the breweries that left the directory.

Merging fetched records by id adds and changes breweries but never takes one away. A complete listing
of the directory tells which are gone. They are kept in a partition of their own, since a later
listing may hold them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tapline.plans.breweries import settled_breweries
from tapline.plans.directory import listings_table
from tapline.plans.gold import gold_counts
from tapline.plans.silver import landing_table
from tapline.schemas import PARTITION_KEY, SILVER_FIELDS, SILVER_SCHEMA
from tapline.session import work_dir
from tapline.sources.tables import publish, read_published

STATUS = "status"  # 'listed' or 'removed'
SCHEMA = StructType([*SILVER_SCHEMA.fields, StructField("fetched_at", TimestampType()), StructField(STATUS, StringType())])


def read_listed(spark: SparkSession, path: str, status: str = "listed") -> DataFrame:
    """The breweries at `path` that the directory still lists, or those removed from it."""
    return read_published(spark, f"{path}/breweries", SCHEMA, (STATUS,)).filter(F.col(STATUS) == status).drop(STATUS)


def sync_deletions(breweries: DataFrame, listings: DataFrame, path: str) -> None:
    """Publish `breweries` (silver columns and fetched_at, one row per id) at `path`, divided by the
    newest listing, and the gold counts of those that stay.

    A brewery is removed if that listing lacks its id and began after the brewery was last fetched.
    Both groups are committed as one table, so a failed run leaves no brewery in both or neither.
    Without any listing all breweries stay. To apply the next listing, pass the rows of both groups.
    """
    spark = breweries.sparkSession
    newest = listings.agg(F.max("listed_at").alias("newest"))
    ids = listings.join(F.broadcast(newest), F.col("listed_at") == F.col("newest")).filter("id is not null").select("id").distinct()
    checked = breweries.join(ids.withColumn("found", F.lit(True)), "id", "left").join(F.broadcast(newest))
    gone = F.col("found").isNull() & (F.col("fetched_at") < F.col("newest"))
    status = F.when(gone, "removed").otherwise("listed")
    publish(checked.select(*SILVER_FIELDS, "fetched_at", status.alias(STATUS)), f"{path}/breweries", (STATUS,))
    publish(gold_counts(read_listed(spark, path)), f"{path}/gold", (PARTITION_KEY,))


def silver_sync_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breweries without those that the newest directory listing no longer holds."""
    path = work_dir(spark, "listed-breweries")
    sync_deletions(settled_breweries(landing_table(spark, data_dir)), listings_table(spark, data_dir), path)
    return read_listed(spark, path)
