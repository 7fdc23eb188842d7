"""Gold layer and location reports: counts of breweries by location and type.

All counts are over silver rows as they are: exact text forms the groups, null is a group
value of its own, and repeated rows or ids each count. Every grouping is combined map-side
before the shuffle, so a country holding a large share of the rows costs one partial row
per task, not a hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.coords import valid_latitude, valid_longitude
from tapline.functions.text import clean_text
from tapline.operators.basic import count_by
from tapline.operators.quality import require_non_empty
from tapline.plans.silver import landing_table, refine, silver_rows
from tapline.schemas import GOLD_KEYS, GOLD_SCHEMA, PARTITION_KEY
from tapline.session import work_dir
from tapline.sources.tables import publish, publish_partitions, read_published

ROLLUP_LEVELS = GOLD_KEYS


def gold_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per country, state, city and type."""
    return count_by(silver, GOLD_KEYS, "count")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The published gold table at `path`."""
    return read_published(spark, path, GOLD_SCHEMA, (PARTITION_KEY,))


def write_gold(spark: SparkSession, silver: DataFrame, gold_path: str) -> DataFrame:
    """Count `silver` by location and type and replace the gold table with the result.

    The empty check on the input also covers the output: a grouped count of at least one
    row has at least one group.
    """
    require_non_empty(silver, "silver")
    publish(gold_counts(silver), gold_path, (PARTITION_KEY,))
    return read_gold(spark, gold_path)


def rollup_levels(gold: DataFrame) -> DataFrame:
    """Sum gold counts at every level of country > state > city > type and the grand total.

    level is the number of key columns in use (4 to 0); it tells a rolled-up column from a
    real null key. Rolling up the already aggregated gold rows keeps the fan-out small.
    """
    level = sum(1 - F.grouping(c) for c in ROLLUP_LEVELS)
    return gold.rollup(*ROLLUP_LEVELS).agg(
        level.cast("int").alias("level"), F.sum("count").cast("long").alias("count")
    )


def cube_counts(silver: DataFrame, dims: tuple[str, ...] = ("country", "state", "brewery_type")) -> DataFrame:
    """Counts for every subset of `dims`; grouping is the bitmask of rolled-up columns with
    the first dimension as the highest bit. Rows are pre-aggregated on all dimensions
    first, so the cube expands distinct combinations rather than raw rows."""
    combos = count_by(silver, dims, "n")
    return combos.cube(*dims).agg(
        F.grouping_id(*dims).cast("int").alias("grouping"), F.sum("n").cast("long").alias("count")
    )


def refresh_gold_partitions(spark: SparkSession, gold_path: str, batch: DataFrame, silver: DataFrame) -> DataFrame:
    """Recompute gold only for the countries a new silver `batch` touches and replace just
    those partitions; `silver` holds all silver rows, the batch included.

    The touched countries are one row each, so the semi join that selects their rows is a
    broadcast when adaptive execution measures them small, and a shuffle join otherwise.
    """
    touched = batch.select(F.col(PARTITION_KEY).alias("touched")).distinct()
    rows = silver.join(touched, F.col(PARTITION_KEY).eqNullSafe(F.col("touched")), "left_semi")
    publish_partitions(gold_counts(rows), gold_path, (PARTITION_KEY,))
    return read_gold(spark, gold_path)


# Where the example refresh splits the landing on landed_at into existing rows and a new batch.
REFRESH_CUT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


# Queries over the landing table in `data_dir` -------------------------------------------


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold counts per country, state, city and type and read them back."""
    return write_gold(spark, silver_rows(spark, data_dir), work_dir(spark, "gold") + "/gold")


def gold_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from rows landed before REFRESH_CUT, then refresh it with the later rows."""
    landing = landing_table(spark, data_dir)
    new = F.col("landed_at") >= F.lit(REFRESH_CUT)
    path = work_dir(spark, "gold-refresh") + "/gold"
    write_gold(spark, refine(landing.filter(~new)), path)
    return refresh_gold_partitions(spark, path, refine(landing.filter(new)), refine(landing))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts at every level of the location hierarchy, with the level."""
    out = rollup_levels(gold_counts(silver_rows(spark, data_dir)))
    return out.select(*GOLD_KEYS, "level", "count")


def location_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every subset of country, state and type, with the grouping mask."""
    return cube_counts(silver_rows(spark, data_dir)).select("country", "state", "brewery_type", "grouping", "count")


def gold_by_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per country and brewery type."""
    return count_by(silver_rows(spark, data_dir), ("country", "brewery_type"), "count")


def type_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of its country's silver rows."""
    counts = count_by(silver_rows(spark, data_dir), ("country", "brewery_type"), "count")
    # The window runs over the aggregated (country, type) rows, a few per country.
    total = F.sum("count").over(Window.partitionBy("country")).cast("long")
    return counts.withColumn("country_total", total).withColumn("share", F.col("count") / F.col("country_total"))


def top_cities_by_count(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Cities ranked by breweries within each country; all ties at the cut are kept."""
    silver = silver_rows(spark, data_dir).filter(F.col("country").isNotNull() & F.col("city").isNotNull())
    cities = count_by(silver, ("country", "state", "city"), "breweries")
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.col("breweries").desc()))
    return cities.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)


def distinct_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cities, states and ids per country."""
    silver = silver_rows(spark, data_dir)
    city = F.when(F.col("city").isNotNull(), F.struct("state", "city"))
    return silver.groupBy("country").agg(
        F.count_distinct(city).alias("cities"),
        F.count_distinct("state").alias("states"),
        F.count_distinct("id").alias("ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_breweries_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per (country, type): fixed memory per group
    and mergeable partial sketches, so no id set is ever gathered in one place."""
    return landing_table(spark, data_dir).groupBy("country", "brewery_type").agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids"), F.count(F.lit(1)).alias("rows")
    )


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries, ids and countries per one-degree cell of valid coordinates."""
    silver = silver_rows(spark, data_dir).filter(valid_latitude("latitude") & valid_longitude("longitude"))
    return (
        silver.withColumn("lat_cell", F.floor("latitude").cast("int"))
        .withColumn("lon_cell", F.floor("longitude").cast("int"))
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count(F.lit(1)).alias("breweries"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("country").alias("countries"),
        )
    )


def gold_by_location_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts after cleaning the key text. The exact-text groups are counted first and
    only those distinct combinations pass through the text cleaner."""
    exact = count_by(silver_rows(spark, data_dir), GOLD_KEYS, "n")
    cleaned = exact.select(*[clean_text(k).alias(k) for k in GOLD_KEYS], "n")
    return cleaned.groupBy(*GOLD_KEYS).agg(F.sum("n").cast("long").alias("count"))


def country_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country partition, share of all rows and size rank. The windows run over
    one row per country."""
    sizes = count_by(silver_rows(spark, data_dir), ("country",), "rows")
    everything = Window.partitionBy()
    return sizes.select(
        "country",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.rank().over(everything.orderBy(F.col("rows").desc())).cast("int").alias("rank"),
    )


# Analyst access -------------------------------------------------------------------------------

# An example of the ad hoc questions analysts ask of gold: breweries per country and type,
# largest first. `{gold}` stands for the gold table.
EXAMPLE_GOLD_SQL = """
SELECT country, brewery_type, SUM(`count`) AS breweries, COUNT(*) AS locations
FROM {gold}
GROUP BY country, brewery_type
"""


def query_gold(spark: SparkSession, gold: DataFrame, sql: str) -> DataFrame:
    """Run analyst SQL against `gold`, referenced as `{gold}` in the statement. The
    statement is planned by Catalyst together with the gold scan, so its filters and
    projections reach the Parquet reader."""
    return spark.sql(sql, gold=gold)


def gold_sql_access(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_GOLD_SQL) -> DataFrame:
    """Publish gold, then answer an analyst's SQL over the published table."""
    gold = gold_by_location(spark, data_dir)
    return query_gold(spark, gold, sql)
