"""Current state and history of each brewery across repeated landings.

The landing holds every fetch of every brewery, so one id appears many times with changing
fields. These jobs derive:

* the current version of each id (newest fetch wins, then newest landing), merged batch by
  batch into a table bucketed by id so a merge rewrites only the buckets it touches;
* a versioned history with validity periods, and the type transitions it implies; ids with
  very many fetches are numbered along a range-partitioned global order, not in one task;
* per-country contact completeness, likely duplicate listings (shared name and city,
  phone or website, linked transitively), and listings within 100 metres of each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tapline.functions.coords import valid_latitude, valid_longitude
from tapline.functions.text import clean_text, has_text, normal_text
from tapline.functions.time import utc_date
from tapline.operators.components import connected_components, star_edges
from tapline.operators.ordered import POSITION, global_positions
from tapline.operators.proximity import pairs_within
from tapline.operators.skew import join_one_per_key
from tapline.operators.upsert import BUCKET_ROWS, newest_per_key, read_keyed, replace_keys, upsert
from tapline.plans.silver import landing_table, refine
from tapline.schemas import LANDING_STAMPS, RAW_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from tapline.session import saved, work_dir
from tapline.sources.tables import is_published, publish, read_published

NEWEST_FIRST = ("fetched_at", "landed_at")
HEAVY_ROWS = 100_000  # rows of one id that a single task should put in order

CURRENT_SCHEMA = StructType(SILVER_SCHEMA.fields + [StructField(s, TimestampType(), True) for s in LANDING_STAMPS])


def latest_versions(rows: DataFrame) -> DataFrame:
    """The newest row of every non-null id, by fetched_at and then landed_at."""
    return newest_per_key(rows, "id", NEWEST_FIRST)


def current_breweries(landing: DataFrame) -> DataFrame:
    """Current silver-typed version of each brewery, with its fetch and landing stamps."""
    return latest_versions(refine(landing, LANDING_STAMPS))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-state table at `path`."""
    return read_keyed(spark, path, CURRENT_SCHEMA)


def merge_current(spark: SparkSession, batch: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge landing rows into the current-state table at `path`: changed ids are updated,
    new ids inserted, and only the id buckets the batch touches are rewritten."""
    upsert(spark, refine(batch, LANDING_STAMPS), path, "id", NEWEST_FIRST, bucket_rows)


def merged_batches(spark: SparkSession, path: str) -> set[str]:
    """Names of the batches already merged into the table at `path`."""
    if not is_published(spark, f"{path}/_batches"):
        return set()
    done = read_published(spark, f"{path}/_batches", StructType([StructField("batch", StringType(), True)]))
    return {r[0] for r in done.collect()}


def merge_in_batches(spark: SparkSession, landing: DataFrame, path: str, cuts: list[dt.datetime]) -> DataFrame:
    """Merge `landing` into the current-state table in arrival order, one landed_at range
    per batch. Batches already recorded as merged are skipped, so a stopped run resumes
    after the last merged batch; a batch merged but not yet recorded is merged again,
    which changes nothing."""
    bounds = [None, *cuts, None]
    log_path = f"{path}/_batches"
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        name = f"{lo.isoformat() if lo else 'start'}..{hi.isoformat() if hi else 'end'}"
        done = merged_batches(spark, path)
        if name in done:
            continue
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("landed_at") >= F.lit(lo)
        if hi is not None:
            cond &= F.col("landed_at") < F.lit(hi)
        merge_current(spark, landing.filter(cond), path)
        names = sorted(done | {name})
        publish(spark.createDataFrame([(n,) for n in names], "batch string"), log_path)
    return read_current(spark, path)


# Version history ----------------------------------------------------------------------------


def heavy_ids(landing: DataFrame, heavy_rows: int) -> DataFrame:
    """Ids with more than `heavy_rows` rows: never more than one for each `heavy_rows` rows landed."""
    ids = landing.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("n"))
    return saved(ids.filter(F.col("n") > heavy_rows).select("id"), "heavy")


def version_starts(landing: DataFrame, fields: Sequence[str], heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """One row per version of each id: consecutive fetches with identical raw fields form
    one version; a version that returns after another starts a new one.

    Columns are id, version (from 1), valid_from, valid_to (the start of the next version, null for
    the current one), `fields` of the version's first row as landed, and those of the version before
    as before (a struct, null for the first version).

    The rows are sent once, by id, with a digest in the place of fields that are only compared. The few
    ids with more than `heavy_rows` rows would hold up single tasks; they are numbered along a
    range-partitioned order instead.
    """
    # The JSON text tells null from empty text.
    rows = landing.filter(F.col("id").isNotNull()).select(
        "id", *NEWEST_FIRST, F.struct(*fields).alias("fields"), F.unhex(F.md5(F.to_json(F.struct(*RAW_FIELDS)))).alias("digest")
    )
    heavy = heavy_ids(landing, heavy_rows)
    if heavy.isEmpty():
        return light_starts(rows)
    light = light_starts(rows.join(F.broadcast(heavy), "id", "left_anti"))
    return light.unionByName(heavy_starts(rows.join(F.broadcast(heavy), "id", "left_semi")))


def light_starts(rows: DataFrame) -> DataFrame:
    """`version_starts` with the rows of an id in one task."""
    by_id = Window.partitionBy("id").orderBy(*NEWEST_FIRST)
    starts = rows.withColumn("last", F.lag("digest").over(by_id)).filter("last is null or last != digest")
    return starts.select(
        "id", F.row_number().over(by_id).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_id).alias("valid_to"), "fields", F.lag("fields").over(by_id).alias("before"),
    )


def heavy_starts(rows: DataFrame) -> DataFrame:
    """`version_starts` with the rows of an id spread over many tasks."""
    order = ("id", *NEWEST_FIRST)
    positioned = global_positions(rows, order, previous=("id", "digest"))
    is_start = F.col("prev_id").isNull() | (F.col("prev_id") != F.col("id")) | (F.col("prev_digest") != F.col("digest"))
    starts = positioned.filter(is_start).select(*order, "fields")
    numbered = saved(global_positions(starts, order, previous=("id", "fields")), "starts")
    first = numbered.groupBy("id").agg(F.min(POSITION).alias("first_pos"))
    following = numbered.select("id", (F.col(POSITION) - 1).alias(POSITION), F.col("fetched_at").alias("valid_to"))
    return join_one_per_key(numbered, first, "id").join(following, ["id", POSITION], "left").select(
        "id", (F.col(POSITION) - F.col("first_pos") + 1).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        "valid_to", "fields", F.when(F.col("prev_id") == F.col("id"), F.col("prev_fields")).alias("before"),
    )


def version_history(landing: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """The versions of `version_starts`, their fields typed as in silver."""
    others = [f for f in RAW_FIELDS if f != "id"]
    versions = version_starts(landing, others, heavy_rows)
    flat = versions.select(
        "id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *[F.col(f"fields.{f}").alias(f) for f in others]
    )
    typed = refine(flat, ("version", "valid_from", "valid_to", "is_current"))
    return typed.select("id", "version", "valid_from", "valid_to", "is_current", *[c for c in SILVER_FIELDS if c != "id"])


HISTORY_SCHEMA = StructType(
    [
        StructField("id", StringType(), True),
        StructField("version", IntegerType(), True),
        StructField("valid_from", TimestampType(), True),
        StructField("valid_to", TimestampType(), True),
        StructField("is_current", BooleanType(), True),
    ]
    + [f for f in SILVER_SCHEMA.fields if f.name != "id"]
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The published version history at `path`."""
    return read_keyed(spark, path, HISTORY_SCHEMA)


def merge_history(spark: SparkSession, landed: DataFrame, batch: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Merge a landing batch into the version history published at `path` (created on first use).

    `landed` holds the rows landed before the batch. Only ids in the batch are built again, from all
    their rows: this closes their current version and gives late rows their place between older
    ones. Their buckets are rewritten; all other ids keep their versions, and most of them their files.
    """
    touched = batch.filter(F.col("id").isNotNull()).select("id").distinct()
    rows = join_one_per_key(landed, touched, "id").select(*batch.columns).unionByName(batch)
    versions = version_history(rows).select(*HISTORY_SCHEMA.fieldNames())
    # Written once, as merging reads it several times.
    replace_keys(spark, saved(versions, "versions"), path, "id", bucket_rows)


# Queries over the landing table in `data_dir` -------------------------------------------

# Where the example merges split the landing on landed_at.
SECOND_BATCH_FROM = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing into a current-state table in two arrival batches (before and
    from SECOND_BATCH_FROM) and return the table."""
    landing = landing_table(spark, data_dir)
    current = merge_in_batches(spark, landing, work_dir(spark, "current") + "/current", [SECOND_BATCH_FROM])
    return current.select(*SILVER_FIELDS, "fetched_at")


def brewery_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of every brewery id, published from the rows landed before
    SECOND_BATCH_FROM and then merged with the later ones."""
    landing = landing_table(spark, data_dir)
    later = F.col("landed_at") >= F.lit(SECOND_BATCH_FROM)
    path = work_dir(spark, "history") + "/history"
    merge_history(spark, landing.filter("false"), landing.filter(~later), path)
    merge_history(spark, landing.filter(~later), landing.filter(later), path)
    return read_history(spark, path)


def brewery_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive-version type changes, such as planning to micro."""
    versions = version_starts(landing_table(spark, data_dir), ["brewery_type"]).filter("version > 1")
    steps = versions.select("id", F.col("before.brewery_type").alias("from_type"), F.col("fields.brewery_type").alias("to_type"))
    steps = steps.filter(~F.col("from_type").eqNullSafe(F.col("to_type")))
    return steps.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("breweries")
    )


def brewery_contact_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, current breweries with a phone, a website and valid coordinates."""
    current = current_breweries(landing_table(spark, data_dir))
    coords = valid_latitude("latitude") & valid_longitude("longitude")
    return current.groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count(F.when(has_text("phone"), 1)).alias("with_phone"),
        F.count(F.when(has_text("website_url"), 1)).alias("with_website"),
        F.count(F.when(coords, 1)).alias("with_coordinates"),
    )


def linked_places(current: DataFrame) -> DataFrame:
    """vertex and component: current records that describe one place, linked directly or through
    others by equal normalised (name, city, country), which may be empty but not null, equal phone
    digits or equal cleaned website. Ids without links are left out."""
    name, city, country = normal_text("name"), normal_text("city"), normal_text("country")
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    site = clean_text("website_url")
    keys = current.select(
        "id",
        F.monotonically_increasing_id().alias("number"),
        F.when(name.isNotNull() & city.isNotNull() & country.isNotNull(), F.to_json(F.array(name, city, country))).alias("place"),
        F.when(digits != "", digits).alias("phone_digits"),
        site.alias("site"),
    )
    # Links and labels are sent many times, so they hold numbers until the groups are known.
    keys = saved(keys, "places")
    edges = reduce(DataFrame.unionByName, [star_edges(keys, k, "number") for k in ("place", "phone_digits", "site")])
    linked = connected_components(edges).toDF("number", "group").join(keys.select("number", F.col("id").alias("vertex")), "number")
    linked = saved(linked.select("vertex", "group"), "linked")
    smallest = linked.groupBy("group").agg(F.min("vertex").alias("component"))
    return join_one_per_key(linked, smallest, "group").select("vertex", "component")


def brewery_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries that are likely the same place; one row per id in a cluster of two or more."""
    # Only what places are linked by goes along when the newest rows are found.
    rows = landing_table(spark, data_dir).select("id", "name", "city", "country", "phone", "website_url", *NEWEST_FIRST)
    components = linked_places(latest_versions(rows))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_one_per_key(components, sizes, "component").select(
        F.col("vertex").alias("id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast(LongType())
    )


def settled_breweries(landing: DataFrame) -> DataFrame:
    """The newest record of every non-null id as in `current_breweries`, but the same whatever the
    order of rows: of rows with equal stamps each field takes its greatest text."""
    rows = landing.filter(F.col("id").isNotNull())
    newest = rows.groupBy("id").agg(F.max(F.struct(*NEWEST_FIRST)).alias("newest")).select("id", "newest.*")
    # Joined and grouped by the same columns, so whole rows are sent once.
    settled = rows.join(newest, ["id", *NEWEST_FIRST]).groupBy("id", *NEWEST_FIRST)
    return refine(settled.agg(*[F.max(f).alias(f) for f in RAW_FIELDS if f != "id"]), LANDING_STAMPS)


def merge_places(current: DataFrame, components: DataFrame, members_path: str) -> DataFrame:
    """One master record per place, from current records and the components that link them.

    The member fetched last survives, of several the one with the smallest id; a phone or website
    that it lacks comes from the next member in that order. A table from every id to its master_id,
    the smallest id of its place, is published at `members_path`.
    """
    linked = join_one_per_key(current, components.withColumnRenamed("vertex", "id"), "id", "left")
    placed = saved(linked.withColumn("master_id", F.coalesce("component", "id")).drop("component"), "placed")
    publish(placed.select("id", "master_id"), members_path)
    order = F.struct(-F.unix_micros("fetched_at"), "id")
    first = lambda value, when: F.min_by(value, F.when(when, order))
    contacts = ("phone", "website_url")
    places = placed.groupBy("master_id").agg(
        F.count("*").alias("members"),
        F.min_by(F.struct("id", *[c for c in SILVER_FIELDS if c != "id"]), order).alias("survivor"),
        *[first(F.col(c), has_text(c)).alias(c) for c in contacts],
    )
    fields = [F.col(c) if c in contacts else F.col(f"survivor.{c}").alias(c) for c in SILVER_FIELDS if c != "id"]
    return places.select("master_id", F.col("survivor.id").alias("survivor_id"), "members", *fields)


def brewery_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate listings merged into one master record per real place."""
    current = saved(settled_breweries(landing_table(spark, data_dir)), "current")
    return merge_places(current, linked_places(current), work_dir(spark, "places") + "/members")


def brewery_neighbors_100m(spark: SparkSession, data_dir: str, radius_km: float = 0.1) -> DataFrame:
    """Pairs of current breweries with valid coordinates within `radius_km` of each other."""
    current = current_breweries(landing_table(spark, data_dir)).filter(
        valid_latitude("latitude") & valid_longitude("longitude")
    )
    points = current.select(F.col("id").alias("key"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pairs = pairs_within(points, radius_km)
    cities = current.select("id", "city")
    a, b = cities.alias("a"), cities.alias("b")
    return (
        pairs.join(a, F.col("key_a") == F.col("a.id"))
        .join(b, F.col("key_b") == F.col("b.id"))
        .select(
            F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "distance_km",
            F.coalesce(F.col("a.city") == F.col("b.city"), F.lit(False)).alias("same_city"),
        )
    )


def brewery_churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and UTC month: breweries first seen (the month of an id's first fetch,
    under the country of its first version) and breweries closing (a version whose type
    becomes exactly 'closed' after a version that was not, under that version's country)."""
    versions = version_starts(landing_table(spark, data_dir), ["country", "brewery_type"])
    opened = F.col("version") == 1
    closed = ~opened & (F.col("fields.brewery_type") == "closed") & ~F.col("before.brewery_type").eqNullSafe(F.lit("closed"))
    events = versions.select(
        "fields.country", F.trunc(utc_date("valid_from"), "month").alias("month"), opened.alias("opened"), F.coalesce(closed, F.lit(False)).alias("closed")
    )
    return events.filter("opened or closed").groupBy("country", "month").agg(
        F.count_if("opened").alias("opened"), F.count_if("closed").alias("closed")
    )
