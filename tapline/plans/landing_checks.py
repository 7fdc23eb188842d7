"""Quality reports over the raw landing: what the null gate lets through, and how records
arrive, repeat and change.

The landing is the largest table, so each report is a single aggregation pass (several
figures per scan) or grouped minima joined back to the rows, never a window over a key that
might hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.coords import is_finite, parse_coordinate
from tapline.functions.text import is_blank, is_padded
from tapline.functions.time import utc_date
from tapline.plans.run_history import seconds_between
from tapline.plans.silver import landing_table
from tapline.schemas import KNOWN_BREWERY_TYPES, LANDING_STAMPS, RAW_FIELDS, REQUIRED_FIELDS

LATE_AFTER_S = 86400.0


def _stack(cols: tuple[str, ...], names: tuple[str, str] = ("field", "value")) -> str:
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return f"stack({len(cols)}, {pairs}) as ({names[0]}, {names[1]})"


def blank_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required values that pass the null gate but are blank ('empty') or carry white
    space at an end ('padded'), per field and exact value."""
    values = landing_table(spark, data_dir).selectExpr(_stack(REQUIRED_FIELDS)).filter(F.col("value").isNotNull())
    issue = F.when(is_blank("value"), "empty").when(is_padded("value"), "padded")
    return (
        values.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .groupBy("field", "issue", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def coordinate_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct coordinate text parses, and which texts fail."""
    values = landing_table(spark, data_dir).selectExpr(_stack(("latitude", "longitude"), ("field", "raw_value")))
    counts = values.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_coordinate("raw_value")
    return counts.select(
        "field", "raw_value", parsed.alias("parsed"),
        (F.col("raw_value").isNotNull() & parsed.isNull()).alias("failed"), "rows",
    )


def coordinate_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows whose coordinates parse but are not finite or lie out of range."""
    rows = landing_table(spark, data_dir).select(
        "id", "country", parse_coordinate("latitude").alias("latitude"), parse_coordinate("longitude").alias("longitude")
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_lat = lat.isNotNull() & (~is_finite(lat) | ~lat.between(-90.0, 90.0))
    bad_lon = lon.isNotNull() & (~is_finite(lon) | ~lon.between(-180.0, 180.0))
    bad = F.when(bad_lat & bad_lon, "both").when(bad_lat, "latitude").when(bad_lon, "longitude")
    return rows.withColumn("bad_field", bad).filter(F.col("bad_field").isNotNull())


def brewery_type_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type values outside the known ten, with the known type they equal once trimmed and
    lower-cased."""
    known = list(KNOWN_BREWERY_TYPES)
    types = landing_table(spark, data_dir).filter(
        F.col("brewery_type").isNotNull() & ~F.col("brewery_type").isin(*known)
    )
    counts = types.groupBy("brewery_type").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.lower(F.regexp_replace("brewery_type", r"(?U)^\s+|\s+$", ""))
    return counts.withColumn("folded_match", F.when(folded.isin(*known), folded))


def street_address_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows where street and address_1 differ (null equals only null)."""
    rows = landing_table(spark, data_dir).filter(~F.col("street").eqNullSafe(F.col("address_1")))
    kind = F.when(F.col("address_1").isNull(), "street_only").when(F.col("street").isNull(), "address_only").otherwise("different")
    return rows.select("id", "street", "address_1", "landed_at", kind.alias("kind"))


def duplicate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of landing rows identical in all 18 columns, with their size."""
    cols = (*RAW_FIELDS, *LANDING_STAMPS)
    groups = landing_table(spark, data_dir).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select("id", "landed_at", "copies")


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids landed with more than one version of their 16 fields, and the fields that vary.

    A field varies when its non-null values differ (min != max) or when it is null in some
    rows and set in others; that needs no per-field distinct count.
    """
    rows = landing_table(spark, data_dir).filter(F.col("id").isNotNull())
    per_field = []
    for f in RAW_FIELDS:
        per_field += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"), F.count(f).alias(f"{f}__n")]
    per_id = rows.groupBy("id").agg(
        F.count_distinct(F.struct(*RAW_FIELDS)).alias("versions"), F.count(F.lit(1)).alias("landings"), *per_field
    )
    changed = F.array(
        *[
            F.when(
                (F.col(f"{f}__min") != F.col(f"{f}__max"))
                | ((F.col(f"{f}__n") > 0) & (F.col(f"{f}__n") < F.col("landings"))),
                F.lit(f),
            )
            for f in RAW_FIELDS
        ]
    )
    return per_id.filter(F.col("versions") >= 2).select(
        "id", "versions", "landings", F.filter(changed, lambda x: x.isNotNull()).alias("changed_fields")
    )


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names found under more than one state of a country."""
    rows = landing_table(spark, data_dir).filter(
        F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull()
    )
    out = rows.groupBy("country", "city").agg(F.count_distinct("state").alias("states"), F.count(F.lit(1)).alias("rows"))
    return out.filter(F.col("states") >= 2)


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from fetch to landing per fetch day: late rows (over a day), the longest
    delay, and rows landed on a later date than fetched."""
    rows = landing_table(spark, data_dir).select(
        utc_date("fetched_at").alias("fetch_day"),
        utc_date("landed_at").alias("land_day"),
        seconds_between("fetched_at", "landed_at").alias("delay"),
    )
    return rows.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > LATE_AFTER_S, 1)).alias("late_rows"),
        F.max("delay").cast("double").alias("max_delay_s"),
        F.count(F.when(F.col("land_day") > F.col("fetch_day"), 1)).alias("landed_after_day"),
    )


def daily_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, rows without id, and rows whose id was new, came back with
    the same fields as an earlier landing ('unchanged'), or came back different.

    A row sees only rows of its id landed strictly earlier, so it is new when it carries its
    id's first landing time and unchanged when its exact version landed before. Both first
    landing times are grouped minima (combined map-side), joined back to the rows on id and
    on (id, version). The version key is the JSON text of the 16 fields, which tells null
    from empty text. Joins against one row per key let adaptive execution split a hot id.
    """
    rows = landing_table(spark, data_dir).select(
        "id", "landed_at", F.to_json(F.struct(*RAW_FIELDS)).alias("version")
    )
    keyed = rows.filter(F.col("id").isNotNull())
    first_of_id = keyed.groupBy("id").agg(F.min("landed_at").alias("id_first"))
    first_of_version = keyed.groupBy("id", "version").agg(F.min("landed_at").alias("version_first"))
    classified = keyed.join(first_of_id, "id").join(first_of_version, ["id", "version"])
    kind = (
        F.when(F.col("landed_at") == F.col("id_first"), "new")
        .when(F.col("version_first") < F.col("landed_at"), "unchanged")
        .otherwise("changed")
    )
    keyed_kinds = classified.select(utc_date("landed_at").alias("land_day"), kind.alias("kind"))
    nulls = rows.filter(F.col("id").isNull()).select(utc_date("landed_at").alias("land_day"), F.lit("null_id").alias("kind"))
    return keyed_kinds.unionByName(nulls).groupBy("land_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("kind") == "null_id", 1)).alias("null_ids"),
        F.count(F.when(F.col("kind") == "new", 1)).alias("new_ids"),
        F.count(F.when(F.col("kind") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("kind") == "unchanged", 1)).alias("unchanged"),
    )


def null_profile_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every raw field per country: nulls, blanks and distinct values."""
    values = landing_table(spark, data_dir).selectExpr("country as group_country", _stack(RAW_FIELDS))
    out = values.groupBy("group_country", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(is_blank("value"), 1)).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return out.select(F.col("group_country").alias("country"), "field", "rows", "nulls", "blanks", "distinct_values")
