"""Reports over the API response log: fetch health, page completeness and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.time import utc_date
from tapline.schemas import RAW_FIELDS
from tapline.session import work_dir
from tapline.sources.responses import (
    OK,
    accepted_attempts,
    body_objects_text,
    explode_records,
    parsed_bodies,
    stage_bodies,
)
from tapline.sources.tables import read_input

MAX_ATTEMPTS = 3


def responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded API attempts in `data_dir`."""
    return read_input(spark, data_dir, "api_responses")


def parse_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status-200 attempt's body read with the raw schema: one row per object of a
    usable body, one all-null row (position null) for a body that is not an array of
    objects, nothing for an empty array."""
    ok = responses_table(spark, data_dir).filter(F.col("status") == OK)
    staged = work_dir(spark, "bodies")
    stage_bodies(ok, staged)
    bodies = parsed_bodies(spark, staged)
    records = explode_records(bodies)
    broken = bodies.filter(~F.col("usable")).select(
        "request_id", F.lit(None).cast("int").alias("position"), *[F.lit(None).cast("string").alias(f) for f in RAW_FIELDS]
    )
    return records.unionByName(broken)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: was a response accepted, how many records it landed, and whether the page
    was full, short, empty or failed."""
    responses = responses_table(spark, data_dir)
    accepted = accepted_attempts(responses)
    staged = work_dir(spark, "pages")
    stage_bodies(accepted, staged)
    landed = parsed_bodies(spark, staged).select(
        "request_id", F.when(F.col("usable"), F.size("records")).otherwise(0).cast("long").alias("records")
    )
    accepted = accepted.select("url", "request_id").join(landed, "request_id")
    pages = responses.groupBy("url").agg(F.first("page").alias("page"), F.first("per_page").alias("per_page"))
    out = pages.join(accepted, "url", "left").select(
        "url", "page", "per_page", F.col("request_id").isNotNull().alias("accepted"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )
    status = (
        F.when(~F.col("accepted"), "failed")
        .when(F.col("records") == F.col("per_page"), "full")
        .when((F.col("records") > 0) & (F.col("records") < F.col("per_page")), "short")
        .when(F.col("records") == 0, "empty")
        .otherwise("failed")
    )
    return out.withColumn("status", status)


def fetch_outcome_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per page, the final status and whether a 200 arrived within the limit."""
    responses = responses_table(spark, data_dir)
    out = responses.groupBy("url").agg(
        F.first("page").alias("page"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "request_id").alias("final_status"),
        F.max(F.col("status") == OK).alias("any_ok"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    succeeded = F.coalesce(F.col("any_ok"), F.lit(False)) & (F.col("attempts") <= MAX_ATTEMPTS)
    return out.select(
        "url", "page", "attempts", "final_status", succeeded.alias("succeeded"), "first_requested_at", "last_requested_at"
    )


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, pages and mean response time per UTC day and HTTP status (null for a timeout)."""
    responses = responses_table(spark, data_dir).withColumn("day", utc_date("requested_at"))
    return responses.groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("url").alias("pages"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def fetch_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of elapsed_ms per day and outcome (status 200 or not)."""
    responses = responses_table(spark, data_dir).select(
        utc_date("requested_at").alias("day"), F.coalesce(F.col("status") == OK, F.lit(False)).alias("ok"), "elapsed_ms"
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    out = responses.groupBy("day", "ok").agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return out.select(
        "day", "ok", "attempts", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of response objects outside the declared raw schema ('extra') and declared
    fields absent from objects ('missing'), with how many objects and the first request."""
    ok = responses_table(spark, data_dir).filter(F.col("status") == OK)
    staged = work_dir(spark, "drift")
    stage_bodies(ok, staged)
    elements = body_objects_text(spark, staged).select("request_id", F.explode("texts").alias("text"))
    # Unlike json_object_keys, this reads objects that hold NaN or Infinity.
    fields = F.from_json("text", "map<string,string>", {"allowNonNumericNumbers": "true"})
    objects = elements.select("request_id", F.array_distinct(F.map_keys(fields)).alias("keys")).filter(
        F.col("keys").isNotNull()
    )
    declared = F.array(*[F.lit(f) for f in RAW_FIELDS])
    kinds = objects.select(
        "request_id",
        F.array_except("keys", declared).alias("extra"),
        F.array_except(declared, "keys").alias("missing"),
    )
    extra = kinds.select("request_id", F.explode("extra").alias("key_name"), F.lit("extra").alias("kind"))
    missing = kinds.select("request_id", F.explode("missing").alias("key_name"), F.lit("missing").alias("kind"))
    return (
        extra.unionByName(missing)
        .groupBy("key_name", "kind")
        .agg(F.count(F.lit(1)).alias("objects"), F.min("request_id").alias("first_request_id"))
    )
