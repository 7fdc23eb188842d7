"""Bronze layer: recorded API responses turned into landed raw brewery records.

A page is accepted through its newest status-200 attempt. Its body lands only if it is a
JSON array whose elements are all objects; each object becomes one record with the 16 raw
fields as text. Everything is parsed and checked before the landing is published, and
publishing is atomic, so a failed fetch, parse or write leaves the previous landing as it
was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from tapline.schemas import RAW_FIELDS
from tapline.session import work_dir
from tapline.sources.http import Transport, fetch_with_retry
from tapline.sources.responses import accepted_attempts, explode_records, parsed_bodies, stage_bodies
from tapline.sources.tables import publish, read_input, read_published

LANDED_SCHEMA = StructType(
    [StructField("url", StringType(), True), StructField("page", IntegerType(), True), StructField("position", IntegerType(), True)]
    + [StructField(f, StringType(), True) for f in RAW_FIELDS]
    + [StructField("fetched_at", TimestampType(), True)]
)
LANDED_COLUMNS = ("url", "page", "position", *RAW_FIELDS)


class FetchError(RuntimeError):
    """No page of the directory was fetched; the previous landing stays in place."""


@dataclass
class BronzeResult:
    """What a bronze run produced.

    landed: the published landing (url, page, position, the 16 raw fields, fetched_at).
    problems: pages that landed nothing, with reason 'no_status_200' or 'unusable_body'.
    """

    landed: DataFrame
    problems: DataFrame


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The published landing at `path`."""
    return read_published(spark, path, LANDED_SCHEMA, fmt="json")


def land_raw(records: DataFrame, path: str) -> None:
    """Publish raw records as line-delimited JSON, one object per line, every field kept;
    the previous landing stays readable until the new one is complete."""
    publish(records, path, fmt="json")


def land_responses(spark: SparkSession, responses: DataFrame, landing_path: str, scratch: str) -> BronzeResult:
    """Parse the accepted response of every page and replace the landing at `landing_path`.

    `scratch` is a new folder for this run's staged bodies and page report. Pages that
    failed are reported and land nothing; when no page at all gave a usable body, be it an
    empty array, the fetch as a whole failed, and FetchError is raised before anything is
    published.
    """
    accepted = accepted_attempts(responses).select("request_id", "url", "page", "requested_at", "body")
    if accepted.isEmpty():
        raise FetchError("no page answered with status 200; the landing was not replaced")
    stage_bodies(accepted, f"{scratch}/bodies")
    bodies = parsed_bodies(spark, f"{scratch}/bodies").join(
        accepted.select("request_id", "url", "page", F.col("requested_at").alias("fetched_at")), "request_id"
    )
    if bodies.filter("usable").isEmpty():
        raise FetchError("no page holds a JSON array of objects; the landing was not replaced")
    records = explode_records(bodies, keep=("url", "page", "fetched_at"))
    pages = responses.select("url", "page").distinct()
    page_usable = bodies.select("url", "usable")
    problems = (
        pages.join(page_usable, "url", "left")
        .filter(~F.coalesce(F.col("usable"), F.lit(False)))
        .select("url", "page", F.when(F.col("usable").isNull(), "no_status_200").otherwise("unusable_body").alias("reason"))
    )
    publish(problems, f"{scratch}/problem_pages")
    land_raw(records.select(*LANDED_SCHEMA.fieldNames()), landing_path)
    return BronzeResult(read_landing(spark, landing_path), read_published(spark, f"{scratch}/problem_pages", problems.schema))


def fetch_and_land(
    spark: SparkSession,
    pages: DataFrame,
    landing_path: str,
    scratch: str,
    transport: Transport | None = None,
    attempts: int = 3,
    delay_s: float = 2.0,
) -> BronzeResult:
    """Fetch every page on executors, record each attempt, then land the accepted bodies.

    The attempt log is written before anything reads it, so a lost executor later in the
    job re-reads the recorded answers instead of requesting the pages again.
    """
    log = fetch_with_retry(pages, transport, attempts, delay_s)
    publish(log, f"{scratch}/responses")
    recorded = read_published(spark, f"{scratch}/responses", log.schema)
    return land_responses(spark, recorded, landing_path, scratch)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded responses in `data_dir` and return the landed records."""
    scratch = work_dir(spark, "bronze")
    result = land_responses(spark, read_input(spark, data_dir, "api_responses"), f"{scratch}/landing", scratch)
    return result.landed.select(*LANDED_COLUMNS)
