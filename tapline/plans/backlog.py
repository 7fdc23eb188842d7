"""The daily chain over many recorded days at once.

After an outage, or when a deployment starts from a recording of the directory's answers, many days
wait to be run. Each run replaces the layers as a whole, so running the days one after the other
leaves the landing of the last day that got through bronze, the silver of the last one with records,
and the gold of the last one that passed validation. `run_backlog` reaches the same state in one
pass: every stage handles all days together, grouped by day, and each table is written once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.time import utc_date
from tapline.operators.quality import any_null
from tapline.plans.bronze import LANDED_SCHEMA, land_raw
from tapline.plans.daily_run import LayerPaths
from tapline.plans.gold import write_gold
from tapline.plans.silver import refine, write_silver
from tapline.schemas import GOLD_KEYS, REQUIRED_FIELDS
from tapline.session import work_dir
from tapline.sources.responses import OK, explode_records, parsed_bodies, stage_bodies
from tapline.sources.tables import read_input

log = logging.getLogger(__name__)

ATTEMPTS = 3


def replay_requests(recording: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """The answers that requests get from a recording: the n-th request for a url gets its n-th row.

    A page is requested until an answer has a status below 400, `attempts` times at most or to the
    end of its recording. run_day is the UTC date of the url's first row. No answer is waited for, so
    there are no pauses; live pages are fetched by `tapline.sources.http.fetch_with_retry`.
    """
    nth = F.row_number().over(Window.partitionBy("url").orderBy("request_id"))
    answers = recording.withColumn("request", nth).filter(F.col("request") <= attempts)
    ends = F.when(F.col("status") < 400, F.col("request"))
    pages = answers.groupBy("url").agg(F.min(ends).alias("last"), utc_date(F.min_by("requested_at", "request")).alias("run_day"))
    return answers.join(pages, "url").filter(F.col("request") <= F.coalesce("last", F.lit(attempts))).drop("last")


def day_outcomes(requests: DataFrame, bodies: DataFrame, records: DataFrame) -> DataFrame:
    """One row per day: what its run requested, landed and wrote, and the stage that stopped it."""
    answered = F.count_distinct(F.when(F.col("status") == OK, F.col("url")))
    fetched = requests.groupBy("run_day").agg(
        F.count_distinct("url").alias("pages"), F.count("*").alias("requests"), answered.alias("answered")
    )
    usable = bodies.groupBy("run_day").agg(F.count(F.when(F.col("usable"), 1)).alias("usable"))
    # Gold groups first: invalid rows and records are sums over them.
    invalid = F.count(F.when(any_null(REQUIRED_FIELDS), 1)).alias("invalid")
    groups = records.groupBy("run_day", *GOLD_KEYS).agg(F.count("*").alias("rows"), invalid)
    landed = groups.groupBy("run_day").agg(F.sum("rows").alias("records"), F.sum("invalid").alias("invalid"), F.count("*").alias("groups"))
    days = fetched.join(usable, "run_day", "left").join(landed, "run_day", "left").na.fill(0, ["usable", "records", "invalid", "groups"])
    failed = F.when(F.col("usable") == 0, "bronze").when(F.col("records") == 0, "silver").when(F.col("invalid") > 0, "validation")
    return days.select(
        "run_day", "pages", "requests", (F.col("pages") - F.col("answered")).alias("failed_pages"), "records", failed.alias("failed_stage"),
        F.when(F.col("records") > 0, F.col("invalid")).alias("invalid_rows"),
        F.when(failed.isNull(), F.col("groups")).alias("gold_groups"),
    )


def run_backlog(spark: SparkSession, recording: DataFrame, layers: LayerPaths, scratch: str) -> DataFrame:
    """Run every recorded day and return one row per day, in the columns of `day_outcomes`.

    A day whose bronze stage fails keeps the landing as it was, and one that fails later keeps gold as
    it was. Each failed validation is logged with its count and table, as a single run raises it.
    `scratch` is a new folder for the answers and reports of this call.
    """
    replay_requests(recording).write.parquet(f"{scratch}/requests")
    requests = spark.read.parquet(f"{scratch}/requests")
    accepted = requests.filter(F.col("status") == OK)
    stage_bodies(accepted, f"{scratch}/bodies")
    about = accepted.select("request_id", "url", "page", "run_day", F.col("requested_at").alias("fetched_at"))
    bodies = parsed_bodies(spark, f"{scratch}/bodies").join(about, "request_id")
    explode_records(bodies, keep=("run_day", "url", "page", "fetched_at")).write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    day_outcomes(requests, bodies, records).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")

    for day in days.filter("failed_stage = 'validation'").orderBy("run_day").toLocalIterator():
        log.error("%s: found %d rows with a null in a required field in %s", day.run_day, day.invalid_rows, layers.silver)
    reached = lambda when: days.filter(when).agg(F.max("run_day")).first()[0]
    of_day = lambda day: records.filter(F.col("run_day") == F.lit(day))
    landed, refined, passed = map(reached, ("failed_stage is null or failed_stage != 'bronze'", "records > 0", "failed_stage is null"))
    if landed:
        land_raw(of_day(landed).select(*LANDED_SCHEMA.fieldNames()), layers.landing)
    if refined:
        write_silver(spark, of_day(refined), layers.silver)
    if passed:
        write_gold(spark, refine(of_day(passed)), layers.gold)
    return days


def daily_runs_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain for each recorded day, from its page requests to gold."""
    root = work_dir(spark, "backlog")
    return run_backlog(spark, read_input(spark, data_dir, "api_responses"), LayerPaths(f"{root}/layers"), f"{root}/scratch")
