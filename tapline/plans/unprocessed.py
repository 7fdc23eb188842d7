"""Periods of data that no successful run has processed: what a backfill has to run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators.ordered import global_positions
from tapline.operators.skew import join_one_per_key
from tapline.plans.run_history import dags_table, runs_table

COUNTS = ("success", "started", "ended", "open_started", "open_ended")


def unprocessed_periods(runs: DataFrame) -> DataFrame:
    """dag_id, period_start, period_end, runs and open_runs for every longest stretch of time,
    between a pipeline's first interval start and its last interval end, that no run with state
    'success' covers. `runs` are those that cover some of it, `open_runs` the running or queued ones.

    Runs without a pipeline, or with an interval that is null or does not end after its start, are
    left out. Totals run over all pipelines in order: every start has an end, so they cancel out
    behind each pipeline and none has to be in one task. A run touches a period if it starts
    before the period's end and does not end by its start, which is a difference of two totals.
    """
    micros = lambda c: F.unix_micros(F.col(c))
    intervals = runs.select(
        "dag_id", micros("data_interval_start").alias("start"), micros("data_interval_end").alias("end"),
        F.coalesce(F.col("state") == "success", F.lit(False)).cast("long").alias("success"),
        F.coalesce(F.col("state").isin("running", "queued"), F.lit(False)).cast("long").alias("open"),
    ).filter("start < end and dag_id is not null")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    side = lambda at, *counts: F.struct(F.col(at).alias("at"), *(c.alias(name) for c, name in zip(counts, COUNTS)))
    sides = F.array(
        side("start", F.col("success"), one, none, F.col("open"), none),
        side("end", -F.col("success"), none, one, none, F.col("open")),
    )
    moments = intervals.select("dag_id", F.explode(sides).alias("side")).groupBy("dag_id", F.col("side.at").alias("at"))
    moments = moments.agg(*(F.sum(f"side.{c}").alias(c) for c in COUNTS))
    ordered = global_positions(moments, ("dag_id", "at"), {f"{c}_total": F.col(c) for c in COUNTS})

    spans = intervals.groupBy("dag_id").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    before, after = F.col("success_total") - F.col("success"), F.col("success_total")
    opens = (after == 0) & (F.col("at") < F.col("last")) & ((before > 0) | (F.col("at") == F.col("first")))
    closes = (before == 0) & (F.col("at") > F.col("first")) & ((after > 0) | (F.col("at") == F.col("last")))
    borders = join_one_per_key(ordered, spans, "dag_id").filter(opens | closes).select(
        "dag_id", "at", closes.alias("closes"),
        (F.col("started_total") - F.col("started")).alias("started"), F.col("ended_total").alias("ended"),
        (F.col("open_started_total") - F.col("open_started")).alias("open_started"), F.col("open_ended_total").alias("open_ended"),
    )
    # Borders alternate, so the one before a period's end is its start.
    paired = global_positions(borders, ("dag_id", "at"), previous=("at", "ended", "open_ended")).filter("closes")
    return paired.select(
        "dag_id", F.timestamp_micros("prev_at").alias("period_start"), F.timestamp_micros("at").alias("period_end"),
        (F.col("started") - F.col("prev_ended")).alias("runs"), (F.col("open_started") - F.col("prev_open_ended")).alias("open_runs"),
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unprocessed periods of every pipeline that the scheduler still knows, paused ones included."""
    known = dags_table(spark, data_dir).select("dag_id").distinct()
    return unprocessed_periods(runs_table(spark, data_dir).join(known, "dag_id", "left_semi"))
