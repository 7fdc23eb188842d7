"""How far pipelines use up the number of runs they may have at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators.ordered import global_positions
from tapline.operators.skew import join_one_per_key
from tapline.plans.run_history import dags_table, runs_table

EXTRACTED_AT = dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)


def slots_held(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The stretches of time between two moments at which the number of a pipeline's runs changed:
    dag_id, micros (their length), held (runs during them) and now (runs from their end on).

    A run holds a slot from its start until just before its end; runs still going hold it until
    `as_of`. All changes at one moment are added up first, so a run that starts as another ends does
    not overlap it. Every start has an end, so a running total over all pipelines in order is zero
    again after each of them, and no pipeline's runs need to be in one task.
    """
    end = F.coalesce("end_date", F.when(F.col("state") == "running", F.lit(as_of)))
    held = runs.select("dag_id", F.unix_micros("start_date").alias("start"), F.unix_micros(end).alias("end")).filter("start < end and dag_id is not null")
    sides = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    changes = held.select("dag_id", sides.alias("side")).groupBy("dag_id", F.col("side.at").alias("at")).agg(F.sum("side.n").alias("change"))
    ordered = global_positions(changes, ("dag_id", "at"), {"now": F.col("change")}, previous=("dag_id", "at"))
    since = F.when(F.col("prev_dag_id") == F.col("dag_id"), F.col("at") - F.col("prev_at")).otherwise(0)
    return ordered.select("dag_id", since.alias("micros"), (F.col("now") - F.col("change")).alias("held"), "now")


def run_slot_saturation(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXTRACTED_AT) -> DataFrame:
    """Per pipeline with a limit of simultaneous runs: the most runs at once, and the seconds it spent
    at the limit and above it."""
    limits = dags_table(spark, data_dir).filter("max_active_runs >= 1").select("dag_id", "max_active_runs")
    stretches = join_one_per_key(slots_held(runs_table(spark, data_dir), as_of), limits, "dag_id")
    seconds = lambda when: (F.sum(F.when(when, F.col("micros")).otherwise(0)) / 1e6)
    return stretches.groupBy("dag_id", "max_active_runs").agg(
        F.max("now").alias("peak_runs"),
        seconds(F.col("held") >= F.col("max_active_runs")).alias("full_s"),
        seconds(F.col("held") > F.col("max_active_runs")).alias("over_s"),
    )
