"""Reports over task instances: which steps are slow, flaky or overloaded.

Task rows are aggregated per run or per step before they meet the run table, so joins see
one row per run rather than one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.time import utc_hour_start
from tapline.plans.run_history import FINISHED, runs_table, seconds_between
from tapline.sources.tables import read_input

RUN_KEY = ("dag_id", "run_id")


def tasks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's task-instance table in `data_dir`."""
    return read_input(spark, data_dir, "task_instance")


def task_failure_rate_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances, finished instances, failures and failure rate per operator kind."""
    tasks = tasks_table(spark, data_dir)
    out = tasks.groupBy("operator").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count(F.when(F.col("state").isin(*FINISHED), 1)).alias("ran"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
    )
    return out.withColumn("failure_rate", F.when(F.col("ran") > 0, F.col("failed") / F.col("ran")))


def task_duration_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics of successful task instances per pipeline and step, with each
    step's share of its pipeline's total task time."""
    done = tasks_table(spark, data_dir).filter((F.col("state") == "success") & F.col("duration").isNotNull())
    steps = done.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum("duration").alias("total_s"),
        F.avg("duration").alias("mean_s"),
        F.max("duration").alias("max_s"),
    )
    # The window runs over the aggregated steps of one pipeline, not its task rows.
    dag_total = F.sum("total_s").over(Window.partitionBy("dag_id"))
    return steps.withColumn("share_of_dag", F.col("total_s") / dag_total)


def task_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline step: instances, retried ones, the most tries, and failures before and after retrying."""
    tasks = tasks_table(spark, data_dir)
    failed = F.col("state") == "failed"
    retried = F.col("try_number") > 1
    return tasks.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count(F.when(retried, 1)).alias("retried"),
        F.max("try_number").cast("int").alias("max_try"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(failed & retried, 1)).alias("failed_after_retry"),
    )


def first_failed_task_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed run, its earliest failed task (by start, unknown starts last, then
    task id), its failed task count and the tasks blocked upstream."""
    failed = F.col("state") == "failed"
    order = F.struct(F.col("start_date").isNull(), F.col("start_date"), F.col("task_id"))
    per_run = tasks_table(spark, data_dir).groupBy(*RUN_KEY).agg(
        F.min_by(F.when(failed, F.col("task_id")), F.when(failed, order)).alias("first_failed_task"),
        F.count(F.when(failed, 1)).alias("failed_tasks"),
        F.count(F.when(F.col("state") == "upstream_failed", 1)).alias("blocked_tasks"),
    )
    runs = runs_table(spark, data_dir).filter(F.col("state") == "failed").select("id", *RUN_KEY)
    out = runs.join(per_run, list(RUN_KEY), "left")
    return out.select(
        "id", "dag_id", "run_id", "first_failed_task",
        F.coalesce("failed_tasks", F.lit(0)).alias("failed_tasks"),
        F.coalesce("blocked_tasks", F.lit(0)).alias("blocked_tasks"),
    )


def worker_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks started, busy seconds (credited to the start hour) and failures per host-hour."""
    tasks = tasks_table(spark, data_dir).filter(F.col("hostname").isNotNull() & F.col("start_date").isNotNull())
    return (
        tasks.withColumn("hour", utc_hour_start("start_date"))
        .groupBy("hostname", "hour")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.coalesce(F.sum("duration"), F.lit(0.0)).alias("busy_s"),
            F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        )
    )


def run_task_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time of each finished run against the summed run time of its tasks."""
    runs = runs_table(spark, data_dir).filter(
        F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    per_run = tasks_table(spark, data_dir).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("duration").alias("task_s")
    )
    out = runs.join(per_run, list(RUN_KEY), "left").select(
        "id",
        "dag_id",
        seconds_between("start_date", "end_date").alias("wall_s"),
        F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("task_s", F.lit(0.0)).alias("task_s"),
    )
    return out.withColumn("busy_ratio", F.when(F.col("wall_s") != 0, F.col("task_s") / F.col("wall_s")))
