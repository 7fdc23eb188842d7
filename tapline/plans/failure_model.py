"""Score the chance that a queued run will fail, learned from run history.

Every feature is known when a run is queued: its type and trigger, the hour and weekday of
its logical date, how long after that date it was queued, and its pipeline's record up to
then (runs that had ended and failures among them, whether the last of these failed and how many
of its tasks did). The model is Spark ML's logistic regression, trained on runs that had ended by
a cut date. Runs after it are scored, finished or still queued, so the scores are held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.time import utc_hour_of_day, utc_iso_weekday
from tapline.operators.ordered import global_positions
from tapline.operators.skew import join_one_per_key
from tapline.plans.run_history import FINISHED, runs_table, seconds_between
from tapline.plans.tasks import tasks_table

# Runs with a logical date before this that had also ended by then train the model; runs with a
# later date are scored.
TRAIN_BEFORE = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)

NUMERIC_FEATURES = (
    "hour", "weekday", "queue_lag_h", "external", "prior_runs", "prior_failure_rate", "prev_failed", "prev_failed_tasks",
)


def run_features(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Features of every finished or queued run, from the runs of its pipeline that had ended when it
    was queued. The label is null for a run that is still queued.

    Ends and queueings are put in one global order by (pipeline, moment), with running counts of
    the ended runs and of the failures among them, so a run's history is a difference of running
    totals: no window over a pipeline, however many runs it has. The count of ended runs also names
    the last of them, whose outcome is joined by that number.
    """
    failed_tasks = tasks.groupBy("dag_id", "run_id").agg(F.count(F.when(F.col("state") == "failed", 1)).alias("failed_tasks"))
    finished = F.col("state").isin(*FINISHED)
    failed = F.when(finished, (F.col("state") == "failed").cast("long"))
    events = runs.filter(finished | (F.col("state") == "queued")).join(failed_tasks, ["dag_id", "run_id"], "left").select(
        "id", "dag_id", "execution_date", "end_date", "run_type", "external_trigger", "queued_at", "failed_tasks", failed.alias("is_failed"),
        F.explode(F.array(
            # At one moment, ends come before queueings.
            F.struct(F.when(finished, F.col("end_date")).alias("at"), F.lit(0).alias("asks")),
            F.struct(F.coalesce("queued_at", "start_date", "execution_date").alias("at"), F.lit(1).alias("asks")),
        )).alias("event"),
    ).select("*", "event.at", "event.asks").drop("event").filter("asks = 1 or at is not null")
    ends = 1 - F.col("asks")
    ordered = global_positions(events, ("dag_id", "at", "asks", "id"), {"ended": ends, "ended_failed": ends * F.coalesce("is_failed", F.lit(0))})
    last = ordered.filter("asks = 0").select("ended", F.col("dag_id").alias("last_dag_id"), F.col("is_failed").alias("last_failed"), F.col("failed_tasks").alias("last_failed_tasks"))
    before = ordered.groupBy("dag_id").agg(
        F.min(F.col("ended") - ends).alias("ended_before"),
        F.min(F.col("ended_failed") - ends * F.coalesce("is_failed", F.lit(0))).alias("failed_before"),
    )
    history = join_one_per_key(ordered.filter("asks = 1"), before, "dag_id").join(last, "ended", "left")
    prior_runs = (F.col("ended") - F.col("ended_before")).cast("double")
    prior_failures = (F.col("ended_failed") - F.col("failed_before")).cast("double")
    return history.select(
        "id", "dag_id", "execution_date", "end_date", "run_type",
        F.col("is_failed").cast("double").alias("label"),
        utc_hour_of_day("execution_date").cast("double").alias("hour"),
        utc_iso_weekday("execution_date").cast("double").alias("weekday"),
        F.coalesce(seconds_between("execution_date", "queued_at") / 3600.0, F.lit(0.0)).alias("queue_lag_h"),
        F.col("external_trigger").cast("double").alias("external"),
        prior_runs.alias("prior_runs"),
        F.when(prior_runs > 0, prior_failures / prior_runs).otherwise(0.0).alias("prior_failure_rate"),
        F.when(prior_runs > 0, F.col("last_failed")).otherwise(0).cast("double").alias("prev_failed"),
        F.when(prior_runs > 0, F.col("last_failed_tasks")).otherwise(0).cast("double").alias("prev_failed_tasks"),
    ).na.fill(0.0, list(NUMERIC_FEATURES))


def failure_model() -> Pipeline:
    """The feature encoding and logistic regression, as one ML pipeline."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="run_type", outputCol="run_type_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["run_type_ix"], outputCols=["run_type_vec"]),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "run_type_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def train_and_score(features: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Fit on runs that had ended before `train_before` and score the runs from then on. `failed` is
    null for those still queued."""
    is_early = F.col("execution_date") < F.lit(train_before)
    model = failure_model().fit(features.filter(is_early & (F.col("end_date") < F.lit(train_before)) & F.col("label").isNotNull()))
    scored = model.transform(features.filter(~is_early))
    return scored.select(
        "id", "dag_id", "execution_date",
        (F.col("label") == 1.0).alias("failed"),
        vector_to_array("probability")[1].alias("fail_probability"),
        (F.col("prediction") == 1.0).alias("predicted_failure"),
    )


def run_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out failure scores of the finished and queued runs after TRAIN_BEFORE."""
    return train_and_score(run_features(runs_table(spark, data_dir), tasks_table(spark, data_dir)))
