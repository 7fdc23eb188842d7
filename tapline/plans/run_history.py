"""Reports over the scheduler's run history (`dag_run`) and pipeline list (`dag`).

The first five are the monitoring dashboard's panels; the rest answer the questions an
operator asks next: which pipelines fail, stall, wait, run late or skip intervals.

Per-pipeline figures are grouped aggregates: Spark combines them map-side, so a pipeline
that runs every hour and owns most rows costs one partial row per task. Reports that must
follow runs in order (failure streaks) number the runs along a range-partitioned global
order instead of using a window per pipeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.time import utc_date, utc_hour_of_day, utc_iso_weekday, utc_week_start
from tapline.operators.basic import count_non_null_by, filter_equals, latest_per_key, limit_rows
from tapline.operators.ordered import POSITION, global_positions
from tapline.sources.tables import read_input

UTC = dt.timezone.utc

# Report parameters: the extract time of the run history and the windows the reports use.
EXTRACT_TIME = dt.datetime(2025, 7, 1, 6, 0, tzinfo=UTC)
HEALTH_AS_OF = dt.datetime(2025, 7, 1, 0, 0, tzinfo=UTC)
HISTORY_WINDOW = (dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 4, 1, tzinfo=UTC))

FINISHED = ("success", "failed")


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's run table in `data_dir`."""
    return read_input(spark, data_dir, "dag_run")


def dags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's pipeline table in `data_dir`."""
    return read_input(spark, data_dir, "dag")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in seconds, as a double with microsecond precision."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def finished_runs(runs: DataFrame) -> DataFrame:
    """Runs that ended in success or failure and carry both start and end."""
    return runs.filter(
        F.col("state").isin(*FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).withColumn("duration_s", seconds_between("start_date", "end_date"))


def last_state(order: tuple[str, ...] = ("execution_date", "id")) -> Column:
    """State of the run that is greatest by `order` (execution date, then id)."""
    return F.max_by("state", F.struct(*order))


# Dashboard panels -------------------------------------------------------------------------


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pipeline's latest run (all runs tied on the latest date), newest first."""
    latest = latest_per_key(runs_table(spark, data_dir), ("dag_id",), "execution_date")
    return latest.select("dag_id", "execution_date", "state").orderBy(F.col("execution_date").desc())


def failed_runs_by_date(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Failed runs per exact execution timestamp, the newest `limit` timestamps."""
    failed = filter_equals(runs_table(spark, data_dir), "state", "failed")
    counts = count_non_null_by(failed, ("execution_date",), "id", "fail")
    return limit_rows(counts, [F.col("execution_date").desc()], limit)


def successful_runs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs per exact execution timestamp, every timestamp."""
    succeeded = filter_equals(runs_table(spark, data_dir), "state", "success")
    return count_non_null_by(succeeded, ("execution_date",), "id", "success")


def run_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and successes per execution timestamp on one axis, zero where absent."""
    runs = runs_table(spark, data_dir).filter(F.col("state").isin(*FINISHED))
    return runs.groupBy("execution_date").agg(
        F.count(F.when(F.col("state") == "failed", F.col("id"))).alias("fail"),
        F.count(F.when(F.col("state") == "success", F.col("id"))).alias("success"),
    )


def list_dags(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The pipeline list, first `limit` by dag_id, inactive and paused ones included."""
    dags = dags_table(spark, data_dir).select("dag_id", "is_active", "owners", "last_parsed_time")
    return limit_rows(dags, ["dag_id"], limit)


def run_history_window(
    spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_WINDOW[0], end: dt.datetime = HISTORY_WINDOW[1]
) -> DataFrame:
    """Every run with start <= execution_date <= end, with its duration in seconds."""
    runs = runs_table(spark, data_dir).filter(F.col("execution_date").between(_ts(start), _ts(end)))
    return runs.select(
        "id", "dag_id", "run_id", "run_type", "execution_date", "state", "start_date", "end_date",
        seconds_between("start_date", "end_date").alias("duration_s"),
    )


# Per-pipeline reports ---------------------------------------------------------------------


def last_run_per_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest execution date and run count of every pipeline with a dated run."""
    runs = runs_table(spark, data_dir).filter(F.col("dag_id").isNotNull())
    out = runs.groupBy("dag_id").agg(
        F.max("execution_date").alias("last_execution_date"), F.count(F.lit(1)).alias("runs")
    )
    return out.filter(F.col("last_execution_date").isNotNull())


def failed_run_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed run with its timing, for triage."""
    failed = filter_equals(runs_table(spark, data_dir), "state", "failed")
    return failed.select("id", "dag_id", "run_id", "execution_date", "start_date", "end_date")


def runs_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and distinct pipelines per UTC day and state (null state is a group)."""
    runs = runs_table(spark, data_dir).withColumn("run_day", utc_date("execution_date"))
    return runs.groupBy("run_day", "state").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("dag_id").alias("pipelines")
    )


def daily_success_rate_per_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes, failures, other runs and success rate per pipeline and UTC day."""
    runs = runs_table(spark, data_dir).withColumn("run_day", utc_date("execution_date"))
    out = runs.groupBy("dag_id", "run_day").agg(
        F.count(F.when(F.col("state") == "success", 1)).alias("success"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        F.count(F.when(~F.col("state").isin(*FINISHED) | F.col("state").isNull(), 1)).alias("other"),
    )
    finished = F.col("success") + F.col("failed")
    return out.withColumn("success_rate", F.when(finished > 0, F.col("success") / finished))


def run_duration_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate p50/p95 of run durations per pipeline.

    percentile_approx keeps a bounded, mergeable sketch per pipeline (rank error at most
    1/accuracy of the runs), so a pipeline with millions of runs never sorts them in one task.
    """
    runs = finished_runs(runs_table(spark, data_dir))
    return runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("duration_s").alias("mean_s"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("duration_s", 0.95, accuracy).alias("p95_s"),
    )


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of `value` per `key` (mean of the two middle values for an even count),
    with the count, found by position instead of by holding each group's values.

    Values are numbered along (key, value) by a range-partitioned numbering; a group's
    middle rows sit at fixed offsets from its first position, so they are picked by a join
    against one row per group and averaged.
    """
    positioned = global_positions(values.select(key, value), (key, value))
    groups = positioned.groupBy(key).agg(F.min(POSITION).alias("first_pos"), F.count(F.lit(1)).alias("n"))
    offset = F.col(POSITION) - F.col("first_pos")
    middle = (offset == F.floor((F.col("n") - 1) / 2)) | (offset == F.ceil((F.col("n") - 1) / 2))
    return (
        positioned.join(groups, key)
        .filter(middle)
        .groupBy(key)
        .agg(F.avg(value).alias("median"), F.first("n").alias("n"))
    )


def run_duration_anomalies(spark: SparkSession, data_dir: str, min_runs: int = 5, factor: float = 3.0) -> DataFrame:
    """Runs lasting more than `factor` times their pipeline's median duration, for pipelines
    with at least `min_runs` finished runs."""
    runs = finished_runs(runs_table(spark, data_dir))
    medians = (
        exact_medians(runs, "dag_id", "duration_s")
        .filter(F.col("n") >= min_runs)
        .select("dag_id", F.col("median").alias("median_s"))
    )
    out = runs.join(medians, "dag_id").filter(F.col("duration_s") > factor * F.col("median_s"))
    return out.select(
        "id", "dag_id", "duration_s", "median_s", (F.col("duration_s") / F.col("median_s")).alias("ratio")
    )


def queue_wait_stats(spark: SparkSession, data_dir: str, long_wait_s: float = 60.0) -> DataFrame:
    """How long each pipeline's runs waited between queueing and starting."""
    runs = runs_table(spark, data_dir).filter(F.col("queued_at").isNotNull() & F.col("start_date").isNotNull())
    wait = seconds_between("queued_at", "start_date")
    return runs.withColumn("wait_s", wait).groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
        F.count(F.when(F.col("wait_s") > long_wait_s, 1)).alias("waits_over_60s"),
    )


def stuck_running_runs(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = EXTRACT_TIME, max_hours: float = 24.0
) -> DataFrame:
    """Runs still 'running' that never started or started over `max_hours` before `as_of`."""
    cutoff = as_of - dt.timedelta(hours=max_hours)
    runs = runs_table(spark, data_dir).filter(
        (F.col("state") == "running") & (F.col("start_date").isNull() | (F.col("start_date") < _ts(cutoff)))
    )
    return runs.select(
        "id", "dag_id", "run_id", "start_date", (seconds_between("start_date", _ts(as_of)) / 3600.0).alias("hours_running")
    )


def backfill_lateness(spark: SparkSession, data_dir: str, min_lag_hours: float = 24.0) -> DataFrame:
    """Runs queued more than `min_lag_hours` after the end of the interval they cover."""
    runs = runs_table(spark, data_dir).filter(F.col("queued_at").isNotNull())
    interval_end = F.coalesce("data_interval_end", "execution_date")
    lag = seconds_between(interval_end, "queued_at") / 3600.0
    return (
        runs.withColumn("lag_hours", lag)
        .filter(F.col("lag_hours") > min_lag_hours)
        .select("id", "dag_id", "run_type", "execution_date", "queued_at", "lag_hours")
    )


def hourly_run_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run starts by ISO weekday (Monday 1 to Sunday 7) and UTC hour."""
    runs = runs_table(spark, data_dir).filter(F.col("start_date").isNotNull())
    return (
        runs.withColumn("weekday", utc_iso_weekday("start_date"))
        .withColumn("hour", utc_hour_of_day("start_date"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("state") == "failed", 1)).alias("failed"))
    )


def consecutive_failure_streaks(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive failures (successes and failures only, ordered by
    execution date then id) of at least `min_length`, and whether a success followed.

    Gaps and islands on global positions: along the order (pipeline, execution date, id),
    a run's position minus the number of failures up to it stays constant within a streak
    and changes whenever a success intervenes. Positions come from a range-partitioned
    numbering, so a pipeline with most of the runs is still spread over many tasks.
    """
    runs = runs_table(spark, data_dir).filter(F.col("state").isin(*FINISHED)).select("dag_id", "execution_date", "id", "state")
    order = ("execution_date", "id")
    failed = (F.col("state") == "failed").cast("long")
    positioned = global_positions(runs, ("dag_id", *order), {"failures_so_far": failed})
    streaks = (
        positioned.filter(F.col("state") == "failed")
        .withColumn("island", F.col(POSITION) - F.col("failures_so_far"))
        .groupBy("dag_id", "island")
        .agg(
            F.min("execution_date").alias("streak_start"),
            F.max("execution_date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("failures"),
            F.max(F.struct(*order)).alias("last_run"),
        )
        .filter(F.col("failures") >= min_length)
    )
    last_of_dag = runs.groupBy("dag_id").agg(F.max(F.struct(*order)).alias("last_any"))
    # A streak is maximal, so any later run of the pipeline is a success.
    return streaks.join(last_of_dag, "dag_id").select(
        "dag_id", "streak_start", "streak_end", "failures", (F.col("last_run") < F.col("last_any")).alias("recovered")
    )


def failure_anomaly_days(spark: SparkSession, data_dir: str, history_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Days whose failed-run count exceeds the mean of the previous `history_days` days by
    more than `sigmas` population standard deviations. Days without failures count 0.

    The per-day counts are aggregated first; the calendar and the rolling window then run
    over one row per day, which is small however many runs there are.
    """
    runs = runs_table(spark, data_dir).withColumn("day", utc_date("execution_date"))
    failed = runs.filter(F.col("state") == "failed").groupBy("day").agg(F.count(F.lit(1)).alias("failed"))
    span = runs.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"), F.col("lo"))
    daily = calendar.join(failed, "day", "left").withColumn("failed", F.coalesce("failed", F.lit(0)).cast("long"))
    past = Window.orderBy("day").rowsBetween(-history_days, -1)
    out = (
        daily.withColumn("mean_14d", F.avg("failed").over(past))
        .withColumn("std_14d", F.stddev_pop("failed").over(past))
        .filter(F.datediff("day", "lo") >= history_days)
    )
    return out.select(
        "day", "failed", "mean_14d", "std_14d",
        (F.col("failed") > F.col("mean_14d") + sigmas * F.col("std_14d")).alias("anomaly"),
    )


def dag_health_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = HEALTH_AS_OF, days: int = 7) -> DataFrame:
    """One line per known pipeline: flags, latest run and its state, recent runs and failures."""
    since = as_of - dt.timedelta(days=days)
    recent = (F.col("execution_date") >= _ts(since)) & (F.col("execution_date") < _ts(as_of))
    per_dag = runs_table(spark, data_dir).groupBy("dag_id").agg(
        F.max("execution_date").alias("last_execution_date"),
        last_state().alias("last_state"),
        F.count(F.when(recent, 1)).alias("runs_7d"),
        F.count(F.when(recent & (F.col("state") == "failed"), 1)).alias("failed_7d"),
    )
    dags = dags_table(spark, data_dir).select("dag_id", "is_paused", "is_active")
    out = dags.join(per_dag, "dag_id", "left")
    return out.select(
        "dag_id", "is_paused", "is_active", "last_execution_date", "last_state",
        F.coalesce("runs_7d", F.lit(0)).alias("runs_7d"), F.coalesce("failed_7d", F.lit(0)).alias("failed_7d"),
    )


def orphan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipelines with runs but no row in the pipeline table."""
    runs = runs_table(spark, data_dir).filter(F.col("dag_id").isNotNull())
    orphans = runs.join(dags_table(spark, data_dir).select("dag_id"), "dag_id", "left_anti")
    return orphans.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("execution_date").alias("first_execution_date"),
        F.max("execution_date").alias("last_execution_date"),
        last_state().alias("last_state"),
    )


def dag_owners(dags: DataFrame) -> DataFrame:
    """(dag_id, owner) for every distinct owner name listed on a pipeline: owners split on
    commas, trimmed of white space, empty names dropped; null owners give no row."""
    names = F.filter(F.transform(F.split("owners", ","), lambda o: F.regexp_replace(o, r"(?U)^\s+|\s+$", "")), lambda o: o != "")
    return dags.select("dag_id", F.explode(F.array_distinct(names)).alias("owner"))


def runs_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and outcomes credited to every owner listed on a pipeline."""
    per_dag = runs_table(spark, data_dir).groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("state") == "success", 1)).alias("success"),
    )
    credited = dag_owners(dags_table(spark, data_dir)).join(per_dag, "dag_id")
    return credited.groupBy("owner").agg(
        F.count_distinct("dag_id").alias("dags"),
        F.sum("runs").alias("runs"),
        F.sum("failed").alias("failed"),
        F.sum("success").alias("success"),
    )


def stale_dags(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXTRACT_TIME, days: int = 7) -> DataFrame:
    """Active, unpaused, scheduled pipelines with no run queued in the last `days` days."""
    since = as_of - dt.timedelta(days=days)
    dags = dags_table(spark, data_dir).filter(
        F.col("is_active").eqNullSafe(True)
        & F.col("is_paused").eqNullSafe(False)
        & F.col("schedule_interval").isNotNull()
        & (F.trim("schedule_interval") != "null")
    )
    queued = runs_table(spark, data_dir).groupBy("dag_id").agg(
        F.max("queued_at").alias("last_queued_at"),
        F.count(F.when(F.col("queued_at").between(_ts(since), _ts(as_of)), 1)).alias("recent"),
    )
    out = dags.join(queued, "dag_id", "left").filter(F.coalesce("recent", F.lit(0)) == 0)
    return out.select("dag_id", "schedule_interval", "last_queued_at", "last_parsed_time")


# Schedule presets that count from a pipeline's first run, in seconds, and those that follow the calendar.
PRESET_SECONDS = {"@hourly": 3600, "@daily": 86400, "@weekly": 7 * 86400}
CALENDAR_PRESETS = {"@monthly": "0 0 1 * *", "@quarterly": "0 0 1 1,4,7,10 *", "@yearly": "0 0 1 1 *"}
MONTHS = {name: str(i + 1) for i, name in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split())}
WEEKDAYS = {"-sun": "-7"} | {name: str(i) for i, name in enumerate("sun mon tue wed thu fri sat".split())}
_CRON_ITEM = r"^(?:\*|([0-9]{1,4})(?:-([0-9]{1,4}))?)(?:/([0-9]{1,4}))?$"


def _lookup(values: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]


def cron_values(field: Column, lowest: int, highest: int, names: dict[str, str] | None = None) -> Column:
    """The sorted numbers that one field of a cron line allows, or null if it cannot be read."""
    field = F.lower(field)
    for name, number in (names or {}).items():
        field = F.regexp_replace(field, rf"{name}\b" if name[0] == "-" else rf"\b{name}\b", number)

    def numbers(item: Column) -> Column:
        first, last, step = (F.regexp_extract(item, _CRON_ITEM, i).try_cast("int") for i in (1, 2, 3))
        # A single number with a step counts on to the end of the range.
        end = F.coalesce(last, F.when(first.isNull() | step.isNotNull(), highest).otherwise(first))
        start, step = F.coalesce(first, F.lit(lowest)), F.coalesce(step, F.lit(1))
        valid = item.rlike(_CRON_ITEM) & (start >= lowest) & (start <= end) & (end <= highest) & (step > 0)
        return F.when(valid, F.sequence(start, F.greatest(start, end), F.greatest(step, F.lit(1))))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.split(field, ","), numbers))))


def read_schedules(dags: DataFrame) -> DataFrame:
    """`dags` with what its JSON-encoded schedules say: step_s, the seconds of a fixed step, or
    minutes (of the day), days, months and weekdays (0 is Sunday) of a calendar schedule. All are
    null for a schedule that cannot be read."""
    text = F.get_json_object(F.concat(F.lit('{"s":'), F.col("schedule_interval"), F.lit("}")), "$.s")
    fields = F.split(F.trim(F.regexp_replace(F.coalesce(_lookup(CALENDAR_PRESETS, text), text), r"\s+", " ")), " ")
    field = lambda i: F.get("fields", F.lit(i))
    of_day = F.flatten(F.transform("hours", lambda h: F.transform("minutes", lambda m: h * 60 + m)))
    read = dags.withColumns({"step_s": _lookup(PRESET_SECONDS, text), "fields": F.when(F.size(fields) == 5, fields)}).withColumns({
        "minutes": cron_values(field(0), 0, 59),
        "hours": cron_values(field(1), 0, 23),
        "days": cron_values(field(2), 1, 31),
        "months": cron_values(field(3), 1, 12, MONTHS),
        "weekdays": F.array_distinct(F.transform(cron_values(field(4), 0, 7, WEEKDAYS), lambda d: d % 7)),
    })
    parts = ("minutes", "hours", "days", "months", "weekdays")
    readable = F.forall(F.array(*[F.col(c).isNotNull() for c in parts]), lambda known: known)
    return read.withColumn("minutes", F.when(readable, of_day)).drop("fields", "hours")


def calendar_intervals(pipelines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The intervals between neighbouring due times of calendar schedules, from first_run on."""
    on_day, on_weekday = (lambda d: F.array_contains("days", F.dayofmonth(d))), (lambda d: F.array_contains("weekdays", F.dayofweek(d) - 1))
    # Days of the month and weekdays add up if both are restricted.
    either = (F.size("days") < 31) & (F.size("weekdays") < 7)
    due = lambda d: F.array_contains("months", F.month(d)) & F.when(either, on_day(d) | on_weekday(d)).otherwise(on_day(d) & on_weekday(d))
    all_days = F.sequence(utc_date("first_run"), F.lit(as_of.astimezone(UTC).date()), F.expr("interval 1 day"))
    dated = pipelines.filter("minutes is not null").filter(F.col("first_run") <= _ts(as_of)).withColumn("dates", F.filter(all_days, due))
    at = lambda date, minute: F.timestamp_seconds(F.unix_date(date).cast("long") * 86400 + minute * 60)
    each_day = dated.select("*", F.posexplode("dates").alias("place", "date")).withColumn("before", F.get("dates", F.col("place") - 1)).drop("dates", "place")
    each = each_day.select("*", F.posexplode("minutes").alias("place", "minute"))
    previous = F.when(F.col("place") > 0, at(F.col("date"), F.get("minutes", F.col("place") - 1))).otherwise(at(F.col("before"), F.element_at("minutes", -1)))
    ends = each.select("dag_id", "schedule_interval", "first_run", previous.alias("previous"), at(F.col("date"), F.col("minute")).alias("interval_end"))
    ends = ends.filter((F.col("interval_end") > F.col("first_run")) & (F.col("interval_end") <= _ts(as_of)))
    return ends.select("dag_id", "schedule_interval", F.greatest("previous", "first_run").alias("interval_start"), "interval_end")


def missing_scheduled_runs(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXTRACT_TIME) -> DataFrame:
    """Scheduled intervals without any run, and schedules that cannot be checked.

    A pipeline is due at its first scheduled run and from then on whenever its schedule says: at
    fixed steps, on calendar dates or by a five-field cron line, in UTC. Each interval between
    two due times that ended by `as_of` is covered by a run of any type with its start as
    execution date. Any other schedule gives one row without an interval and with checked =
    false. Pipelines without a schedule or without a scheduled run give no row.
    """
    runs = runs_table(spark, data_dir)
    first = runs.filter(F.col("run_type") == "scheduled").groupBy("dag_id").agg(F.min("execution_date").alias("first_run"))
    dags = dags_table(spark, data_dir).select("dag_id", "schedule_interval").filter(F.trim("schedule_interval") != "null")
    pipelines = read_schedules(dags).join(first.filter("first_run is not null"), "dag_id")

    step = F.make_dt_interval(secs=F.col("step_s"))
    last_start = F.timestamp_seconds(F.unix_seconds(_ts(as_of)) - F.col("step_s"))
    starts = pipelines.filter(F.col("first_run") <= last_start).select(
        "dag_id", "schedule_interval", "step_s", F.explode(F.sequence("first_run", last_start, step)).alias("interval_start")
    )
    fixed = starts.select("dag_id", "schedule_interval", "interval_start", (F.col("interval_start") + step).alias("interval_end"))
    seen = runs.select("dag_id", F.col("execution_date").alias("interval_start"))
    missing = fixed.unionByName(calendar_intervals(pipelines, as_of)).join(seen, ["dag_id", "interval_start"], "left_anti")
    columns = ("dag_id", "schedule_interval", "interval_start", "interval_end")
    unread = pipelines.filter("step_s is null and minutes is null").select("dag_id", "schedule_interval")
    no_time = F.lit(None).cast("timestamp")
    unread = unread.withColumns({"interval_start": no_time, "interval_end": no_time, "checked": F.lit(False)})
    return missing.select(*columns, F.lit(True).alias("checked")).unionByName(unread)


def schedule_delay_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scheduled runs start after the interval they cover has ended, per pipeline
    and ISO week of the interval end: runs, mean and longest delay to queueing and to start.

    A scheduled run may only start once its data interval is over, so a growing delay points
    at a saturated scheduler or pool rather than at the pipeline itself.
    """
    runs = runs_table(spark, data_dir).filter(
        (F.col("run_type") == "scheduled") & F.col("data_interval_end").isNotNull() & F.col("queued_at").isNotNull()
    )
    queue_delay = seconds_between("data_interval_end", "queued_at")
    start_delay = seconds_between("data_interval_end", "start_date")
    return (
        runs.withColumn("week", utc_week_start("data_interval_end"))
        .groupBy("dag_id", "week")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg(queue_delay).alias("mean_queue_delay_s"),
            F.max(queue_delay).alias("max_queue_delay_s"),
            F.avg(start_delay).alias("mean_start_delay_s"),
            F.max(start_delay).alias("max_start_delay_s"),
        )
    )


def owner_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly failure rate per owner (ISO week of the execution date), crediting every owner
    listed on a pipeline, as in runs_per_owner; finished runs only."""
    per_dag_week = (
        runs_table(spark, data_dir)
        .filter(F.col("state").isin(*FINISHED))
        .withColumn("week", utc_week_start("execution_date"))
        .groupBy("dag_id", "week")
        .agg(F.count(F.lit(1)).alias("finished"), F.count(F.when(F.col("state") == "failed", 1)).alias("failed"))
    )
    weekly = dag_owners(dags_table(spark, data_dir)).join(per_dag_week, "dag_id").groupBy("owner", "week").agg(
        F.sum("finished").alias("finished"), F.sum("failed").alias("failed")
    )
    return weekly.withColumn("failure_rate", F.col("failed") / F.col("finished"))
