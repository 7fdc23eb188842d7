"""Features of the failure model only know what had happened when a run was queued. The runs are made
up for the test."""

from __future__ import annotations

import datetime as dt

from tapline.plans.failure_model import run_features

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
RUNS = "id long, dag_id string, run_id string, run_type string, external_trigger boolean, execution_date timestamp, queued_at timestamp, start_date timestamp, end_date timestamp, state string"


def run(number, queued, ended, state, dag="a"):
    at = lambda hour: None if hour is None else DAY + dt.timedelta(hours=hour)
    return number, dag, f"r{number}", "scheduled", False, at(number), at(queued), at(queued), at(ended), state


def features(spark, rows):
    tasks = spark.createDataFrame([("a", "r1", "failed"), ("a", "r1", "success")], "dag_id string, run_id string, state string")
    found = run_features(spark.createDataFrame(rows, RUNS), tasks).collect()
    return {r.id: (r.label, r.prior_runs, r.prior_failure_rate, r.prev_failed, r.prev_failed_tasks) for r in found}


def test_features_leave_out_runs_that_end_later(spark):
    rows = [
        run(1, 1, 2, "failed"), run(2, 2, 9, "success"), run(3, 5, 6, "success"), run(4, 10, None, "queued"),
        run(5, 11, None, "running"), run(6, 1, 3, "failed", dag="b"), run(7, None, None, "success", dag="b"),
    ]
    got = features(spark, rows)
    assert got == {
        1: (1.0, 0.0, 0.0, 0.0, 0.0),
        2: (0.0, 1.0, 1.0, 1.0, 1.0),
        3: (0.0, 1.0, 1.0, 1.0, 1.0),
        4: (None, 3.0, 1 / 3, 0.0, 0.0),
        6: (1.0, 0.0, 0.0, 0.0, 0.0),
        7: (0.0, 1.0, 1.0, 1.0, 0.0),
    }
    changed = features(spark, [run(2, 2, 9, "failed") if r[0] == 2 else r for r in rows])
    assert changed[3] == got[3] and changed[4] != got[4]
