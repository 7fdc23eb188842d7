"""Running all recorded days at once gives what running them one after the other gives."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tapline.plans.backlog import replay_requests, run_backlog
from tapline.plans.bronze import read_landing
from tapline.plans.daily_run import LayerPaths, run_chain
from tapline.plans.gold import read_gold
from tapline.plans.silver import read_silver
from tests.compare import canonical

SCHEMA = (
    "request_id long, url string, page int, per_page int, attempt int, requested_at timestamp, "
    "status int, elapsed_ms int, content_type string, body string"
)


def brewery(i: int, city: str | None = "Springfield", country: str = "Freedonia") -> dict:
    return {"country": country, "id": f"id-{i}", "name": f"B{i}", "brewery_type": "micro", "state": "S", "city": city}


# Made-up answers: day, page, status, body. Rows of a page are in the order of its requests.
ANSWERS = [
    (1, "a", 500, "busy"), (1, "a", 200, json.dumps([brewery(1), brewery(2, country="")])), (1, "b", 404, None), (1, "b", None, None),
    (2, "c", 200, json.dumps([brewery(3), brewery(4, city=None)])), (2, "d", 301, ""), (2, "d", 200, json.dumps([brewery(9)])),
    (3, "e", 500, ""), (3, "e", 500, ""), (3, "e", 503, ""), (3, "e", 200, json.dumps([brewery(5)])),
    (4, "f", 200, "[]"),
    (5, "g", 200, json.dumps([brewery(6)])), (5, "g", 200, json.dumps([brewery(7)])), (5, "h", 200, '[{"id":"z"}]],"x":[[]'),
    (6, "i", 200, '{"message":"moved"}'),
]


@pytest.fixture(scope="module")
def recording(spark):
    rows = [
        (n, url, 1, 50, 1, dt.datetime(2025, 1, day, 3, 0, n, tzinfo=dt.timezone.utc), status, 5, "application/json", body)
        for n, (day, url, status, body) in enumerate(ANSWERS)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def layer_rows(spark, layers):
    landing = read_landing(spark, layers.landing).drop("fetched_at")
    return [canonical(t.toPandas()) for t in (landing, read_silver(spark, layers.silver), read_gold(spark, layers.gold))]


def test_report_names_the_stage_that_failed(spark, recording, caplog):
    root = folder()
    layers = LayerPaths(f"{root}/layers")
    got = {r.run_day.day: tuple(r)[1:] for r in run_backlog(spark, recording, layers, f"{root}/scratch").collect()}
    assert got == {
        1: (2, 4, 1, 2, None, 0, 2),
        2: (2, 2, 1, 2, "validation", 1, None),
        3: (1, 3, 1, 0, "bronze", None, None),
        4: (1, 1, 0, 0, "silver", None, None),
        5: (2, 2, 0, 1, None, 0, 1),
        6: (1, 1, 0, 0, "bronze", None, None),
    }
    assert "2025-01-02: found 1 rows" in caplog.text and layers.silver in caplog.text
    assert [r.id for r in read_silver(spark, layers.silver).collect()] == ["id-6"]


@pytest.mark.parametrize("last", [2, 4])
def test_layers_equal_runs_one_after_the_other(spark, recording, last):
    root = folder()
    days = [recording.filter(f"day(requested_at) = {day}") for day in range(1, last + 1)]
    single = LayerPaths(f"{root}/single")
    for day, rows in enumerate(days):
        run_chain(spark, replay_requests(rows).select(*recording.columns), single, f"{root}/day{day}")
    at_once = LayerPaths(f"{root}/at-once")
    run_backlog(spark, recording.filter(f"day(requested_at) <= {last}"), at_once, f"{root}/scratch")
    assert layer_rows(spark, at_once) == layer_rows(spark, single)
    assert sorted(r.country for r in read_gold(spark, at_once.gold).collect()) == ["", "Freedonia"]
