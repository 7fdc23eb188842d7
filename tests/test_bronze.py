"""Landing recorded API responses: which bodies land and what their records hold."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tapline.operators.quality import QualityGateError
from tapline.plans.bronze import fetch_and_land, land_responses, read_landing
from tapline.sources.http import fetch_json, page_urls, request_with_retry

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "request_id long, url string, page int, per_page int, attempt int, requested_at timestamp, "
    "status int, elapsed_ms int, content_type string, body string"
)


def responses(spark, rows):
    full = [(i, url, page, 50, 1, T0, status, 10, "application/json", body) for i, (url, page, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_bodies_land_with_exact_text(spark):
    # Made-up directory pages covering the shapes a real API returns.
    pretty = '[\n  {"id": "p1",\n   "name": "Pretty"}\n]'
    rows = [
        ("u1", 1, 200, '[{"id": 1.50, "latitude": 35.20, "longitude": 1e2, "name": NaN, "extra": {"a": 1}}, {"ID": "X", "city": "Köln"}]'),
        ("u2", 2, 200, '[{"id": "a"}, {"id": "b"'),  # truncated
        ("u3", 3, 200, '{"message": "moved"}'),
        ("u4", 4, 200, "[1, 2, 3]"),
        ("u5", 5, 200, "[]"),
        ("u6", 6, 200, ""),
        ("u7", 7, 200, pretty),
        ("u8", 8, 500, '[{"id": "never"}]'),
        ("u9", 9, 200, '[{"id": "a"}, null]'),
        ("u10", 10, 200, '[{"id": "a"}] trailing'),
        ("u11", 11, 200, '[{"id": "\\u00e4\\u00f6"}]'),
    ]
    work = scratch()
    result = land_responses(spark, responses(spark, rows), f"{work}/landing", work)
    landed = {(r.url, r.position): r for r in result.landed.collect()}
    assert set(landed) == {("u1", 0), ("u1", 1), ("u7", 0), ("u11", 0)}
    first = landed[("u1", 0)]
    assert (first.id, first.latitude, first.longitude, first.name) == ("1.50", "35.20", "1e2", "NaN")
    assert landed[("u1", 1)].id is None and landed[("u1", 1)].city == "Köln"
    assert landed[("u7", 0)].name == "Pretty"
    assert landed[("u11", 0)].id == "äö"
    problems = {r.url: r.reason for r in result.problems.collect()}
    assert problems == {
        "u2": "unusable_body", "u3": "unusable_body", "u4": "unusable_body", "u6": "unusable_body",
        "u8": "no_status_200", "u9": "unusable_body", "u10": "unusable_body",
    }


def test_newest_ok_attempt_is_accepted(spark):
    rows = [("u1", 1, 200, '[{"id": "old"}]'), ("u1", 1, 200, '[{"id": "new"}]'), ("u1", 1, 503, "oops")]
    work = scratch()
    landed = land_responses(spark, responses(spark, rows), f"{work}/landing", work).landed
    assert [r.id for r in landed.collect()] == ["new"]


def test_failed_landing_keeps_previous(spark):
    work = scratch()
    land_responses(spark, responses(spark, [("u1", 1, 200, '[{"id": "kept"}]')]), f"{work}/landing", work)
    broken = responses(spark, [("u1", 1, 200, '[{"id": "x"}]')]).withColumn(
        "body", F.when(F.col("status") == 200, F.raise_error(F.lit("disk gone"))).otherwise(F.col("body"))
    )
    with pytest.raises(Exception):
        land_responses(spark, broken, f"{work}/landing", work)
    assert [r.id for r in read_landing(spark, f"{work}/landing").collect()] == ["kept"]


def test_fetch_with_no_page_keeps_previous(spark):
    from tapline.plans.bronze import FetchError

    work = scratch()
    land_responses(spark, responses(spark, [("u1", 1, 200, '[{"id": "kept"}]')]), f"{work}/landing", work)
    # Made-up outage: every attempt at the page failed.
    outage = responses(spark, [("u1", 1, 503, "busy"), ("u1", 1, 429, "slow down")])
    with pytest.raises(FetchError):
        land_responses(spark, outage, f"{work}/landing", scratch())
    assert [r.id for r in read_landing(spark, f"{work}/landing").collect()] == ["kept"]


class Flaky:
    """A made-up transport that fails a given number of times, then answers."""

    def __init__(self, failures, status=503, final=(200, "application/json", "[]")):
        self.failures, self.status, self.final, self.calls = failures, status, final, 0

    def __call__(self, url, timeout_s):
        self.calls += 1
        if self.calls <= self.failures:
            if self.status is None:
                raise TimeoutError("read timed out")
            return self.status, "text/html", "<html>busy</html>"
        return self.final


def test_retry_then_success():
    attempts = request_with_retry("u", Flaky(2), attempts=3, delay_s=0)
    assert [a["status"] for a in attempts] == [503, 503, 200]


def test_retry_exhausted_and_timeouts():
    attempts = request_with_retry("u", Flaky(5, status=None), attempts=3, delay_s=0)
    assert len(attempts) == 3 and all(a["status"] is None and a["error"] for a in attempts)


@pytest.mark.parametrize("final", [(204, None, ""), (200, "text/html", "<html>ok</html>")])
def test_no_retry_on_final_answers(final):
    transport = Flaky(0, final=final)
    attempts = request_with_retry("u", transport, attempts=3, delay_s=0)
    assert transport.calls == 1 and attempts[0]["error"]


def test_fetch_pages_on_executors(spark, tmp_path):
    # Made-up pages served from local files; page 2 fails once before answering.
    for page in (1, 2, 3):
        records = [{"id": f"{page}-{i}", "name": f"Brewery {page}.{i}"} for i in range(page)]
        (tmp_path / f"{page}.json").write_text(json.dumps(records))
    folder = str(tmp_path)
    seen_dir = tmp_path / "seen"
    seen_dir.mkdir()

    def transport(url, timeout_s):
        page = url.split("page=")[1].split("&")[0]
        marker = seen_dir / page
        if page == "2" and not marker.exists():
            marker.write_text("1")
            return 503, "text/plain", "busy"
        with open(f"{folder}/{page}.json") as f:
            return 200, "application/json", f.read()

    pages = page_urls(spark, "https://directory.example/breweries", 3, per_page=50, partitions=3)
    work = scratch()
    result = fetch_and_land(spark, pages, f"{work}/landing", work, transport=transport, delay_s=0)
    ids = sorted(r.id for r in result.landed.collect())
    assert ids == ["1-0", "2-0", "2-1", "3-0", "3-1", "3-2"]
    assert result.problems.count() == 0
    single = fetch_json(pages, transport=transport).collect()
    assert len(single) == 3 and all(r.attempt == 1 for r in single)


def test_empty_landing_fails_silver(spark):
    from tapline.plans.silver import write_silver

    work = scratch()
    land_responses(spark, responses(spark, [("u1", 1, 200, "[]")]), f"{work}/landing", work)
    with pytest.raises(QualityGateError):
        write_silver(spark, read_landing(spark, f"{work}/landing"), f"{work}/silver")


def test_text_after_the_array_makes_a_body_unusable(spark, tmp_path):
    from tapline.sources.responses import parsed_bodies, stage_bodies

    bodies = [(1, '[{"id":"z"}]}'), (2, '[{"id":"a"}]'), (3, "[]"), (4, None), (5, '[{"id":"a"}],[]')]
    stage_bodies(spark.createDataFrame(bodies, "request_id long, body string"), f"{tmp_path}/bodies")
    usable = {r.request_id: r.usable for r in parsed_bodies(spark, f"{tmp_path}/bodies").collect()}
    assert usable == {1: False, 2: True, 3: True, 4: False, 5: False}


def test_redirects_are_requested_once():
    from tapline.sources.http import request_with_retry

    assert len(request_with_retry("http://api.example", lambda url, timeout: (304, None, None), delay_s=0)) == 1
