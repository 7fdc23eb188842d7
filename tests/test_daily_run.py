"""The daily chain stops at the first failing stage and leaves later layers alone."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tapline.plans.daily_run import LayerPaths, fetch_and_run_chain, run_chain
from tapline.plans.gold import read_gold
from tapline.plans.silver import read_silver
from tapline.sources.http import page_urls
from tests.compare import canonical

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "request_id long, url string, page int, per_page int, attempt int, requested_at timestamp, "
    "status int, elapsed_ms int, content_type string, body string"
)


def page(spark, records):
    # A made-up directory page.
    return spark.createDataFrame([(1, "u1", 1, 50, 1, T0, 200, 5, "application/json", json.dumps(records))], SCHEMA)


def record(i, city="Springfield"):
    return {"country": "Freedonia", "id": f"id-{i}", "name": f"B{i}", "brewery_type": "micro", "state": "S", "city": city,
            "latitude": "1.5", "longitude": "2.5"}


def test_validation_failure_keeps_gold(spark, caplog):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    layers = LayerPaths(f"{root}/layers")
    good = run_chain(spark, page(spark, [record(1), record(2)]), layers, f"{root}/s1")
    assert good == [("bronze", "ok", 2), ("silver", "ok", 2), ("validation", "ok", 0), ("gold", "ok", 1)]
    gold_before = canonical(read_gold(spark, layers.gold).toPandas())
    again = run_chain(spark, page(spark, [record(1), record(2)]), layers, f"{root}/s2")
    assert again == good
    bad = run_chain(spark, page(spark, [record(3), record(4, city=None)]), layers, f"{root}/s3")
    assert bad == [("bronze", "ok", 2), ("silver", "ok", 2), ("validation", "failed", 1)]
    assert "Found 1 rows with a null" in caplog.text and layers.silver in caplog.text
    assert sorted(r.id for r in read_silver(spark, layers.silver).collect()) == ["id-3", "id-4"]
    assert canonical(read_gold(spark, layers.gold).toPandas()) == gold_before


def test_empty_page_stops_at_silver(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    report = run_chain(spark, page(spark, []), LayerPaths(f"{root}/layers"), f"{root}/s")
    assert report == [("bronze", "ok", 0), ("silver", "failed", None)]


def test_outage_stops_at_bronze(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    # Made-up outage: the only attempt was throttled.
    failed = page(spark, []).withColumn("status", F.lit(429))
    report = run_chain(spark, failed, LayerPaths(f"{root}/layers"), f"{root}/s")
    assert report == [("bronze", "failed", None)]


def test_chain_fetches_its_pages(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    body = json.dumps([record(1), record(2)])

    def transport(url, timeout_s):
        return 200, "application/json", body

    pages = page_urls(spark, "https://directory.example/breweries", 2, partitions=1)
    report = fetch_and_run_chain(spark, pages, LayerPaths(f"{root}/layers"), f"{root}/s", transport)
    assert report == [("bronze", "ok", 4), ("silver", "ok", 4), ("validation", "ok", 0), ("gold", "ok", 1)]
