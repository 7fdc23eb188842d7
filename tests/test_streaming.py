"""Streaming jobs on small landing files, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tapline.schemas import LANDING_SCHEMA
from tapline.streaming.landing import current_counts, read_stream_silver, run_to_end, stream_dedup, stream_gold_counts, stream_silver

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def row(i, country="A", city="c", lat="1.5", landed=0):
    return (country, f"id{i}", f"n{i}", "micro", None, "s", city, None, None, None, None, None, None, None, lat, "2",
            T, T + dt.timedelta(days=landed))


def arrive(spark, rows, folder):
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_silver_stream_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    first = [row(1), row(2, country=None), row(3, lat="n/a")]
    # A late row: fetched long before it landed; it must still be kept.
    second = [row(4, landed=30), row(5, country="B"), row(1)]
    arrive(spark, first, f"{root}/src")
    run_to_end(stream_silver(spark, f"{root}/src", f"{root}/silver", f"{root}/ck"))
    arrive(spark, second, f"{root}/src")
    run_to_end(stream_silver(spark, f"{root}/src", f"{root}/silver", f"{root}/ck"))
    run_to_end(stream_silver(spark, f"{root}/src", f"{root}/silver", f"{root}/ck"))
    out = read_stream_silver(spark, f"{root}/silver")
    assert out.count() == 6
    assert sorted(r.id for r in out.collect()) == ["id1", "id1", "id2", "id3", "id4", "id5"]
    assert [r.latitude for r in out.filter("id = 'id3'").collect()] == [None]


def test_gold_counts_and_dedup_streams(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    batches = [[row(1), row(2), row(1)], [row(3, city="d"), row(1), row(4, country=None)]]
    for batch in batches:
        arrive(spark, batch, f"{root}/src")
        run_to_end(stream_gold_counts(spark, f"{root}/src", f"{root}/gold", f"{root}/ck-gold"))
        run_to_end(stream_dedup(spark, f"{root}/src", f"{root}/dedup", f"{root}/ck-dedup"))
    counts = {(r.country, r.city): r["count"] for r in current_counts(spark, f"{root}/gold").collect()}
    assert counts == {("A", "c"): 4, ("A", "d"): 1, (None, "c"): 1}
    distinct = spark.read.parquet(f"{root}/dedup")
    assert sorted(r.id for r in distinct.collect()) == ["id1", "id2", "id3", "id4"]
