"""Incremental merges give the same tables as one pass over everything."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tapline.operators import upsert
from tapline.plans import breweries, gold, run_copy, silver
from tapline.sources.tables import current_folders
from tests.compare import canonical

CUT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_current_state_batches_equal_one_merge(spark, unambiguous_dirs):
    landing = silver.landing_table(spark, unambiguous_dirs["odd"])
    cuts = [dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (2, 4, 6)]
    path = scratch() + "/current"
    batched = breweries.merge_in_batches(spark, landing, path, cuts)
    once = breweries.current_breweries(landing)
    assert canonical(batched.toPandas()) == canonical(once.select(*batched.columns).toPandas())
    # A rerun finds every batch merged and changes nothing; merging a batch again neither.
    again = breweries.merge_in_batches(spark, landing, path, cuts)
    breweries.merge_current(spark, landing.filter(F.col("landed_at") >= F.lit(cuts[-1])), path)
    assert canonical(breweries.read_current(spark, path).toPandas()) == canonical(again.toPandas())


def test_late_row_never_replaces_newer(spark):
    rows = [
        ("C", "id1", "new", "micro", None, "s", "c", None, None, None, None, None, None, None, "1", "2",
         dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1)),
        ("C", "id1", "old", "micro", None, "s", "c", None, None, None, None, None, None, None, "1", "2",
         dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 5)),
    ]
    from tapline.schemas import LANDING_SCHEMA

    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    path = scratch() + "/current"
    breweries.merge_current(spark, df.limit(1), path)
    breweries.merge_current(spark, df.filter(F.col("name") == "old"), path)
    assert [r.name for r in breweries.read_current(spark, path).collect()] == ["new"]


def test_history_merge_equals_full_build(spark, unambiguous_dirs):
    """Batches by landing time hold late rows, which belong between versions published before."""
    landing = silver.landing_table(spark, unambiguous_dirs["odd"])
    late = F.col("landed_at") >= F.lit(CUT)
    path = scratch() + "/history"
    breweries.merge_history(spark, landing.filter("false"), landing.filter(~late), path, bucket_rows=500)
    breweries.merge_history(spark, landing.filter(~late), landing.filter(late), path, bucket_rows=500)
    full = breweries.version_history(landing)
    assert canonical(breweries.read_history(spark, path).toPandas()) == canonical(full.toPandas())


def test_small_batch_rewrites_a_small_part(spark):
    path = scratch() + "/table"
    rows = spark.range(4000).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("n"))
    upsert.upsert(spark, rows, path, "id", ("n",), bucket_rows=100)
    before = set(current_folders(spark, path))
    assert 40 <= len(before) <= 80
    batch = spark.createDataFrame([("7", 2), ("new", 1), ("7", 0), (None, 5)], "id string, n int")
    upsert.upsert(spark, batch, path, "id", ("n",), bucket_rows=100)
    after = set(current_folders(spark, path))
    assert len(before - after) <= 2 and len(after - before) <= 4
    found = {r.id: r.n for r in upsert.read_keyed(spark, path, rows.schema).collect()}
    assert len(found) == 4001 and found["7"] == 2 and found["new"] == 1 and found["8"] == 1


def test_buckets_split_where_they_grow(spark):
    path = scratch() + "/table"
    for part in range(4):
        rows = spark.range(part * 50, part * 50 + 60).select(F.col("id").cast("string").alias("id"), F.lit(part).alias("n"))
        upsert.upsert(spark, rows, path, "id", ("n",), bucket_rows=20)
        stored = upsert.read_keyed(spark, path, rows.schema)
        assert stored.count() == stored.select("id").distinct().count() == part * 50 + 60
    names = upsert.bucket_names(spark, path)
    shares = [tuple(map(int, name.split("-"))) for name in names]
    assert sum(1 / m for m, _ in shares) == 1 and len(set(shares)) == len(shares) > 8


def test_run_copy_equals_source_and_is_idempotent(spark, odd_dir):
    runs = spark.read.parquet(f"{odd_dir}/dag_run.parquet")
    path = scratch() + "/copy"
    changed = F.col("updated_at") >= F.lit(CUT)
    # Rows never updated (null updated_at) belong to the initial extract.
    run_copy.merge_extract(spark, runs.filter(~changed | F.col("updated_at").isNull()), path, "initial")
    run_copy.merge_extract(spark, runs.filter(changed), path, "changes")
    run_copy.merge_extract(spark, runs.filter(changed), path, "changes")
    copy = run_copy.read_copy(spark, path)
    assert canonical(copy.toPandas()) == canonical(runs.toPandas())
    high = run_copy.high_water(spark, path)
    newest = runs.agg(F.unix_micros(F.max("updated_at"))).first()[0]
    assert high == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)


def test_gold_refresh_equals_full_gold(spark, odd_dir):
    landing = silver.landing_table(spark, odd_dir)
    refreshed = gold.gold_partition_refresh(spark, odd_dir)
    full = gold.gold_counts(silver.refine(landing))
    assert canonical(refreshed.toPandas()) == canonical(full.select(*refreshed.columns).toPandas())


def test_gold_refresh_rewrites_only_touched_countries(spark, odd_dir):
    from tapline.sources.tables import current_folders

    landing = silver.landing_table(spark, odd_dir)
    new = F.col("landed_at") >= F.lit(gold.REFRESH_CUT)
    path = scratch() + "/gold"
    gold.write_gold(spark, silver.refine(landing.filter(~new)), path)
    before = set(current_folders(spark, path))
    gold.refresh_gold_partitions(spark, path, silver.refine(landing.filter(new)), silver.refine(landing))
    after = set(current_folders(spark, path))
    touched = {r[0] for r in landing.filter(new).select("country").distinct().collect()}
    existing = {r[0] for r in landing.filter(~new).select("country").distinct().collect()}
    kept = before & after
    # Untouched countries keep their folders; touched ones get new folders.
    assert len(kept) == len(existing - touched) > 0
    assert len(after - before) == len(touched)
