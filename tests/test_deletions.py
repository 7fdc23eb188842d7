"""Removal of breweries that the newest listing lacks, against plain sets of ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapline.plans import breweries, deletions, directory, gold, silver


def test_removed_breweries_are_kept_apart_and_come_back(spark, odd_dir, tmp_path):
    current = breweries.settled_breweries(silver.landing_table(spark, odd_dir)).checkpoint()
    listings = directory.listings_table(spark, odd_dir).checkpoint()
    fetched = {r.id: r.fetched_at for r in current.collect()}
    entries = listings.collect()
    path, known = f"{tmp_path}/synced", current
    for moment in sorted({r.listed_at for r in entries})[-3:]:
        deletions.sync_deletions(known, listings.filter(F.col("listed_at") == moment), path)
        listed = {r.id for r in entries if r.listed_at == moment}
        stays = {i for i, at in fetched.items() if i in listed or at is None or at >= moment}
        kept, removed = deletions.read_listed(spark, path), deletions.read_listed(spark, path, "removed")
        assert sorted(r.id for r in kept.collect()) == sorted(stays)
        assert sorted(r.id for r in removed.collect()) == sorted(set(fetched) - stays)
        known = kept.unionByName(removed)
    assert len(stays) < len(fetched)
    assert gold.read_gold(spark, f"{path}/gold").agg(F.sum("count")).first()[0] == len(stays)
    at_once = deletions.silver_sync_deletions(spark, odd_dir)
    assert at_once.columns == [*silver.SILVER_FIELDS, "fetched_at"]
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, kept.collect()))


def test_all_breweries_stay_without_listings(spark, odd_dir, tmp_path):
    current = breweries.settled_breweries(silver.landing_table(spark, odd_dir))
    deletions.sync_deletions(current, directory.listings_table(spark, odd_dir).filter("false"), str(tmp_path))
    assert deletions.read_listed(spark, str(tmp_path)).count() == current.count()
