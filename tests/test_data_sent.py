"""How often rows are sent between tasks, and that the ways to send fewer give the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tapline.operators.skew import join_one_per_key
from tapline.plans import breweries, directory, silver
from tests.compare import canonical


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_per_key_repeats_no_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int")
    per_key = rows.groupBy("key").agg(F.max("n").alias("most"))
    joined = join_one_per_key(rows, per_key.hint("merge"), "key", "left")
    assert "Generate" not in plan(joined)
    # A shuffle of its own for the aggregated side, besides that of its grouping, lets a hot key be split.
    assert plan(joined).count("Exchange hashpartitioning") == 3
    assert sorted(r.n * 10 + (r.most or 0) for r in joined.collect()) == [12, 22, 33, 40]


def test_links_between_places_are_numbers(spark, odd_dir, monkeypatch):
    seen = []
    original = breweries.connected_components
    monkeypatch.setattr(breweries, "connected_components", lambda edges: seen.append(edges.dtypes) or original(edges))
    breweries.linked_places(breweries.current_breweries(silver.landing_table(spark, odd_dir))).collect()
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_settled_records_send_whole_rows_once(spark, odd_dir):
    exchanges = breweries.settled_breweries(silver.landing_table(spark, odd_dir).hint("merge"))
    assert "max_by" not in plan(exchanges)


def test_history_of_heavy_ids_equals_that_of_others(spark, unambiguous_dirs):
    landing = silver.landing_table(spark, unambiguous_dirs["odd"])
    light = breweries.version_history(landing)
    assert light.groupBy("id").count().filter("count > 2").count() > 0
    assert canonical(breweries.version_history(landing, heavy_rows=2).toPandas()) == canonical(light.toPandas())


def test_versions_carry_only_the_fields_asked_for(spark, unambiguous_dirs):
    landing = silver.landing_table(spark, unambiguous_dirs["odd"])
    for heavy_rows in (2, 100_000):
        versions = breweries.version_starts(landing, ["brewery_type"], heavy_rows)
        assert versions.select("fields.*").columns == ["brewery_type"]
        found = {(r.id, r.version): r for r in versions.collect()}
        assert max(version for _, version in found) > 1
        for (id_, version), row in found.items():
            before = found.get((id_, version - 1))
            assert row.before == (before.fields if before else None)


def test_listings_of_an_id_are_combined_before_they_are_sent(spark, odd_dir):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), "often", None) for n in range(130)] + [(day(5), "once", "C"), (day(5), "once", "D"), (day(5), None, "C")]
    listings = spark.createDataFrame(rows, "listed_at timestamp, id string, country string")
    found = {r.id: (r.first_listed, r.last_listed, r.listings) for r in directory.listed_ids(listings).collect()}
    assert found == {"often": (day(0), day(129), 130), "once": (day(5), day(5), 1)}
    assert "LeftAnti" not in plan(directory.unlanded_breweries(spark, odd_dir))
