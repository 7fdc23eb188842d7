"""Invariants of the layers on the dirty copy of the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapline.plans import gold, silver
from tests.compare import canonical


def test_layer_counts_add_up(spark, odd_dir):
    landing_rows = silver.landing_table(spark, odd_dir).count()
    published = silver.silver_refine(spark, odd_dir)
    assert published.count() == landing_rows
    gold_rows = gold.gold_by_location(spark, odd_dir)
    assert gold_rows.agg(F.sum("count")).first()[0] == landing_rows
    assert gold_rows.filter(F.col("count") <= 0).count() == 0
    levels = gold.location_rollup(spark, odd_dir).groupBy("level").agg(F.sum("count").alias("n")).collect()
    assert {r.level: r.n for r in levels} == {level: landing_rows for level in range(5)}
    cube = gold.location_cube(spark, odd_dir).groupBy("grouping").agg(F.sum("count").alias("n")).collect()
    assert {r.grouping: r.n for r in cube} == {g: landing_rows for g in range(8)}
    shares = gold.type_share_by_country(spark, odd_dir).groupBy("country").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_rerun_gives_the_same_tables(spark, odd_dir):
    first = canonical(gold.gold_by_location(spark, odd_dir).toPandas())
    second = canonical(gold.gold_by_location(spark, odd_dir).toPandas())
    assert first == second
    normalized = gold.gold_by_location_normalized(spark, odd_dir).agg(F.sum("count")).first()[0]
    assert normalized == silver.landing_table(spark, odd_dir).count()
