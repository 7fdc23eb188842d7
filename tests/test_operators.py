"""Gates, latest-per-key, limits, grouped counts and rollups on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.operators.basic import count_by, latest_per_key, limit_rows, rows_with_nulls
from tapline.operators.quality import QualityGateError, require_non_empty, require_not_null
from tapline.plans.gold import cube_counts, rollup_levels

T = dt.datetime(2025, 1, 1)


def test_gates(spark):
    empty = spark.createDataFrame([], "a string")
    with pytest.raises(QualityGateError):
        require_non_empty(empty, "t")
    # Blank city, a repeated id and an impossible latitude all pass the null gate.
    ok = spark.createDataFrame([("x", "1", " ", 999.0), ("x", "1", "c", 1.0)], "country string, id string, city string, lat double")
    assert require_not_null(ok, ["country", "id", "city"], "t") is ok
    bad = ok.union(spark.createDataFrame([(None, None, "c", 0.0)], ok.schema))
    with pytest.raises(QualityGateError, match="Found 1 rows"):
        require_not_null(bad, ["country", "id", "city"], "t")
    assert rows_with_nulls(bad, ["country", "id"]).count() == 1


def test_latest_keeps_ties_and_drops_nulls(spark):
    rows = [
        ("a", T, "success"), ("a", T, "failed"), ("a", T - dt.timedelta(days=1), "success"),
        (None, T, "success"), ("b", None, "failed"), ("c", None, "x"), ("c", T, "y"),
    ]
    df = spark.createDataFrame(rows, "dag_id string, execution_date timestamp, state string")
    got = sorted((r.dag_id, r.state) for r in latest_per_key(df, ["dag_id"], "execution_date").collect())
    assert got == [("a", "failed"), ("a", "success"), ("c", "y")]


def test_limit_takes_newest(spark):
    rows = [(T + dt.timedelta(hours=h), h) for h in range(51)]
    df = spark.createDataFrame(rows, "execution_date timestamp, n int")
    top = limit_rows(df, [F.col("execution_date").desc()], 50).collect()
    assert len(top) == 50 and top[0].n == 50 and top[-1].n == 1


def test_rollup_and_cube_sum_to_rows(spark):
    rows = [("A", "s1", "c1", "micro"), ("A", "s1", "c1", "micro"), ("A", None, "c2", "bar"), (None, "s", "c", None)]
    silver = spark.createDataFrame(rows, "country string, state string, city string, brewery_type string")
    gold = count_by(silver, ["country", "state", "city", "brewery_type"], "count")
    levels = rollup_levels(gold)
    per_level = {r.level: r.total for r in levels.groupBy("level").agg(F.sum("count").alias("total")).collect()}
    assert per_level == {4: 4, 3: 4, 2: 4, 1: 4, 0: 4}
    # A real null state and a rolled-up state are told apart by level.
    assert levels.filter((F.col("level") == 2) & F.col("state").isNull() & (F.col("country") == "A")).count() == 1
    cube = cube_counts(silver)
    assert cube.select("grouping").distinct().count() == 8
    assert {r.total for r in cube.groupBy("grouping").agg(F.sum("count").alias("total")).collect()} == {4}


def test_projection_operators(spark):
    from tapline.operators.basic import cast_columns, count_rows, drop_columns, select_columns, sort_rows

    df = spark.createDataFrame([("1", " 35.5 ", "x", "x"), ("2", "n/a", "y", "z")], "id string, latitude string, street string, address_1 string")
    typed = drop_columns(cast_columns(df, {"latitude": "double", "id": "int"}), ["street"])
    assert typed.columns == ["id", "latitude", "address_1"]
    assert [tuple(r) for r in sort_rows(typed, "id").collect()] == [(2, None, "z"), (1, 35.5, "x")]
    assert select_columns(typed, ["id"], ["run"]).columns == ["run"]
    assert count_rows(typed, "n").first()["n"] == 2


def test_raw_json_scan(spark, tmp_path):
    from tapline.schemas import RAW_SCHEMA
    from tapline.sources.tables import read_raw_json

    # Made-up landing lines: a number in a text field, a key spelled ID, an unknown key.
    lines = ['{"id": "a", "latitude": 35.20, "extra": 1}', '{"ID": "b", "name": "B"}']
    (tmp_path / "landing.json").write_text("\n".join(lines) + "\n")
    rows = read_raw_json(spark, str(tmp_path), RAW_SCHEMA).collect()
    assert [(r.id, r.latitude, r.name) for r in rows] == [("a", "35.20", None), (None, None, "B")]
