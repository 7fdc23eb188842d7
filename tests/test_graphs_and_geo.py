"""Connected components and proximity pairs against brute force."""

from __future__ import annotations

import math
import random


from tapline.functions.geo import EARTH_RADIUS_KM
from tapline.operators.components import connected_components, star_edges
from tapline.operators.proximity import pairs_within


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    vertices = [f"v{i:03d}" for i in range(200)]
    # A long chain plus random edges: the chain needs many label-propagation steps.
    edges = [(vertices[i], vertices[i + 1]) for i in range(0, 60)]
    edges += [(rng.choice(vertices), rng.choice(vertices)) for _ in range(80)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_star_edges_link_groups_without_all_pairs(spark):
    rows = [("a", "k1"), ("b", "k1"), ("c", "k1"), ("d", None), ("e", "k2")]
    df = spark.createDataFrame(rows, "id string, key string")
    edges = sorted(tuple(r) for r in star_edges(df, "key").collect())
    assert edges == [("b", "a"), ("c", "a")]


def haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_within_match_brute_force(spark):
    rng = random.Random(3)
    points = []
    # Clusters near the poles, across the antimeridian and at the equator.
    for centre in [(89.9995, 10.0), (-89.9995, -170.0), (10.0, 179.9995), (10.0, -179.9995), (0.0, 0.0), (45.0, 7.0)]:
        for _ in range(25):
            points.append((centre[0] + rng.uniform(-0.002, 0.002), centre[1] + rng.uniform(-0.002, 0.002)))
    points = [(max(-90.0, min(90.0, la)), ((lo + 180.0) % 360.0) - 180.0) for la, lo in points]
    keyed = [(f"p{i:03d}", la, lo) for i, (la, lo) in enumerate(points)]
    df = spark.createDataFrame(keyed, "key string, lat double, lon double")
    got = {(r.key_a, r.key_b) for r in pairs_within(df, 0.1).collect()}
    want = {
        (a[0], b[0])
        for i, a in enumerate(keyed)
        for b in keyed[i + 1:]
        if haversine(a[1:], b[1:]) <= 0.1
    }
    want = {(min(a, b), max(a, b)) for a, b in want}
    assert got == want and len(want) > 50


def test_global_positions_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    from tapline.operators.ordered import POSITION, global_positions, with_previous

    rng = random.Random(11)
    # One key holds most rows; ties on the value are broken by the row id.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 20)}", rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v int, rid int")
    out = global_positions(df, ("key", "v", "rid"), {"big": (F.col("v") > 25).cast("long")}, partitions=8)
    got = sorted((r[POSITION], r.key, r.v, r.rid, r.big) for r in out.collect())
    ordered = sorted(rows)
    running = 0
    for i, (row, (key, v, rid)) in enumerate(zip(got, ordered)):
        running += v > 25
        assert row == (i, key, v, rid, running)
    prev = {r[POSITION]: r.prev_rid for r in with_previous(out, ("rid",)).collect()}
    assert prev[0] is None and all(prev[i] == ordered[i - 1][2] for i in range(1, len(ordered)))
    inline = global_positions(df, ("key", "v", "rid"), partitions=8, previous=("rid", "key"))
    same = {r[POSITION]: (r.prev_rid, r.prev_key) for r in inline.collect()}
    assert same[0] == (None, None)
    assert all(same[i] == (ordered[i - 1][2], ordered[i - 1][0]) for i in range(1, len(ordered)))


def test_long_descending_chain_is_one_component(spark):
    from tapline.operators.components import connected_components

    edges = spark.range(1, 1000).selectExpr("1000 - id AS src", "999 - id AS dst")
    assert {r.component for r in connected_components(edges).collect()} == {0}
