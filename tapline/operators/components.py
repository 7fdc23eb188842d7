"""Connected components of an undirected graph given as an edge DataFrame.

Labels start as the vertex ids. Every round each edge offers the smaller of its two labels to
both its ends and to the vertex that is the larger label, so whole groups merge at once, and
then each vertex takes the label of its label. Long chains therefore need about as many rounds
as their length has digits in base two. The loop ends when no label changes; each round is
saved in the shared folder, so a lost executor recomputes one round at most. Every round sends
all labels several times, so large graphs should have numbers as vertices, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.skew import join_one_per_key
from tapline.session import saved


def star_edges(members: DataFrame, key: str, vertex: str = "id") -> DataFrame:
    """Link every member of a key group to the group's smallest member.

    This gives n - 1 edges per group of n instead of all n * (n - 1) / 2 pairs, with the
    same components. The grouped minimum is combined map-side and joined back with the
    members of a hot key spread over several tasks.
    """
    present = members.filter(F.col(key).isNotNull()).select(key, vertex)
    # Most keys may have one member only; they link nothing and need not be looked up.
    centre = present.groupBy(key).agg(F.min(vertex).alias("dst"), F.max(vertex).alias("last")).filter("dst != last").drop("last")
    return (
        join_one_per_key(present, centre, key)
        .select(F.col(vertex).alias("src"), "dst")
        .filter(F.col("src") != F.col("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex on an edge of `edges` (columns src, dst). The
    component label is the smallest vertex of the component."""
    edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    edges = saved(edges, "edges")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    labels = saved(vertices.distinct().withColumn("label", F.col("vertex")), "labels")
    while True:
        ends = join_one_per_key(edges, labels.toDF("src", "a"), "src")
        ends = join_one_per_key(ends, labels.toDF("dst", "b"), "dst").filter(F.col("a") != F.col("b"))
        if ends.isEmpty():
            return labels.withColumnRenamed("label", "component")
        takers = F.explode(F.array("src", "dst", F.greatest("a", "b"))).alias("vertex")
        offers = ends.select(takers, F.least("a", "b").alias("label"))
        merged = saved(labels.unionByName(offers).groupBy("vertex").agg(F.min("label").alias("label")), "labels")
        parents = merged.toDF("label", "next")
        labels = saved(join_one_per_key(merged, parents, "label").select("vertex", F.col("next").alias("label")), "labels")
