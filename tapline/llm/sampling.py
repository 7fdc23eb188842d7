"""Bounded samples of labelled texts, to fit small classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, parts: int) -> Column:
    """A fixed part number of a document, from its id alone. Null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int) -> tuple[pd.DataFrame, dict]:
    """At most `per_label` texts of each label, drawn by a hash of the id, and the number of ids
    with every label. `texts` has id and text, `labels` id and label; rows that lack one of them
    are left out.

    The draw looks at ids and labels alone. The drawn ids, `per_label` for each label at most,
    are then broadcast to where the texts lie, so no other text is moved.
    """
    labels = labels.select("id", "label").dropna()
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    near = labels.withColumn("draw", draw).join(F.broadcast(counts), "label").filter(F.col("draw") <= 1.3 * per_label / F.col("n"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    drawn = near.withColumn("place", place).filter(F.col("place") <= per_label).select("id", "label", "draw").distinct()
    found = texts.select("id", "text").dropna().join(F.broadcast(drawn), "id")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "id", "text"))
    sample = found.withColumn("place", place).filter(F.col("place") <= per_label).select("label", "text").toPandas()
    return sample, {r["label"]: r["n"] for r in counts.collect()}
