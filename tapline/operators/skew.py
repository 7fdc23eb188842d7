"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_one_per_key(rows: DataFrame, per_key: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join `rows` to a table that has at most one row per key.

    Adaptive execution splits a hot key only where both sides are shuffled for the join, and a table
    aggregated by the key is not. A hash of the key as a second join column gives it that shuffle.
    So the rows of a hot key spread over several tasks, and each row of either side is sent once.
    """
    keys = [keys] if isinstance(keys, str) else keys
    # As text, a key has the same hash whatever its type on either side.
    spread = F.xxhash64(*[F.col(k).cast("string") for k in keys])
    return rows.withColumn("__hash", spread).join(per_key.withColumn("__hash", spread), [*keys, "__hash"], how).drop("__hash")
