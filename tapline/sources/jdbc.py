"""Parallel scans of a relational table split into key ranges.

A table in the scheduler's database is read as one Spark partition per range of its
numeric key. The ranges cover [lowest, highest] exactly once: each is half-open except the
last, which includes the highest key and rows without a key, so no row is read twice or missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def id_ranges(lowest: int, highest: int, parts: int) -> list[tuple[int, int, bool]]:
    """(start, end, end_included) for `parts` contiguous ranges over [lowest, highest]."""
    parts = max(1, min(parts, highest - lowest + 1))
    step, extra = divmod(highest - lowest + 1, parts)
    ranges, start = [], lowest
    for i in range(parts):
        size = step + (1 if i < extra else 0)
        end = start + size
        ranges.append((start, end, False))
        start = end
    last_start = ranges[-1][0]
    ranges[-1] = (last_start, highest, True)
    return ranges


def range_predicates(column: str, lowest: int, highest: int, parts: int) -> list[str]:
    """SQL predicates of the ranges of `id_ranges`, one per partition."""
    return [
        f"({column} >= {lo} AND {column} <= {hi}) OR {column} IS NULL" if closed else f"{column} >= {lo} AND {column} < {hi}"
        for lo, hi, closed in id_ranges(lowest, highest, parts)
    ]


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    parts: int,
    properties: dict[str, str] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Read `table` over JDBC with one partition per key range; the bounds come from one
    min/max query pushed to the database. The key column is quoted with `quote` (standard
    SQL double quotes by default), so its case is kept."""
    props = dict(properties or {})
    key = f"{quote}{column}{quote}"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1, numPartitions=parts, properties=props)


def read_ranges(read_range: Callable[[str], DataFrame], column: str, lowest: int, highest: int, parts: int) -> DataFrame:
    """The union of `read_range(predicate)` over the key ranges, for sources without
    predicate-partitioned reads of their own."""
    scans = [read_range(p) for p in range_predicates(column, lowest, highest, parts)]
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out
