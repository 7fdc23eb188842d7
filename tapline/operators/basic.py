"""Projections, filters, latest-per-key, grouped counts, sorts and limits.

These are the building blocks of the layer jobs and the dashboard reports. Each takes and
returns a DataFrame and runs no action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.coords import parse_coordinate


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place. Text that does not convert becomes null and the row stays;
    doubles are read with the coordinate rules of `parse_coordinate`."""
    casts = {
        c: parse_coordinate(F.col(c)) if t == "double" else F.col(c).try_cast(t)
        for c, t in types.items()
    }
    return df.withColumns(casts)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def any_null(cols: Sequence[str]) -> Column:
    """True when any of `cols` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of `cols` is null; empty strings and NaN are values, not nulls."""
    return df.filter(any_null(cols))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact, case-sensitive equality; nulls never match."""
    return df.filter(F.col(column) == F.lit(value))


def select_columns(df: DataFrame, cols: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Pick `cols`, renamed to `aliases` when given."""
    aliases = aliases or cols
    return df.select(*[F.col(c).alias(a) for c, a in zip(cols, aliases)])


def max_by_key(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Greatest `column` per key. Partial aggregation before the shuffle keeps a heavy key
    down to one row per task."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or column))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose `order_col` equals the greatest one of their key; ties all stay, and rows
    with a null key or a null `order_col` never qualify.

    Written as a grouped max joined back on (key, value) rather than a window over the key:
    a window sends every row of a key to one task, while the max is combined map-side and
    the join key includes the ordering value, so a heavy key is spread over many tasks.
    """
    present = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & F.col(order_col).isNotNull())
    latest = max_by_key(present, keys, order_col)
    return present.join(latest, [*keys, order_col], "left_semi")


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Row count per key; null is a key value of its own and every row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """One row with the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_non_null_by(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Number of non-null `column` values per key."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def sort_rows(df: DataFrame, column: str, descending: bool = True) -> DataFrame:
    """Global order by one column, descending by default."""
    return df.orderBy(F.col(column).desc() if descending else F.col(column).asc())


def limit_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 50) -> DataFrame:
    """The first `n` rows in a stated order. Spark plans sort-then-limit as a top-k that
    keeps only `n` rows per task before the final merge."""
    return df.orderBy(*order_by).limit(n)
