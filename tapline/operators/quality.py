"""Data-quality gates. A gate returns its input when it passes and raises when it fails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.basic import any_null


class QualityGateError(ValueError):
    """Raised when a table fails a gate; later layers must not be written. `rows` is the number
    of rows at fault."""

    def __init__(self, message: str, rows: int = 0):
        super().__init__(message)
        self.rows = rows


def require_non_empty(df: DataFrame, label: str) -> DataFrame:
    """Stop on a table without rows. `isEmpty` reads at most one row."""
    if df.isEmpty():
        raise QualityGateError(f"{label} is empty")
    return df


def missing_fields(cols: Sequence[str]) -> Column:
    """The names of the null fields among `cols`, in the order given."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: invalid_rows (rows with any null in `cols`, once each) and total_rows."""
    return df.agg(
        F.count(F.when(any_null(cols), F.lit(1))).alias("invalid_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def require_not_null(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Stop if any row has a null in `cols`, naming the count and the table. The table is
    neither repaired nor filtered."""
    invalid = null_counts(df, cols).first()["invalid_rows"]
    if invalid:
        raise QualityGateError(f"Found {invalid} rows with a null in {', '.join(cols)} in {label}", invalid)
    return df
