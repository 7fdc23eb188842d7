"""Coordinates: landed text to doubles, and validity of the resulting values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent ("35.2", "-.5", "1e2"),
# or the words NaN and Infinity. Anything else (a decimal comma, "n/a", hexadecimal floats,
# digit separators, type suffixes such as "1.5d") is not a coordinate.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$"

_BLANKS = r"^\s+|\s+$"


def parse_coordinate(text: Column | str) -> Column:
    """The text read as a double: surrounding white space is ignored, decimal and exponent
    forms are read, NaN and Infinity give those values, any other text or null gives null.
    No range check."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, _BLANKS, "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Neither NaN nor an infinity."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def valid_latitude(value: Column | str) -> Column:
    """Non-null, finite and within [-90, 90]."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & is_finite(value) & value.between(-90.0, 90.0)


def valid_longitude(value: Column | str) -> Column:
    """Non-null, finite and within [-180, 180]."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & is_finite(value) & value.between(-180.0, 180.0)
