"""Text cleaning for matching names and locations that differ only in form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Leading/trailing and inner runs of white space, Unicode-aware ((?U) makes \s match every
# Unicode space, not only ASCII ones).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


@pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC (composed) form. Spark has no built-in normalizer, so this one step runs
    as an Arrow-batched pandas function; everything around it stays in the JVM. ASCII text
    is already in NFC form and is passed through unchanged."""
    return text.map(lambda s: s if not isinstance(s, str) or s.isascii() else unicodedata.normalize("NFC", s))


def squash_space(text: Column) -> Column:
    """Trim white space at both ends and make every inner run one space."""
    return F.regexp_replace(F.regexp_replace(text, _EDGE_SPACE, ""), _INNER_SPACE, " ")


def normal_text(text: Column | str) -> Column:
    """NFC, trimmed, inner white space squashed, lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(squash_space(nfc(text)))


def clean_text(text: Column | str) -> Column:
    """`normal_text` with empty results as null."""
    cleaned = normal_text(text)
    return F.when(cleaned != "", cleaned)


def is_blank(text: Column | str) -> Column:
    """Empty or only white space (null is not blank)."""
    text = F.col(text) if isinstance(text, str) else text
    return text.rlike(r"(?U)^\s*$")


def is_padded(text: Column | str) -> Column:
    """Has white space at the start or the end."""
    text = F.col(text) if isinstance(text, str) else text
    return text.rlike(r"(?U)^\s|\s$")


def has_text(text: Column | str) -> Column:
    """Non-null and not blank."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & ~is_blank(text)
