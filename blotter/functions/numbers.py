"""Strict number parsing for raw text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent, padded by
# ASCII white space. Hex floats, 'inf', 'NaN', type suffixes ('1d') and
# thousands separators do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WHOLE_PATTERN = r"^\s*[+-]?\d+\s*$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col: Column | str) -> Column:
    """Parse text as a double when it is a plain decimal number; otherwise null."""
    c = _col(col)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_number(col: Column | str) -> Column:
    """True when a non-null text value is a plain decimal number."""
    return _col(col).rlike(DECIMAL_PATTERN)


def to_whole_number(col: Column | str, type_name: str = "bigint") -> Column:
    """Parse text as a whole number of ``type_name``; other text gives null."""
    c = _col(col)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(WHOLE_PATTERN), trimmed.try_cast(type_name))
