"""Numeric text: decide whether delivered coordinate text is a plain number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point and fraction (or a point and a
# fraction), optional exponent; white space around it is allowed. NaN, infinity,
# decimal commas, lone signs and empty text do not match.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_numeric_text(col: Column) -> Column:
    """True when the text is a plain number, false for anything else (null included)."""
    return F.coalesce(col.rlike(NUMERIC_TEXT), F.lit(False))


def parse_numeric_text(col: Column) -> Column:
    """The number written in the text, or null when it is not plain numeric text."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(is_numeric_text(col), trimmed.try_cast("double"))
