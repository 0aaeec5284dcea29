"""Normalising codes, names and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from codes and names: ASCII white space, the
# non-breaking space and the ideographic space.
_EDGE_SPACE = r"^[\s\u00A0\u3000]+|[\s\u00A0\u3000]+$"


def strip_spaces(c: Column) -> Column:
    """Remove white space (ASCII, non-breaking, ideographic) at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_code(c: Column) -> Column:
    """Instrument codes compare trimmed and upper-cased."""
    return F.upper(strip_spaces(c))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    t = strip_spaces(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def finite_or_null(c: Column) -> Column:
    """NaN, +Infinity and -Infinity become NULL; other values pass."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def is_nonfinite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == float("inf"))
