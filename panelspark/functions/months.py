"""Calendar-month expressions: labels and first and last days.

An anchor is a date or timestamp column, or a month string such as
``2021-04``, ``2021-4`` or ``2021-04-15``; only the year and month are read.
Invalid, empty or NULL month strings give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of_string(c: Column) -> Column:
    """First day of the month named by a ``yyyy-M[-...]`` string, NULL if invalid."""
    ym = F.regexp_extract(c, r"^(\d{4}-\d{1,2})(-|$)", 1)
    return F.try_to_date(F.when(ym != "", F.concat(ym, F.lit("-01"))), "yyyy-M-dd")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def month_label(d: Column, offset: int = 0) -> Column:
    """``yyyy-MM`` of the month ``offset`` months from the anchor's month."""
    return F.date_format(F.add_months(F.trunc(d, "month"), offset), "yyyy-MM")


def shifted_month_start(d: Column, offset: int) -> Column:
    return F.add_months(F.trunc(d, "month"), offset)


def shifted_month_end(d: Column, offset: int) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "month"), offset))
