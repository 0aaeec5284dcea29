"""Calendar-year train / validation / test splits.

With test start year ``Y``, train span ``T``, validation span ``V`` and test
span ``S``, the half-open ranges start on 1 January:

* train ``[start, Y - V)``, where ``start`` is 1 January of ``Y - V - min(T, 16)``
  when ``T`` is positive and the earliest date otherwise (no lower bound);
* valid ``[Y - V, Y)``; ``V`` of ``None``, 0 or below means no validation set;
* test ``[Y, Y + S)``.

Rows in no range, or with a NULL date, get a NULL label.  All rows of one
date share a label.  Labels compare the bare date column with literals, so
filters on the ranges reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAIN_YEARS = 16


@dataclass(frozen=True)
class YearSplit:
    test_start_year: int
    train_year_span: int | None = None
    valid_year_span: int | None = 2
    test_year_span: int = 2
    max_train_years: int = MAX_TRAIN_YEARS

    def __post_init__(self):
        if self.train_year_span is not None and self.train_year_span < 0:
            raise ValueError("train_year_span must be >= 0 or None")
        if self.test_year_span is None or self.test_year_span < 0:
            raise ValueError("test_year_span must be >= 0")

    @property
    def valid_years(self) -> int:
        v = self.valid_year_span
        return 0 if v is None or v <= 0 else v

    @property
    def train_start(self) -> dt.date | None:
        t = self.train_year_span
        if not t:
            return None
        return dt.date(self.test_start_year - self.valid_years - min(t, self.max_train_years), 1, 1)

    @property
    def valid_start(self) -> dt.date:
        return dt.date(self.test_start_year - self.valid_years, 1, 1)

    @property
    def test_start(self) -> dt.date:
        return dt.date(self.test_start_year, 1, 1)

    @property
    def test_end(self) -> dt.date:
        return dt.date(self.test_start_year + self.test_year_span, 1, 1)

    def ranges(self) -> dict[str, tuple[dt.date | None, dt.date]]:
        return {
            "train": (self.train_start, self.valid_start),
            "valid": (self.valid_start, self.test_start),
            "test": (self.test_start, self.test_end),
        }

    def condition(self, d: Column, name: str) -> Column:
        lo, hi = self.ranges()[name]
        cond = d < F.lit(hi)
        if lo is not None:
            cond = (d >= F.lit(lo)) & cond
        return cond

    def label(self, d: Column) -> Column:
        """``'train'``, ``'valid'``, ``'test'`` or NULL for a date column."""
        expr = F.when(self.condition(d, "train"), F.lit("train"))
        if self.valid_years > 0:
            expr = expr.when(self.condition(d, "valid"), F.lit("valid"))
        return expr.when(self.condition(d, "test"), F.lit("test"))


def label_split(df: DataFrame, date: str, split: YearSplit, name: str = "split") -> DataFrame:
    """Add the split label column."""
    return df.withColumn(name, split.label(F.col(f"`{date}`")))


def split_frames(df: DataFrame, date: str, split: YearSplit) -> dict[str, DataFrame]:
    """Three range-filtered frames; each filter reaches the scan."""
    d = F.col(f"`{date}`")
    out = {"train": df.where(split.condition(d, "train"))}
    out["valid"] = df.where(split.condition(d, "valid")) if split.valid_years > 0 else df.limit(0)
    out["test"] = df.where(split.condition(d, "test"))
    return out


def split_years(runs: DataFrame, first_year: int | None) -> DataFrame:
    """One row for each run, calendar year and set: the columns of ``runs`` with ``year`` and ``split``.

    ``runs`` holds ``test_start_year`` and the three spans of ``YearSplit``.  Since sets
    change with the calendar year only, joining on a date's year labels it for any number
    of runs.  Training on all history begins in ``first_year``, the earliest year of the data.
    """
    valid = "test_start_year - greatest(coalesce(valid_year_span, 0), 0)"
    start = f"if(coalesce(train_year_span, 0) = 0, {first_year or 'NULL'}, {valid} - least(train_year_span, {MAX_TRAIN_YEARS}))"
    years = {"train": (start, valid), "valid": (valid, "test_start_year"), "test": ("test_start_year", "test_start_year + test_year_span")}
    sets = [
        F.struct(F.lit(name).alias("split"), F.expr(f"if({a} < {b}, sequence({a}, {b} - 1), array())").alias("_years"))
        for name, (a, b) in years.items()
    ]
    return runs.select("*", F.inline(F.array(*sets))).select(*runs.columns, "split", F.explode("_years").alias("year"))
