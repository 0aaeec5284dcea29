"""Delivery checks on the raw panel: value counts, repeated keys, distinct codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.cleaning import normalize_code


def quality_report(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per date and column: records, NULLs, NaNs and infinities, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(F.when(x.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(F.isnan(x), 1)).alias(f"q{i}"),
            F.count(F.when(F.abs(x) == float("inf"), 1)).alias(f"i{i}"),
        ]
    per_date = raw.groupBy(S.DATE).agg(*aggs)
    packed = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"q{i}").alias("nans"),
                F.col(f"i{i}").alias("infinities"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = per_date.select(S.DATE, "records", F.inline(packed))
    return out.select(S.DATE, "column", "records", "nulls", "nans", "infinities")


def duplicate_keys(raw: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Keys delivered more than once, with record and version counts and changed columns.

    Exact repeats collapse in a first aggregation (NULL equals NULL and NaN
    equals NaN there), so the second one sees one row per distinct version.
    """
    key = [F.col(S.DATE), normalize_code(F.col(S.INSTRUMENT)).alias("_code")]
    versions = raw.groupBy(*key, *[F.col(c) for c in raw.columns]).agg(F.count(F.lit(1)).alias("_c"))
    packed = F.struct(F.col(S.LOADED_AT), *[F.col(c) for c in compared])
    per_key = versions.groupBy(S.DATE, "_code").agg(
        F.sum("_c").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min(packed).alias("_first"),
        F.max(packed).alias("_last"),
    )
    dups = per_key.where(F.col("records") >= 2)
    changed = sum((~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))).cast("int") for c in compared)
    same_time = F.col(f"_first.{S.LOADED_AT}") == F.col(f"_last.{S.LOADED_AT}")
    return dups.select(
        S.DATE,
        F.col("_code").alias(S.INSTRUMENT),
        "records",
        "versions",
        F.col(f"_first.{S.LOADED_AT}").alias("first_loaded_at"),
        F.col(f"_last.{S.LOADED_AT}").alias("last_loaded_at"),
        F.when(same_time, F.lit(0)).otherwise(changed).cast("int").alias("changed_columns"),
    )


def distinct_codes_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: sketch count of distinct normalised codes (never above the records) and records."""
    per_date = raw.groupBy(S.DATE).agg(
        F.approx_count_distinct(normalize_code(F.col(S.INSTRUMENT)), rsd).alias("_approx"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_date.select(S.DATE, F.least("_approx", "records").cast("long").alias("instruments"), F.col("records").cast("long"))
