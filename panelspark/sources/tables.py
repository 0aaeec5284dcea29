"""Source tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelspark import schema as S


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or carries the wrong type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail before any job runs if a declared column is missing or mistyped.

    Timestamps with and without a zone are accepted for timestamp columns and
    extra columns are ignored; the result is projected to the declared columns
    in declared order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        got = actual.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        ok = got == field.dataType or (
            isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        )
        if not ok:
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, got {got.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[df[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in expected.fields])


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The raw factor-panel deliveries, checked against the 26 declared columns."""
    return check_schema(read_table(spark, root, "factor_panel"), S.PANEL_SCHEMA, "factor_panel")


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return check_schema(read_table(spark, root, "forecasts"), S.FORECAST_SCHEMA, "forecasts")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return check_schema(read_table(spark, root, "model_runs"), S.RUN_SCHEMA, "model_runs")


def read_phrases(spark: SparkSession, root: str) -> DataFrame:
    return check_schema(read_table(spark, root, "phrases"), S.PHRASE_SCHEMA, "phrases")


def read_instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def read_industries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "industries")


def stream_glob(root: str, name: str) -> str:
    """A path pattern that a file stream source can watch for one table.

    File stream sources watch folders or patterns, not single files; the
    pattern matches the table's Parquet dataset whether it is a file or a
    folder of part files.
    """
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"
