"""Overdue deliveries: listed stocks whose monthly panel record hasn't come in time.

A record counts by when the vendor loaded it, not by when the stream reads it.  So the
stream stores, for every stock and month, whether a record was loaded in time, and the
latest load time it has seen, which is its clock.  A month is reported once the clock has
passed its due date, and again if a batch brings more of its records.  Both tables and the
reports are replaced by month, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.cleaning import normalize_code
from panelspark.functions.months import month_start, shifted_month_start
from panelspark.operators import ingest
from panelspark.sources import store, tables
from panelspark.streaming.jobs import read_stream, replace_days, run_to_end, stored_or_empty

DUE_DAY = 8  # of the following month
ARRIVALS = "instrument string, in_time boolean, month date"
REPORTS = "instrument string, due_at timestamp, month date"


def due_at(month: Column) -> Column:
    """Midnight (UTC) at which the records of a month, named by its first day, are due."""
    return F.timestamp_seconds(F.unix_date(shifted_month_start(month, 1) + (DUE_DAY - 1)).cast("long") * 86_400)


def expected(instruments: DataFrame, first_month, last_month) -> DataFrame:
    """``instrument, month`` for the months between the two at whose end the stock is listed."""
    start = F.greatest(month_start(F.col("list_date")), F.lit(first_month))
    end = F.least(shifted_month_start(F.col("delist_date"), -1), F.lit(last_month))  # NULL, still listed, is skipped
    spans = instruments.select(normalize_code(F.col("instrument")).alias(S.INSTRUMENT), start.alias("_start"), end.alias("_end"))
    months = F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return spans.where("_start <= _end").select(S.INSTRUMENT, months).distinct()


def _advance_clock(delivered: DataFrame, root: str, epoch: int) -> tuple[int, int]:
    """The latest load time in microseconds before and after this batch; each batch stores its own."""
    spark, before = delivered.sparkSession, -1
    if epoch > 0:
        before = store.load_result(spark, f"epoch-{epoch - 1}", f"{root}/clock").first()["latest"]
    latest = F.greatest(F.lit(before), F.max(F.unix_micros(S.LOADED_AT))).alias("latest")
    store.save_result(delivered.agg(latest), f"epoch-{epoch}", f"{root}/clock")
    return before, store.load_result(spark, f"epoch-{epoch}", f"{root}/clock").first()["latest"]


def start_overdue_reports(spark: SparkSession, source_dir: str, root: str):
    """Start the stream that keeps the table ``root``/reports of overdue records current."""
    instruments = tables.read_instruments(spark, source_dir)
    arrivals_schema = spark.createDataFrame([], ARRIVALS).schema

    def report(batch: DataFrame, epoch: int) -> None:
        versions, _ = ingest.clean_panel(batch, instruments, [], all_versions=True)
        delivered = store.written(versions)
        before, now = _advance_clock(delivered, root, epoch)
        month = month_start(F.col(S.DATE))
        arrived = delivered.select(S.INSTRUMENT, (F.col(S.LOADED_AT) < due_at(month)).alias("in_time"), month.alias("month"))
        store.upsert_latest(spark, f"{root}/arrivals", arrived, ["month", S.INSTRUMENT], ["in_time"], "month", arrivals_schema, f"epoch-{epoch}")
        arrivals = store.read_at(spark, f"{root}/arrivals", arrivals_schema)
        touched = arrived.select("month", F.lit(True).alias("_touched")).distinct()
        due = F.unix_micros(due_at(F.col("month")))
        months = arrivals.select("month").distinct().join(touched, "month", "left")
        months = store.written(months.where((due <= now) & (F.col("_touched") | (due > before))).select("month"))
        first, last = months.agg(F.min("month"), F.max("month")).first()
        if first is None:
            return
        wanted = expected(instruments, first, last).join(months, "month")
        missing = wanted.join(arrivals.where("in_time"), ["month", S.INSTRUMENT], "left_anti")
        rows = missing.select(S.INSTRUMENT, due_at(F.col("month")).alias("due_at"), "month")
        replace_days(rows, months, "month", f"{root}/reports")

    raw = read_stream(spark, source_dir, "factor_panel", S.PANEL_SCHEMA)
    return raw.writeStream.foreachBatch(report).option("checkpointLocation", f"{root}/_checkpoint").start()


def overdue_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream panel deliveries and report every listed stock whose monthly record is overdue, to ask the vendor for it."""
    root = store.fresh_root(spark, source_dir, "overdue_deliveries")
    run_to_end(start_overdue_reports(spark, source_dir, root))
    reports = stored_or_empty(spark, f"{root}/reports", REPORTS)
    return reports.where(F.col(S.INSTRUMENT).isNotNull()).select(S.INSTRUMENT, "month", "due_at")
