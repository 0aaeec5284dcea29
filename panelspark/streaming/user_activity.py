"""User sessions from a stream of events, whatever order the events come in.

A late event can extend a session, join two or make one of its own.  So the stream stores
the distinct events by day, and for every day that a batch touches the half-hour spans of
each user.  Sessions are the spans joined up when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.cleaning import strip_spaces
from panelspark.operators.quantiles import held
from panelspark.operators.sessions import sessions, spans
from panelspark.sources import store, tables
from panelspark.streaming.jobs import read_stream, replace_days, run_to_end, stored_or_empty

COUNTS = ["n_events", "n_purchases"]
SPANS = "user_id bigint, session_start timestamp, session_end timestamp, n_events bigint, n_purchases bigint, _day date"


def start_user_sessions(spark: SparkSession, source_dir: str, root: str):
    """Start the stream that keeps ``root``/spans, the half-hour spans of every user, current."""
    schema = tables.read_table(spark, source_dir, "events").schema
    table = f"{root}/events"
    day = F.to_date("ts").alias("_day")
    stored = spark.createDataFrame([], schema).select("*", day).schema
    purchase = F.lower(strip_spaces(F.col("event_type"))) == "purchase"

    def merge(batch: DataFrame, epoch: int) -> None:
        with held(batch.where("ts IS NOT NULL AND user_id IS NOT NULL").select("*", day)) as events:
            if events.isEmpty():
                return
            store.upsert_latest(spark, table, events, events.columns, [], "_day", stored, f"epoch-{epoch}")
            touched = events.select("_day").distinct()
            current = store.read_at(spark, table, stored).join(touched, "_day", "left_semi").withColumn("ts", F.col("ts").cast("timestamp"))
            counts = {"n_events": F.lit(1), "n_purchases": F.when(purchase, 1).otherwise(0)}
            replace_days(spans(current, ["_day", "user_id"], "ts", counts), touched, "_day", f"{root}/spans")

    raw = read_stream(spark, source_dir, "events", schema)
    return raw.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoint").start()


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions of all events streamed so far."""
    parts = stored_or_empty(spark, f"{root}/spans", SPANS).where("user_id IS NOT NULL")
    return sessions(parts, "user_id", COUNTS).select("user_id", "session_start", "session_end", *COUNTS)


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream user events and join them into sessions, late events included, as behaviour to segment users by."""
    root = store.fresh_root(spark, source_dir, "user_sessions")
    run_to_end(start_user_sessions(spark, source_dir, root))
    return read_sessions(spark, root)
