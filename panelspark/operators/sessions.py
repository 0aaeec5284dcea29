"""Sessions: events of one user that follow each other within half an hour.

The day is cut into half hours.  Events of one half hour always belong together, so each
becomes one span, an ordinary aggregate that Spark combines in every task.  Only spans are
then put in order: a user has 48 a day at most, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60  # an event that comes this long after the one before it begins a new session


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))


def spans(events: DataFrame, by: list[str], ts: str, counts: dict[str, Column]) -> DataFrame:
    """Per ``by`` and half hour with an event: first and last ``ts`` and the sums of ``counts``."""
    half_hour = F.floor(_micros(ts) / (GAP_SECONDS * 1_000_000)).alias("_half_hour")
    sums = [F.sum(c).alias(name) for name, c in counts.items()]
    return events.groupBy(*by, half_hour).agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), *sums).drop("_half_hour")


def sessions(parts: DataFrame, user: str, counts: list[str]) -> DataFrame:
    """Join the spans of each user that lie less than half an hour apart."""
    in_order = Window.partitionBy(user).orderBy("session_start")
    pause = _micros("session_start") - F.lag(_micros("session_end")).over(in_order)
    begun = parts.withColumn("_begins", F.when(pause < GAP_SECONDS * 1_000_000, 0).otherwise(1))
    numbered = begun.withColumn("_session", F.sum("_begins").over(in_order))
    return (
        numbered.groupBy(user, "_session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in counts])
        .drop("_session")
    )
