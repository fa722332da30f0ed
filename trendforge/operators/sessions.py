"""Work sessions of accounts: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 24 * 3600 * 1_000_000


def _joined_runs(runs: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """``runs`` of each key, joined where less than ``gap`` microseconds lie between two."""
    ordered = Window.partitionBy(*keys).orderBy("first")
    pause = F.col("first") - F.lag("last").over(ordered)
    begins = F.when(pause < gap, 0).otherwise(1)
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(ordered))
    return numbered.groupBy(*keys, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")
    ).drop("run")


def work_sessions(events: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """One row per session: ``login, session_start, session_end, events``.

    An event belongs to the session of the account's event before it if less than
    ``gap_seconds`` lie between them. Events are joined within each day first, so
    an automation account with a large share of all events is spread over as many
    tasks as it has days; what then meets in one task is a few runs a day.
    """
    gap = gap_seconds * 1_000_000
    instants = events.groupBy("login", F.unix_micros("created_at").alias("first")).agg(
        F.count(F.lit(1)).alias("events")
    )
    daily = instants.withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / _DAY)})
    runs = _joined_runs(daily, ["login", "day"], gap).drop("day")
    return _joined_runs(runs, ["login"], gap).select(
        "login",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "events",
    )
