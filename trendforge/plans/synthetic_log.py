"""Storing a synthetic event log of a wanted size, as raw input for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.operators import cleaning as cl
from trendforge.operators.synth import generate_events
from trendforge.schema import RAW_EVENT_SCHEMA
from trendforge.sources.results import write_table

#: Lines written by one task, about 64 MB.
_TASK_LINES = 100_000
#: Lines whose length tells how many lines a size takes.
_MEASURED = 20_000


def _events(
    spark: SparkSession,
    lines: int,
    weights: DataFrame,
    pools: DataFrame,
    tiers: DataFrame,
    accounts: int,
    seed: int,
) -> DataFrame:
    """Events 1 to ``lines``; each depends on its number and ``seed`` alone."""
    numbers = spark.range(1, lines + 1, numPartitions=1 + lines // _TASK_LINES)
    login = F.format_string("user-%05d", F.pmod(F.xxhash64("id"), F.lit(accounts)))
    return generate_events(numbers.select("id", login.alias("login")), "id", "login", weights, pools, tiers, seed=seed)


def store_event_log(
    spark: SparkSession,
    path: str,
    target_bytes: int,
    weights: DataFrame,
    pools: DataFrame,
    tiers: DataFrame,
    accounts: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Write about ``target_bytes`` of JSON Lines to ``path``, replacing an earlier log there.

    The length of the first lines tells how many are needed; those that fill the
    target are counted where it is small. ``weights``, ``pools`` and ``tiers`` are
    as for ``generate_events``. The same seed and tables give the same lines,
    however the work is divided. Returns, from the stored log read back,
    ``event_year, language, events, line_bytes``: lines and their UTF-8 bytes,
    newlines included.
    """

    def events(lines: int) -> DataFrame:
        return _events(spark, lines, weights, pools, tiers, accounts, seed)

    first = events(_MEASURED)
    line = F.to_json(F.struct(*first.columns), {"ignoreNullFields": "false"})
    mean = first.select(F.avg(F.octet_length(line) + 1)).first()[0]
    write_table(events(round(target_bytes / mean)), path)

    # The text of each line gives its size, the declared schema its fields.
    text = spark.read.text(path)
    parsed = text.select("value", F.from_json("value", RAW_EVENT_SCHEMA).alias("event")).select("value", "event.*")
    flat = cl.flatten_events(parsed.withColumn("source_file", F.lit(None).cast("string")), extra={"value": "value"})
    return flat.groupBy("event_year", "language").agg(
        F.count("*").alias("events"), F.sum(F.octet_length("value") + 1).alias("line_bytes")
    )
