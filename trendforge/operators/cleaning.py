"""From the nested log to clean flat events, plus the shared rollups.

Every analysis starts from ``clean_events(flatten_events(log))``. The two
rollups here, yearly counts and the per-repository rollup, are what several
analyses share, so a pipeline can compute them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforge.functions.rounding import round_ratio
from trendforge.functions.timeparse import parse_event_time, utc_year

MIN_YEAR = 2015
MAX_YEAR = 2026

FLAT_COLUMNS = [
    "event_id",
    "event_type",
    "actor_login",
    "repo_name",
    "language",
    "stars",
    "forks",
    "topics",
    "created_at",
    "event_year",
    "source_file",
]


def flatten_events(raw: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Project the nested log to the flat event table, one row per log row.

    Values are copied unchanged: no trimming, case change or de-duplication.
    ``created_at`` becomes the instant its text denotes, or null when the text
    is not a valid event time; ``event_year`` is that instant's UTC year.
    ``extra`` maps further output names to nested paths, e.g.
    ``{"open_issues": "repo.open_issues"}``; only the columns selected reach
    the scan, so nested-column pruning keeps the read narrow.
    """
    created = parse_event_time(F.col("created_at"))
    source = F.col("source_file") if "source_file" in raw.columns else F.lit(None).cast("string")
    cols: list[Column] = [
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        F.col("repo.language").alias("language"),
        F.col("repo.stars").alias("stars"),
        F.col("repo.forks").alias("forks"),
        F.col("repo.topics").alias("topics"),
        created.alias("created_at"),
        utc_year(created).alias("event_year"),
        source.alias("source_file"),
    ]
    for name, path in (extra or {}).items():
        cols.append(F.col(path).alias(name))
    return raw.select(*cols)


def is_clean(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """The cleaning rule over flat events: known language, repository and time in range.

    A null ``created_at`` has a null ``event_year``, so the year test covers
    it. The year is tested with one ``IN`` list rather than two comparisons:
    when the filter is pushed below the projection, Catalyst inlines the
    parsed year, and a single use of it parses each row's time only once.
    """
    return (
        F.col("language").isNotNull()
        & F.col("repo_name").isNotNull()
        & F.coalesce(F.col("event_year").isin(list(range(min_year, max_year + 1))), F.lit(False))
    )


def clean_events(events: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Keep the flat events every analysis may use.

    Nothing else is removed: repeated lines stay, and empty strings, odd case,
    null actors, null types, null stars and null topics all pass.
    """
    return events.filter(is_clean(min_year, max_year))


def rejected_lines(raw: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """The raw log lines that cleaning removes, each with every reason for it.

    A line that did not parse has the one reason ``unparsed``. Others lack a
    ``language``, a ``repo_name`` or a valid ``created_at``, or lie in a
    ``year`` out of range.
    """
    lines = flatten_events(raw, extra={"created_at_text": "created_at", "corrupt_record": "corrupt_record"})
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in ("language", "repo_name", "created_at")]
    out_of_range = F.when(~F.col("event_year").between(min_year, max_year), F.lit("year"))
    reasons = F.when(F.col("corrupt_record").isNotNull(), F.array(F.lit("unparsed"))).otherwise(
        F.array_compact(F.array(*missing, out_of_range))
    )
    return lines.filter(~is_clean(min_year, max_year)).select(
        "source_file", "event_id", "created_at_text", "corrupt_record", reasons.alias("reasons")
    )


def cleaning_audit(events: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """One row of raw, clean and removed counts over flat (uncleaned) events.

    ``removed_pct = removed / max(raw, 1) * 100`` to one decimal, half away
    from zero. Both counts come from a single aggregation over one scan.
    """
    counts = events.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(is_clean(min_year, max_year)).alias("clean_records"),
    )
    return audit_from_counts(counts)


def audit_from_counts(counts: DataFrame) -> DataFrame:
    """Finish the audit from a frame holding ``raw_records`` and ``clean_records``."""
    raw = F.col("raw_records").cast("bigint")
    clean = F.col("clean_records").cast("bigint")
    removed = raw - clean
    return counts.select(
        raw.alias("raw_records"),
        clean.alias("clean_records"),
        removed.alias("removed_records"),
        round_ratio(removed * F.lit(100), F.greatest(raw, F.lit(1)), 1).alias("removed_pct"),
    )


def yearly_counts(events: DataFrame, key: str = "language") -> DataFrame:
    """Clean events per (year, key); a null key is a group of its own.

    Partial aggregation runs before the shuffle, so a hot key costs one row
    per map task.
    """
    return events.groupBy(F.col("event_year").alias("year"), F.col(key)).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def _year_mask(min_year: int) -> Column:
    offset = (F.col("event_year") - F.lit(min_year)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def distinct_years(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """Exact count of distinct ``event_year`` values in a group of clean events.

    Clean years lie in [min_year, max_year], so each sets one bit of a long;
    OR-ing the bits and counting them needs no distinct aggregation (no
    ``Expand``, no extra shuffle). Wider ranges fall back to ``count_distinct``.
    """
    if max_year - min_year < 63:
        return F.bit_count(F.bit_or(_year_mask(min_year))).cast("bigint")
    return F.count_distinct("event_year")


def repo_rollup(
    events: DataFrame, activity: bool = False, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR
) -> DataFrame:
    """One row per exact (repo_name, language) with independent snapshot maxima.

    ``max_topics`` is the largest element count of a non-null topics array,
    counting null and empty elements. Stars and forks are snapshots and are
    reduced with ``max``, never summed. Repositories rarely repeat, so this
    barely shrinks the input: treat it as a full shuffle and never broadcast it.
    ``activity=True`` adds ``distinct_event_types`` and ``years_active`` in
    the same aggregation, so the activity index can share this one shuffle.
    """
    aggs = [
        F.max("stars").alias("max_stars"),
        F.max("forks").alias("max_forks"),
        F.max(F.array_size("topics")).alias("max_topics"),
        F.count(F.lit(1)).alias("total_events"),
    ]
    if activity:
        aggs += [
            F.count_distinct("event_type").alias("distinct_event_types"),
            distinct_years(min_year, max_year).alias("years_active"),
        ]
    return events.groupBy("repo_name", "language").agg(*aggs)
