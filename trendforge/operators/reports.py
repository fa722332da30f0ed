"""Report tables reshaped from analysis results for charts and leaderboards.

All inputs here are result tables (bounded by ranks, k or the number of
languages), so the unpartitioned windows and one-row cross joins below act
on at most a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendforge.functions.labels import compact_number
from trendforge.functions.rounding import round_half_up, round_ratio
from trendforge.operators.shared import top_k, top_n_per_group, with_position


def overview(popularity: DataFrame, audit: DataFrame) -> DataFrame:
    """One row: events processed (clean records), languages and years among ranked rows."""
    ranked = popularity.agg(
        F.count_distinct("language").alias("languages"),
        F.count_distinct("year").alias("years"),
    )
    processed = audit.agg(F.coalesce(F.sum("clean_records"), F.lit(0)).cast("bigint").alias("events_processed"))
    return processed.crossJoin(ranked).select(
        "events_processed", F.col("languages").cast("bigint"), F.col("years").cast("bigint")
    )


def overview_of_counts(counts: DataFrame, max_rank: int = 20) -> DataFrame:
    """``overview`` straight from the clean events per (year, language), in one pass over them."""
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.col("event_count").desc()))
    ranked = F.col("rank") <= F.lit(max_rank)
    return counts.withColumn("rank", rank).agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events_processed"),
        F.count_distinct(F.when(ranked, F.col("language"))).alias("languages"),
        F.count_distinct(F.when(ranked, F.col("year"))).alias("years"),
    )


def language_timeline(popularity: DataFrame, n: int = 10, wide: bool = False) -> DataFrame:
    """Event counts of ``n`` leading languages on a full language-by-year grid, gaps as 0.

    The languages are the first ``n`` in popularity order, mostly the earliest
    year's leaders: a language's place is that of its earliest (year, rank).
    The years are every year of ``popularity``. ``wide=True`` pivots to one
    bigint column per year, named by the year.
    """
    years = F.array_sort(F.collect_set("year").over(Window.partitionBy()))
    languages = (
        popularity.withColumn("years", years)
        .groupBy("language")
        .agg(
            F.min(F.struct("year", "rank")).alias("first"),
            F.first("years").alias("years"),
            F.map_from_entries(F.collect_list(F.struct("year", "event_count"))).alias("counts"),
        )
    )
    order = [F.col("first.year"), F.col("first.rank"), F.col("language")]
    leaders = with_position(top_k(languages, order, n), order)
    filled = leaders.select("language", F.explode("years").alias("year"), "counts", "position").select(
        "language",
        "year",
        F.coalesce(F.try_element_at("counts", F.col("year")), F.lit(0).cast("bigint")).alias("event_count"),
        "position",
    )
    if not wide:
        return filled
    year_values = sorted(r["year"] for r in popularity.select("year").distinct().collect())
    pivoted = (
        filled.groupBy("language", "position")
        .pivot("year", year_values)
        .agg(F.first("event_count"))
    )
    year_cols = [F.coalesce(F.col(str(y)), F.lit(0).cast("bigint")).alias(str(y)) for y in year_values]
    return pivoted.select("language", "position", *year_cols)


def year_slice(
    result: DataFrame, metric: str, key: str, n: int, year: int | None = None, prefer: int | None = None
) -> DataFrame:
    """The first ``n`` rows of one year by ``metric`` descending, then ``key``.

    The year is ``year`` if given; else ``prefer`` when the result has it
    (the last full year, for growth); else the latest year present. Exactly
    ``n`` rows when the year has that many, even inside a tie.
    """
    order = [F.col(metric).desc_nulls_last(), F.col(key).asc()]
    if year is not None:
        return top_k(result.filter(F.col("year") == F.lit(year)), order, n)
    # At most ``n`` rows of each year reach the window that picks the year.
    leading = top_n_per_group(result.filter(F.col("year").isNotNull()), ["year"], order, n, "__position")
    everything = Window.partitionBy()
    preferred = F.max(F.when(F.col("year") == F.lit(prefer), F.col("year"))).over(everything)
    picked = leading.withColumn("__picked", F.coalesce(preferred, F.max("year").over(everything)))
    return top_k(picked.filter(F.col("year") == F.col("__picked")).select(*result.columns), order, n)


def share_of_slice(slice_df: DataFrame, metric: str, share: str = "share") -> DataFrame:
    """Each row's share of the displayed rows' total of ``metric``, per year."""
    total = F.sum(metric).over(Window.partitionBy("year"))
    return slice_df.withColumn(share, F.try_divide(F.col(metric).cast("double"), total.cast("double")))


def leaderboard(result: DataFrame, order: list[Column], n: int = 50) -> DataFrame:
    """The first ``n`` rows of a ranked result with a 1-based ``position`` first."""
    top = with_position(top_k(result, order, n), order)
    return top.select("position", *result.columns)


def star_leaders(distribution: DataFrame, by: str = "mean", n: int = 15) -> DataFrame:
    """Top ``n`` languages by mean stars (with the median) or by total stars (in millions)."""
    if by == "mean":
        order = [F.col("avg_stars").desc_nulls_last(), F.col("language").asc()]
        return top_k(distribution, order, n).select("language", "avg_stars", "median_stars")
    if by == "total":
        order = [F.col("total_stars").desc_nulls_last(), F.col("language").asc()]
        return top_k(distribution, order, n).select(
            "language",
            "total_stars",
            round_ratio(F.col("total_stars"), F.lit(1_000_000), 1).alias("total_stars_millions"),
        )
    raise ValueError(f"by must be 'mean' or 'total', not {by!r}")


# Health metrics and the names the radar chart shows them under.
HEALTH_AXES = [
    ("total_repos", "repos"),
    ("total_stars", "stars"),
    ("total_forks", "forks"),
    ("total_events", "activity"),
    ("avg_topics", "topics"),
]


def health_profile(health: DataFrame, pool: int = 15, n: int = 5) -> DataFrame:
    """For the ``n`` healthiest languages, each metric as a % of its max among the top ``pool``."""
    order = [F.col("health_score").desc_nulls_last(), F.col("language").asc()]
    top = with_position(top_k(health, order, pool), order)
    # No more than ``pool`` rows.
    everything = Window.partitionBy(F.lit(0))
    shown = top.withColumns({f"__max_{m}": F.max(m).over(everything) for m, _ in HEALTH_AXES})
    shown = shown.filter(F.col("position") <= F.lit(n))
    rows = []
    for m, label in HEALTH_AXES:
        top_value = F.col(f"__max_{m}")
        value = F.col(m)
        if m == "avg_topics":
            pct = round_half_up(F.lit(100.0) * value / top_value, 1)
        else:
            pct = round_ratio(value * F.lit(100), top_value, 1)
        guarded = F.when(top_value.isNotNull() & (top_value > 0) & value.isNotNull(), pct).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(label).alias("metric"), guarded.alias("pct")))
    unpivoted = shown.select("language", "position", F.explode(F.array(*rows)).alias("m"))
    return unpivoted.select("language", "position", F.col("m.metric").alias("metric"), F.col("m.pct").alias("pct"))


def with_compact_numbers(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add label columns: ``{label_name: source_column}``, e.g. 1.2M or 3.4K."""
    return df.withColumns({label: compact_number(F.col(src)) for label, src in cols.items()})
