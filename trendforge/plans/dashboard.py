"""Refreshing the dashboard's report tables from stored analysis results.

Stored results are read back with their declared schemas; a result that was
never stored reads as an empty table, so its reports are empty instead of
failing. Each report is written as its own table, replacing the last run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforge.operators import reports as rp
from trendforge.plans.trend_report import write_counted
from trendforge.schema import RESULT_SCHEMAS
from trendforge.sources.results import read_result

REPORT_NAMES = [
    "report_overview",
    "language_timeline",
    "latest_year_languages",
    "latest_year_topics",
    "growth_year_slice",
    "language_share_of_slice",
    "topic_share_of_slice",
    "stars_leaderboard",
    "activity_leaderboard",
    "star_leaders_by_mean",
    "star_leaders_by_total",
    "health_profile",
]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)



def stars_order() -> list[Column]:
    """Order of the stars leaderboard: max_stars descending (nulls last), then the key."""
    return [F.col("max_stars").desc_nulls_last(), F.col("repo_name").asc(), F.col("language").asc()]


def activity_order() -> list[Column]:
    """Order of the activity leaderboard: score descending, then the key."""
    return [F.col("activity_score").desc(), F.col("repo_name").asc(), F.col("language").asc()]


def latest_year_languages(popularity: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` leading languages of the latest ranked year."""
    return rp.year_slice(popularity, "event_count", "language", n)


def latest_year_topics(trends: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` leading topics of the latest ranked year."""
    return rp.year_slice(trends, "count", "topic", n)


def growth_year_slice(growth: DataFrame, n: int = 15, last_full_year: int = 2025) -> DataFrame:
    """The ``n`` fastest-growing languages of the last full year (else the latest)."""
    return rp.year_slice(growth, "growth_rate", "language", n, prefer=last_full_year)


def report_builders(results: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The twelve dashboard reports over a dict of result tables."""
    pop = results["language_popularity"]
    return {
        "report_overview": lambda: rp.overview(pop, results["cleaning_audit"]),
        "language_timeline": lambda: rp.language_timeline(pop),
        "latest_year_languages": lambda: latest_year_languages(pop),
        "latest_year_topics": lambda: latest_year_topics(results["topic_trends"]),
        "growth_year_slice": lambda: growth_year_slice(results["yoy_language_growth"]),
        "language_share_of_slice": lambda: rp.share_of_slice(latest_year_languages(pop), "event_count"),
        "topic_share_of_slice": lambda: rp.share_of_slice(latest_year_topics(results["topic_trends"]), "count"),
        "stars_leaderboard": lambda: rp.leaderboard(results["top_repos_by_stars"], stars_order()),
        "activity_leaderboard": lambda: rp.leaderboard(results["activity_index"], activity_order()),
        "star_leaders_by_mean": lambda: rp.star_leaders(results["star_distribution"], "mean"),
        "star_leaders_by_total": lambda: rp.star_leaders(results["star_distribution"], "total"),
        "health_profile": lambda: rp.health_profile(results["ecosystem_health"]),
    }


def load_results(spark: SparkSession, results_dir: str) -> dict[str, DataFrame]:
    """Every stored result by name, read with its declared schema (empty when missing)."""
    return {
        name: read_result(spark, f"{results_dir}/{name}", schema) for name, schema in RESULT_SCHEMAS.items()
    }


def refresh_dashboard(
    spark: SparkSession, results_dir: str, out_dir: str, parallelism: int = 8
) -> DataFrame:
    """Rebuild and store the twelve report tables; return (report_name, row_count).

    The reports are independent small jobs, so up to ``parallelism`` of them
    run concurrently.
    """
    builders = report_builders(load_results(spark, results_dir))

    def run(name: str) -> tuple[str, int]:
        return name, write_counted(builders[name](), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = dict(pool.map(run, REPORT_NAMES))
    return spark.createDataFrame([(n, counts[n]) for n in REPORT_NAMES], SUMMARY_SCHEMA)
