"""The batch trend report: one raw scan, one cleaning, nine stored results.

1. The nested log is read once with its declared schema and flattened.
2. While the clean events are written to a table in the shared folder, an
   ``observe`` on the same pass counts raw and clean rows, so the run
   summary costs no extra scan.
3. The clean table, read back, is what every analysis shares: writing it
   cuts the lineage (a lost executor recomputes from the table, not from the
   raw log), and each analysis then reads only the columns it needs. The
   per-repository rollup, with distinct event types and active years, is
   computed once too: it serves the star leaderboard, the star distribution,
   the activity index and the ecosystem health, so the events are shuffled
   by repository only once.
4. Each result is written with its row count observed during the write.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforge.operators import cleaning as cl
from trendforge.operators import trends as tr
from trendforge.schema import FLAT_EVENT_SCHEMA
from trendforge.sources.results import write_table

RESULT_NAMES = [
    "language_popularity",
    "top_repos_by_stars",
    "topic_trends",
    "yoy_language_growth",
    "star_distribution",
    "activity_index",
    "ecosystem_health",
    "user_profiles",
    "cleaning_audit",
]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("result_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def write_counted(df: DataFrame, path: str, fmt: str = "json") -> int:
    """Write ``df`` and return its row count, observed during the write itself."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt=fmt)
    return int(obs.get["rows"])


def stage_clean_events(
    spark: SparkSession,
    log: DataFrame,
    work_dir: str,
    min_year: int = cl.MIN_YEAR,
    max_year: int = cl.MAX_YEAR,
) -> tuple[DataFrame, DataFrame]:
    """Write the clean events once; return (clean table, one-row audit).

    The raw and clean counts are observed on the flattened rows before the
    filter, in the same pass that writes the table.
    """
    flat = cl.flatten_events(log)
    obs = Observation()
    counted = flat.observe(
        obs,
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(cl.is_clean(min_year, max_year)).alias("clean_records"),
    )
    path = f"{work_dir}/clean_events"
    write_table(cl.clean_events(counted, min_year, max_year), path, fmt="parquet")
    counts = obs.get
    counts_df = spark.range(1).select(
        F.lit(int(counts["raw_records"])).cast("bigint").alias("raw_records"),
        F.lit(int(counts["clean_records"])).cast("bigint").alias("clean_records"),
    )
    clean = spark.read.schema(FLAT_EVENT_SCHEMA).parquet(path)
    return clean, cl.audit_from_counts(counts_df)


def analyses(clean: DataFrame, rollup: DataFrame, user_k: int = 5000) -> dict[str, Callable[[], DataFrame]]:
    """The eight trend analyses over shared clean events and repository rollup."""
    return {
        "language_popularity": lambda: tr.language_popularity(clean),
        "top_repos_by_stars": lambda: tr.top_repos_by_stars(clean, rollup=rollup),
        "topic_trends": lambda: tr.topic_trends(clean),
        "yoy_language_growth": lambda: tr.yoy_growth(clean, "language"),
        "star_distribution": lambda: tr.star_distribution(clean, rollup=rollup),
        "activity_index": lambda: tr.activity_index(clean, rollup=rollup),
        "ecosystem_health": lambda: tr.ecosystem_health(clean, metrics=tr.ecosystem_metrics(clean, rollup=rollup)),
        "user_profiles": lambda: tr.user_profiles(clean, k=user_k),
    }


def run_trend_report(
    spark: SparkSession,
    log: DataFrame,
    out_dir: str,
    work_dir: str,
    parallelism: int = 8,
) -> DataFrame:
    """Compute and store the nine results; return (result_name, row_count) per result.

    Results go to ``<out_dir>/<name>`` as JSON Lines, replacing an earlier
    run. ``work_dir`` holds the shared clean-event table and should be in
    storage every executor can reach. The repository rollup is persisted
    rather than written: its lineage starts at that durable table, so a lost
    block is recomputed from it, not from the raw log. Up to ``parallelism``
    results are written by concurrent Spark jobs, which keeps the cluster
    busy while small result stages finish.
    """
    clean, audit = stage_clean_events(spark, log, work_dir)
    rollup = cl.repo_rollup(clean, activity=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        builders = analyses(clean, rollup)
        builders["cleaning_audit"] = lambda: audit

        def run(name: str) -> tuple[str, int]:
            return name, write_counted(builders[name](), f"{out_dir}/{name}")

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            counts = dict(pool.map(run, RESULT_NAMES))
    finally:
        rollup.unpersist()
    return spark.createDataFrame([(n, counts[n]) for n in RESULT_NAMES], SUMMARY_SCHEMA)
