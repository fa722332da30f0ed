"""The trend report from the stored event table, each result in its ranked order.

The events were parsed and cleaned when they were ingested, and the ingest noted
how many log lines it read; so this report never touches the raw log.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendforge.operators import cleaning as cl
from trendforge.plans.trend_report import analyses
from trendforge.plans.workspace import shared_dir
from trendforge.sources.event_table import read_parts, part_year, table_state
from trendforge.sources.results import write_table

#: The order of each result, and the columns that name and measure its records.
RANKING = {
    "language_popularity": (["year", "rank"], "language", "event_count"),
    "topic_trends": (["year", "rank"], "topic", "count"),
    "yoy_language_growth": (["year", "-growth_rate"], "language", "growth_rate"),
    "top_repos_by_stars": (["-max_stars"], "repo_name", "max_stars"),
    "star_distribution": (["-total_stars"], "language", "total_stars"),
    "activity_index": (["-activity_score"], "repo_name", "activity_score"),
    "ecosystem_health": (["-health_score"], "language", "health_score"),
    "user_profiles": (["-total_events"], "username", "total_events"),
    "cleaning_audit": (["-raw_records"], None, "raw_records"),
}


def _order(result: DataFrame, name: str) -> list[Column]:
    """Sort keys of a result; ties go by its label, then its language."""
    keys, label, _ = RANKING[name]
    ranked = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key) for key in keys
    ]
    ties = [column for column in (label, "language") if column in result.columns]
    return ranked + [F.asc_nulls_last(column) for column in dict.fromkeys(ties)]


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order``, with each row's 1-based ``position``.

    The rows are sorted across tasks and stay there: a row's position is its place
    in its task plus the rows of the tasks before, of which there is one count each.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    # The number holds the task in its upper bits and the place, from 0, in the lower 33.
    placed = df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("task", F.shiftright("place", 33))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("task").count().select("task", F.sum("count").over(earlier).alias("before"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    position = (F.coalesce("before", F.lit(0)) + within + 1).cast("int")
    return placed.join(F.broadcast(tasks), "task").select(*df.columns, position.alias("position"))


def run_table_report(spark: SparkSession, table: str, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Compute the nine results from the event table, store them and return their records.

    Results go to ``<out_dir>/<name>`` as JSON Lines in ranked order, replacing an
    earlier run; every record also has its ``position``. Returns one row per
    stored record: ``result_name, position, year, label, value``. Folders of years
    outside the reported ones are not read.
    """
    state = table_state(spark, table)
    years = range(cl.MIN_YEAR, cl.MAX_YEAR + 1)
    clean = read_parts(spark, table, [part for part in state.parts if part_year(part) in years])
    raw_lines = F.lit(state.raw_lines).cast("bigint").alias("raw_records")
    rollup = cl.repo_rollup(clean, activity=True).persist(StorageLevel.MEMORY_AND_DISK)
    builders = analyses(clean, rollup)
    builders["cleaning_audit"] = lambda: cl.audit_from_counts(
        clean.agg(raw_lines, F.count(F.lit(1)).alias("clean_records"))
    )

    def run(name: str) -> DataFrame:
        result, path = builders[name](), f"{out_dir}/{name}"
        ranked = with_position(result, _order(result, name))
        write_table(ranked, path)
        _, label, value = RANKING[name]
        return spark.read.schema(ranked.schema).json(path).select(
            F.lit(name).alias("result_name"),
            "position",
            (F.col("year") if "year" in result.columns else F.lit(None)).cast("int").alias("year"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return reduce(DataFrame.unionAll, pool.map(run, RANKING))
    finally:
        rollup.unpersist()
