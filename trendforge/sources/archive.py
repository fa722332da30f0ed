"""Landed hourly archive files: listing them and picking them under a byte budget.

Files are named ``YYYY-MM-DD-H.json.gz`` (hour not zero-padded). A budgeted
read walks days backwards from a start day and, within a day, hours 0 to 23
in numeric order, skipping hours with no file. A file is taken while the
bytes taken before it are under the budget, so the last one may overshoot;
once a file is refused no later one is taken.

The walk is a running sum over the file listing, which is metadata (one row
per landed hour), not event data; the lines themselves are read only for the
taken files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendforge.functions.timeparse import utc_day, utc_hour
from trendforge.schema import RAW_EVENT_SCHEMA
from trendforge.sources.events import archive_name, read_events

_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json(\.gz)?$"


def list_archive_dir(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the archive files of a folder as (file_name, path, day, hour, size_bytes).

    Uses the ``binaryFile`` source for the listing only: the ``content``
    column is never selected, so no file is opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json*")
        .load(archive_dir)
        .select("path", F.col("length").alias("size_bytes"))
    )
    name = archive_name(F.col("path"))
    return files.select(
        name.alias("file_name"),
        "path",
        F.to_date(F.regexp_extract(name, _NAME, 1)).alias("day"),
        F.regexp_extract(name, _NAME, 2).cast("int").alias("hour"),
        "size_bytes",
    )


def with_walk_position(listing: DataFrame) -> DataFrame:
    """Add ``day`` and ``hour`` (UTC) from ``hour_start`` when the listing lacks them."""
    if "day" in listing.columns and "hour" in listing.columns:
        return listing
    return listing.withColumn("day", utc_day(F.col("hour_start"))).withColumn(
        "hour", utc_hour(F.col("hour_start"))
    )


def select_archive_files(
    listing: DataFrame,
    start_day: str | Column | None = None,
    max_bytes: int | Column | None = None,
) -> DataFrame:
    """The files a budgeted walk takes, with ``bytes_before`` (bytes taken earlier).

    ``start_day`` defaults to the latest day of any file; ``max_bytes`` to no
    budget. Either may be a literal or a column of a one-row frame already
    joined in. The running sum is ordered by (day descending, hour
    ascending, file name) and covers every listed file, which is bounded by
    the number of landed hours.
    """
    files = with_walk_position(listing)
    if start_day is None:
        start_col = F.max("day").over(Window.partitionBy())
    elif isinstance(start_day, str):
        start_col = F.to_date(F.lit(start_day))
    else:
        start_col = start_day
    files = files.withColumn("__start", start_col).filter(F.col("day") <= F.col("__start"))
    walk = Window.orderBy(F.col("day").desc(), F.col("hour").asc(), F.col("file_name").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    walked = files.withColumn("bytes_before", F.coalesce(F.sum("size_bytes").over(walk), F.lit(0)).cast("bigint"))
    if max_bytes is not None:
        budget = F.lit(max_bytes) if isinstance(max_bytes, int) else max_bytes
        walked = walked.filter(F.col("bytes_before") < budget)
    return walked.drop("__start")


def read_hourly_archive(
    spark: SparkSession,
    archive_dir: str,
    start_day: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the raw events of the files a budgeted walk over ``archive_dir`` takes.

    The listing is planned first; only the paths of taken files are handed
    to the JSON scan, so refused files are never opened.
    """
    taken = select_archive_files(list_archive_dir(spark, archive_dir), start_day, max_bytes)
    paths = [row["path"] for row in taken.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], RAW_EVENT_SCHEMA).withColumns(
            {"corrupt_record": F.lit(None).cast("string"), "source_file": F.lit(None).cast("string")}
        )
    return read_events(spark, paths, fmt="json")


def archive_budget_report(taken: DataFrame, log: DataFrame) -> DataFrame:
    """Per taken file: name, size, bytes before it, and its number of log lines.

    The taken list is planned first. Its smallest and largest name reach the
    log scan as a pushed filter, which skips row groups outside that range, and
    a semi-join keeps the lines of the taken files only. Each file's count is
    aggregated map-side before the shuffle. Empty files count 0.
    """
    first, last = taken.agg(F.min("file_name"), F.max("file_name")).first()
    wanted = taken.select(F.col("file_name").alias("source_file"))
    lines_of_taken = (
        log.select("source_file")
        .filter(F.col("source_file").between(first, last))
        .join(wanted, "source_file", "left_semi")
    )
    lines = lines_of_taken.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    joined = taken.join(lines, taken["file_name"] == lines["source_file"], "left")
    return joined.select(
        "file_name",
        "size_bytes",
        "bytes_before",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
