"""Upkeep of the stored event table: merging small files, removing repeated deliveries.

Both jobs write the new files first and then exchange them for the old ones in
one step (``sources.event_table``), so a stop at any point leaves the table as
it was, and the next run does the work. The progress of the ingest is part of
the same state and stays valid.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendforge.operators.cleaning import FLAT_COLUMNS
from trendforge.operators.shared import broadcast_if_small
from trendforge.sources.event_table import (
    commit_state,
    part_year,
    read_event_table,
    read_parts,
    table_state,
    write_part,
)

#: Size that merged files should have.
FILE_BYTES = 128 * 1024 * 1024
#: Columns that say where a row is stored.
_PLACE = ["event_year", "file", "row"]
#: Repeated rows whose places are sent to every task; more are joined by a shuffle.
_SENT_ROWS = 2_000_000


def _part_files(spark: SparkSession, table: str, parts: tuple[str, ...]) -> dict[str, tuple[int, int]]:
    """Number and bytes of the files of each part."""
    if not parts:
        return {}
    # Reads the listing only: the content of the files is not selected.
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load([f"{table.rstrip('/')}/{part}" for part in parts])
    )
    part = F.substring_index(F.substring_index("path", "/", -3), "/", 2)
    rows = files.groupBy(part.alias("part")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return {row["part"]: (row["files"], row["bytes"]) for row in rows.collect()}


def _mergeable(sizes: dict[str, tuple[int, int]], file_bytes: int) -> tuple[list[str], int]:
    """The parts of one year that merging leaves in fewer files, and in how many."""
    if sum(size for _, size in sizes.values()) > file_bytes:
        # Parts of files of a good size stay, so that a large table is not written again each time.
        sizes = {part: (files, size) for part, (files, size) in sizes.items() if 2 * size < files * file_bytes}
    wanted = ceil(sum(size for _, size in sizes.values()) / file_bytes)
    return (list(sizes), wanted) if wanted < sum(files for files, _ in sizes.values()) else ([], 0)


def _by_year(events: DataFrame, wanted_files: dict[int, int]) -> DataFrame:
    """The events of some years, those of each year in as many tasks as it shall have files."""
    # Tasks of a year take whole scan partitions, without a shuffle; each writes one file.
    return reduce(
        DataFrame.unionAll, [events.where(F.col("event_year") == year).coalesce(n) for year, n in wanted_files.items()]
    )


def compact_event_table(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each year into files of up to about ``file_bytes``.

    A year smaller than that ends as one file. No row changes, repeated ones
    included. Returns ``event_year, events, files_before, files_after``, one row
    per year in the table.
    """
    state = table_state(spark, table)
    before = _part_files(spark, table, state.parts)
    merged, wanted_files = [], {}
    for year in sorted(set(map(part_year, state.parts))):
        parts, wanted = _mergeable({part: size for part, size in before.items() if part_year(part) == year}, file_bytes)
        if parts:
            merged += parts
            wanted_files[year] = wanted
    if merged:
        written = write_part(_by_year(read_parts(spark, table, merged), wanted_files), table)
        kept = tuple(part for part in state.parts if part not in set(merged))
        state = commit_state(spark, table, state, parts=kept + written)
    after = _part_files(spark, table, state.parts)

    def per_year(sizes: dict[str, tuple[int, int]], year: int) -> int:
        return sum(files for part, (files, _) in sizes.items() if part_year(part) == year)

    counts = [(year, per_year(before, year), per_year(after, year)) for year in sorted(set(map(part_year, before)))]
    files = spark.createDataFrame(counts, "event_year int, files_before bigint, files_after bigint")
    events = read_parts(spark, table, state.parts).groupBy("event_year").agg(F.count("*").alias("events"))
    return events.join(F.broadcast(files), "event_year").select("event_year", "events", "files_before", "files_after")


def repeated_deliveries(events: DataFrame, archives: DataFrame) -> DataFrame:
    """The rows of ``events`` that repeat an event delivered before.

    The first delivery comes from the archive file that landed first. Files of
    the same time follow their names, files missing from ``archives`` come last.
    Rows without an ``event_id`` repeat nothing. ``events`` has ``event_id,
    source_file`` and the columns of ``_PLACE``.
    """
    known = events.where("event_id IS NOT NULL")
    # Hardly any event is repeated: counts of ids are all that is grouped of the others.
    repeated = known.groupBy("event_id").count().where("count > 1").select("event_id")
    landed = archives.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    order = Window.partitionBy("event_id").orderBy(
        F.col("landed_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(), *_PLACE
    )
    found = known.join(repeated, "event_id", "left_semi").join(landed, "source_file", "left")
    return found.withColumn("delivery", F.row_number().over(order)).where("delivery > 1").select(*_PLACE)


def deduplicate_event_table(
    spark: SparkSession, table: str, archives: DataFrame, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Keep one delivery of every event of the stored table; return the table.

    Rows with the same ``event_id`` are deliveries of one event, even if they
    differ elsewhere; ``repeated_deliveries`` says which ones go. Rows without an
    id all stay. Only years that lose rows are written again, in files of up to
    about ``file_bytes``, and without any the table is left as it is.
    """
    state = table_state(spark, table)
    # A row's place: its year, file and number there. Files go by a hash, which is shorter than their names.
    events = read_parts(spark, table, state.parts).select(
        *FLAT_COLUMNS, F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    gone = repeated_deliveries(events, archives).persist()
    try:
        years = sorted(row["event_year"] for row in gone.select("event_year").distinct().collect())
        if years:
            old = {part for part in state.parts if part_year(part) in years}
            sizes = dict.fromkeys(years, 0)
            for part, (_, size) in _part_files(spark, table, tuple(old)).items():
                sizes[part_year(part)] += size
            wanted = {year: ceil(size / file_bytes) for year, size in sizes.items()}
            places = broadcast_if_small(gone, _SENT_ROWS)
            kept = _by_year(events, wanted).join(places, _PLACE, "left_anti")
            if places is gone:
                # The join has shuffled the events: bring each year together again.
                kept = kept.hint("rebalance", "event_year")
            written = write_part(kept, table)
            commit_state(spark, table, state, parts=tuple(part for part in state.parts if part not in old) + written)
    finally:
        gone.unpersist()
    return read_event_table(spark, table)
