"""The stored event table: clean events by year, which several jobs add to and rewrite.

``<table>/event_year=<year>/part=<id>/`` holds the Parquet files of one write.
``<table>/_state/<version>`` names the parts that belong to the table, and the
newest version counts. A job first writes its rows as a new part and then the
state that brings the part in and takes others out: a job stopped before that
has changed nothing, and no reader ever sees half of a change. Parts that a
state no longer names stay on disk for readers of the state before; remove them
as the storage policy asks.

One job at a time may change a table.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.operators.cleaning import FLAT_COLUMNS
from trendforge.schema import FLAT_EVENT_SCHEMA


@dataclass(frozen=True)
class TableState:
    """What an event table consists of.

    ``parts`` are folders below the table, ``raw_lines`` the log lines read for
    it, clean or not, and ``batches`` the last batch taken from each stream.
    """

    version: int = 0
    parts: tuple[str, ...] = ()
    raw_lines: int = 0
    batches: dict[str, int] = field(default_factory=dict)


def part_year(part: str) -> int:
    """The event year of the folder ``event_year=<year>/part=<id>``."""
    return int(part.split("/")[0].removeprefix("event_year="))


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_state(spark: SparkSession, table: str) -> TableState:
    """The current state; that of an empty table if nothing was ever stored."""
    path, files = _file_system(spark, table)
    versions = [status.getPath() for status in files.globStatus(path(table, "_state/[0-9]*")) or ()]
    if not versions:
        return TableState()
    stream = files.open(max(versions, key=lambda version: int(version.getName())))
    try:
        stored = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return TableState(**stored | {"parts": tuple(stored["parts"])})


def commit_state(spark: SparkSession, table: str, state: TableState, **changes) -> TableState:
    """Make ``state`` with ``changes`` the table's new state, in one step."""
    after = replace(state, version=state.version + 1, **changes)
    path, files = _file_system(spark, table)
    target, draft = path(table, f"_state/{after.version}"), path(table, f"_state/draft-{uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(asdict(after)).encode()))
    finally:
        stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another job changed the event table {table} meanwhile")
    return after


def write_part(events: DataFrame, table: str) -> tuple[str, ...]:
    """Write ``events`` below ``table`` without making them part of it; return their folders, one a year."""
    part, spark = uuid4().hex, events.sparkSession
    named = events.select(*FLAT_COLUMNS, F.lit(part).alias("part"))
    named.write.mode("append").partitionBy("event_year", "part").parquet(table)
    path, files = _file_system(spark, table)
    written = files.globStatus(path(table, f"event_year=*/part={part}")) or ()
    return tuple(sorted(f"{status.getPath().getParent().getName()}/part={part}" for status in written))


def read_parts(spark: SparkSession, table: str, parts: Iterable[str]) -> DataFrame:
    """The events of some parts of ``table``."""
    folders = [f"{table.rstrip('/')}/{part}" for part in parts]
    if not folders:
        return spark.createDataFrame([], FLAT_EVENT_SCHEMA).select(*FLAT_COLUMNS)
    return spark.read.schema(FLAT_EVENT_SCHEMA).option("basePath", table).parquet(*folders).select(*FLAT_COLUMNS)


def read_event_table(spark: SparkSession, table: str, years: range | None = None) -> DataFrame:
    """The events of the table as it is now; folders of other ``years`` are not read."""
    parts = table_state(spark, table).parts
    return read_parts(spark, table, [part for part in parts if years is None or part_year(part) in years])
