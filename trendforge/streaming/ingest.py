"""Structured Streaming over landed hourly archive files.

The file source picks up each newly landed archive (a gzip JSON file, or a
folder of parts named like one) in modification-time order, i.e. arrival
order, ``files_per_trigger`` at a time. A gzip file is read by one task, so a
batch takes many files to keep a cluster busy. The source's checkpoint records which files
were taken, so a rerun takes nothing twice and a restart after a stop
resumes where it left off. Each job runs with ``availableNow``: it drains
what has landed and stops, which suits a scheduler that starts it hourly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforge.operators import cleaning as cl
from trendforge.operators.shared import dense_rank_cut
from trendforge.schema import RAW_EVENT_SCHEMA, RESULT_SCHEMAS
from trendforge.sources.event_table import commit_state, read_event_table, table_state, write_part
from trendforge.sources.events import archive_name
from trendforge.sources.results import read_result, write_table

#: Most archives that one micro-batch takes.
FILES_PER_TRIGGER = 1000
_LANDED_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField("corrupt_record", T.StringType())])


def landed_events(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of raw events from the archives landing in ``landing_dir``.

    Read with the declared schema in ``PERMISSIVE`` mode: a line that does
    not parse becomes an all-null row kept in ``corrupt_record``.
    ``source_file`` names the archive each line came from.
    """
    raw = (
        spark.readStream.schema(_LANDED_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("maxFilesPerTrigger", files_per_trigger)
        .json(f"{landing_dir.rstrip('/')}/*")
    )
    return raw.withColumn("source_file", archive_name(F.col("_metadata.file_path")))


@contextmanager
def _file_per_task(spark: SparkSession) -> Iterator[None]:
    """Let every scan task take one file: opening a second one counts as a full task."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    apart: bool = False,
) -> DataFrame:
    """Append each landed file's flattened, clean events to a table, exactly once.

    The table is parquet partitioned by ``event_year`` (``sources.event_table``).
    Its state takes in a batch's rows, its raw line count and its number in one
    step, so a batch that is repeated after a stop changes nothing; together with
    the source's checkpoint every file lands once. Lines delivered twice stay
    twice. The returned frame reads the table.

    A batch may store the events of several landed files in one file. ``apart``
    gives each landed file its own, one a year, as if it were taken alone.
    """
    stream = uuid5(NAMESPACE_URL, checkpoint).hex

    def append(batch: DataFrame, number: int) -> None:
        state = table_state(spark, table_path)
        if number <= state.batches.get(stream, -1):
            return
        lines = Observation()
        flat = cl.flatten_events(batch).observe(lines, F.count(F.lit(1)).alias("raw"))
        parts = write_part(cl.clean_events(flat), table_path)
        commit_state(
            spark,
            table_path,
            state,
            parts=state.parts + parts,
            raw_lines=state.raw_lines + int(lines.get["raw"]),
            batches=state.batches | {stream: number},
        )

    with _file_per_task(spark) if apart else nullcontext():
        query = (
            landed_events(spark, landing_dir, files_per_trigger)
            .writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return read_event_table(spark, table_path)


def _run_complete(aggregated: DataFrame, checkpoint: str, store) -> None:
    query = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _epoch: store(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def running_cleaning_audit(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the cleaning audit current as files land; return the stored audit.

    The raw and clean counts are streaming state in the checkpoint, so a
    restart neither loses nor repeats a line. After each micro-batch the full
    audit replaces the stored one (complete output), which makes a replayed
    batch harmless.
    """
    flat = cl.flatten_events(landed_events(spark, landing_dir, files_per_trigger))
    counts = flat.groupBy().agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(cl.is_clean()).alias("clean_records"),
    )
    _run_complete(
        counts, checkpoint, lambda batch: write_table(cl.audit_from_counts(batch), table_path, fmt="parquet")
    )
    stored = read_result(spark, table_path, RESULT_SCHEMAS["cleaning_audit"], fmt="parquet")
    if stored.isEmpty():
        # No file has landed yet: the audit of an empty log.
        zero = spark.createDataFrame([(0, 0)], "raw_records bigint, clean_records bigint")
        return cl.audit_from_counts(zero)
    return stored


def running_language_popularity(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    max_rank: int = 20,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain yearly language ranks as files land; return the stored ranking.

    The per-(year, language) counts are streaming state with no watermark,
    so a line arriving late for an old year still counts in that year; the
    state is one row per year and language, bounded however long the stream
    runs. Each micro-batch ranks the complete counts and replaces the
    stored table.
    """
    clean = cl.clean_events(cl.flatten_events(landed_events(spark, landing_dir, files_per_trigger)))
    counts = cl.yearly_counts(clean, "language")

    def store(batch: DataFrame) -> None:
        ranked = dense_rank_cut(batch, ["year"], "event_count", max_rank)
        write_table(ranked.select("year", "language", "event_count", "rank"), table_path, fmt="parquet")

    _run_complete(counts, checkpoint, store)
    return read_result(spark, table_path, RESULT_SCHEMAS["language_popularity"], fmt="parquet")
