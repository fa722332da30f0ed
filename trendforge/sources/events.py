"""Scans of the raw event log, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforge.schema import ACTIVITY_LOG_SCHEMA, RAW_EVENT_SCHEMA, TABLE_SCHEMAS

# Hourly archive names: YYYY-MM-DD-H.json.gz, the hour not zero-padded.
ARCHIVE_NAME_PATTERN = r"^\d{4}-\d{2}-\d{2}-\d{1,2}\.json(\.gz)?$"


def archive_name(path: Column) -> Column:
    """The archive file a path belongs to.

    A landed archive is either one file (``.../2024-04-30-0.json.gz``) or a
    folder of parts with that name; either way the archive name is returned.
    Paths that follow no archive naming give their last path element. Only
    the last two path elements are tested, with an anchored pattern, since
    this runs for every scanned row.
    """
    file_name = F.substring_index(path, "/", -1)
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return (
        F.when(file_name.rlike(ARCHIVE_NAME_PATTERN), file_name)
        .when(parent.rlike(ARCHIVE_NAME_PATTERN), parent)
        .otherwise(file_name)
    )


def read_events(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "json",
    schema: T.StructType | None = RAW_EVENT_SCHEMA,
) -> DataFrame:
    """Scan raw events with the declared nested schema, never inferred by default.

    JSON Lines are read in ``PERMISSIVE`` mode: a line that does not parse
    becomes a row whose fields are all null, with the line kept in
    ``corrupt_record``. ``source_file`` names the archive each line came
    from. ``fmt="parquet"`` reads a landed log table that already carries
    those two columns. ``schema=None`` infers the JSON schema instead, which
    costs an extra pass over the data and leaves event times as text.
    """
    if fmt == "parquet":
        return spark.read.schema(ACTIVITY_LOG_SCHEMA).parquet(*_as_list(path))
    if fmt != "json":
        raise ValueError(f"unsupported event format {fmt!r}")
    reader = (
        spark.read.option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
    )
    if schema is not None:
        if "corrupt_record" not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField("corrupt_record", T.StringType())])
        reader = reader.schema(schema)
    raw = reader.json(_as_list(path))
    if "corrupt_record" not in raw.columns:
        raw = raw.withColumn("corrupt_record", F.lit(None).cast("string"))
    return raw.withColumn("source_file", archive_name(F.col("_metadata.file_path")))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _as_list(path: str | list[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)
