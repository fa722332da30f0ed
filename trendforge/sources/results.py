"""Storing result tables and loading them back by their declared columns."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Names at the top of a folder that Spark writes a table to: its marks, the part
# files with their checksums, and the folders of partition values.
_WRITTEN_BY_SPARK = re.compile(r"_SUCCESS|_temporary|\._SUCCESS\.crc|\.?part-\d{5}-.*|\.spark-staging-.*|[^=/]+=[^/]*")


def write_table(df: DataFrame, path: str, fmt: str = "json", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing a result a previous run stored there.

    JSON Lines keep null fields as explicit nulls (``ignoreNullFields=false``)
    so that every stored object has every column. The write is distributed:
    each task writes its own part file and no row passes through the driver.
    Only a folder that holds nothing but what such a write leaves, finished or
    interrupted, is replaced; any other existing path is refused, so a mistyped
    path never wipes unrelated files.
    """
    _check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported result format {fmt!r}")


def _check_replaceable(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return
    if fs.isFile(target):
        raise ValueError(f"refusing to replace the file {path}: results are written as folders")
    foreign = [
        name
        for name in (child.getPath().getName() for child in fs.listStatus(target))
        if not _WRITTEN_BY_SPARK.fullmatch(name)
    ]
    if foreign:
        raise ValueError(f"refusing to replace {path}: it is not a stored result, it holds {foreign[0]}")


def read_result(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json", multiline: bool = False
) -> DataFrame:
    """Load a stored result with its declared schema.

    Nothing is inferred: a field absent from a stored object reads as null.
    A path that was never written gives an empty table with the same columns
    instead of an error, so a report over a missing result is simply empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    try:
        if fmt == "json":
            return reader.option("multiLine", str(multiline).lower()).json(path)
        if fmt == "parquet":
            return reader.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
    raise ValueError(f"unsupported result format {fmt!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _is_missing_path(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)
