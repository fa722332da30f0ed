"""Cutting lineage at tables that several later steps read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from trendforge.plans.workspace import job_dir, shared_dir


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder.

    Later steps, and tasks repeated after an executor was lost, read the stored
    rows. Spark removes them when the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the shared folder.

    For wide rows: later steps read only the columns they use. The files stay
    until that folder is cleared.
    """
    path = job_dir(df.sparkSession, "corpus", uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
