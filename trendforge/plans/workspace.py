"""Where jobs keep the tables they write between steps.

Intermediate tables and streaming checkpoints must live in storage every
executor can reach, so a lost executor's work can be recomputed or resumed.
That folder is the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``); jobs write below it. Only when a
session has none, as in a local trial, is a fresh temporary folder made and
set as the checkpoint directory; a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without one gets a fresh temporary folder (set
    as its checkpoint directory); on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    local = tempfile.mkdtemp(prefix="trendforge-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables below the shared folder."""
    return "/".join([shared_dir(spark), "trendforge", *parts])
