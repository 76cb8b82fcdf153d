"""Folders for intermediate results, on storage that every machine of the cluster reaches."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made the Spark context's checkpoint folder too.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor reaches; it is
    read from the session and a missing setting is an error. Only a local master (one
    machine, so its disk is shared by every task) gets a fresh temporary folder when unset.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        base = tempfile.mkdtemp(prefix="barstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's outputs under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
