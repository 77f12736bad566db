"""The shared folder for intermediate tables, and checkpoints in it."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


# Temporary folders of local applications that name no shared one, by application id.
_local_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, saved models and run records below it. In
    local mode an unset setting is filled with a fresh temporary folder; on a
    cluster an unset setting is an error, because a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if context.applicationId not in _local_folders:
        _local_folders[context.applicationId] = tempfile.mkdtemp(prefix="parcelcast-")
    folder = _local_folders[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return the written rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "rdd"))
    return df.checkpoint()
