"""Plain Parquet tables that jobs replace as a whole."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has just made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextlib.contextmanager
def unsorted_folders(spark: SparkSession, folders: int) -> Iterator[None]:
    """Partitioned writes within keep up to ``folders`` files open in each task, instead of sorting its rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders + 1)  # at this number of open files a task begins to sort
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``; any reader can open the result.

    The rows are computed into a folder beside the table first and copied from
    there, so a computation that fails never touches the old table, and ``df``
    may read the table that it replaces.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}-staging-{uuid.uuid4().hex}"
    try:
        df.write.parquet(staging)
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    finally:
        remove_own(spark, staging)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table; ``FileNotFoundError`` if no write to it has finished yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no table at {path}") from missing


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``."""
    try:
        read_stored(spark, path)
    except FileNotFoundError:
        return False
    return True
