"""Locating tables and the shared working folder of a Spark application."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources.paths import shared_dir


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Session setting: number of tasks that a table is dealt to as it is read. Unset, a table is read as stored.
READ_TASKS = "parcelcast.read.tasks"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table.

    A small table in a single row group is read by a single task. A session
    that works on such tables can set ``parcelcast.read.tasks`` to deal their
    rows round-robin to more tasks.
    """
    df = spark.read.parquet(path)
    tasks = spark.conf.get(READ_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder (see ``read_parquet``)."""
    return read_parquet(spark, table_path(tables_dir, name))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
