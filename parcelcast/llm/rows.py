"""Applying vectorised text functions to tables, and storing intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column(name: str) -> Column:
    """A column by its exact name, even if the name holds dots or blanks."""
    return F.col("`" + name.replace("`", "``") + "`")


def annotate(
    documents: DataFrame,
    start: Callable[[], Callable[[pa.Array], list]],
    fields: list[T.StructField],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, one Arrow batch at a time.

    ``start`` runs once in every task and returns a function from a batch of
    texts to one array per field. The input row (or its columns ``keep``)
    stands in the struct column ``document`` beside the new columns, so input
    columns may have any names.
    """
    kept = documents.columns if keep is None else keep
    document = F.struct(*[column(c).alias(c) for c in kept]).alias("document")
    # A text that is kept anyway travels to the task once.
    inside = kept.index(text) if text in kept and documents.schema[text].dataType == T.StringType() else None
    rows = documents.select(document, *([] if inside is not None else [column(text).cast("string").alias("text")]))
    schema = T.StructType([rows.schema["document"], *fields])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            own = batch.column(0)
            new = compute(batch.column(1) if inside is None else pc.struct_field(own, [inside]))
            yield pa.RecordBatch.from_arrays([own, *new], names)
        pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks

    return rows.mapInArrow(run, schema)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results.

    It is the one named by ``spark.checkpoint.dir``. Where that is not set, as
    in a local trial, a temporary folder takes its place; on a cluster that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written rows.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
