"""Delivered CSV files: read with a header, a declared or inferred schema, then validate.

Writer and reader share one set of options so that values survive a round
trip exactly: nulls as empty fields, empty strings as quoted ``""``, quotes
doubled inside quoted text, leading and trailing white space kept, and
timestamps with microseconds and offset.
"""

from __future__ import annotations

import csv
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelcast.operators.quality import require_columns

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_MARKER = "\u0000"

# Options used on both sides of a round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as CSV files with a header line, one file per partition."""
    df.write.mode(mode).options(**{**CSV_OPTIONS, **(options or {})}).csv(path)


def _headers(spark: SparkSession, path: str, encoding: str) -> list[tuple[str, str]]:
    """The first line of every file with content, all read in one job."""
    lines = spark.read.option("encoding", encoding).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # Only the task with the beginning of a file has rows of it here, in file order.
    firsts = lines.where("start = 0").groupBy("file").agg(F.first("value").alias("line"))
    return [(r["file"], r["line"].removeprefix("\ufeff")) for r in firsts.collect()]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    required: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header; a declared ``schema`` skips the inference scan.

    Column names come from the header unchanged. With a schema, each file's
    header is read first and columns are taken by name, so files may order
    them differently; a column that a file lacks is null there. Without one,
    types are inferred (one extra pass), so digit-only text comes back as a
    number. A missing ``required`` column raises ``ValueError`` naming it.

    Large files are split over many tasks. Files whose quoted text holds line
    breaks can't be split; read those with the option ``multiLine``.
    """
    opts = {**CSV_OPTIONS, **(options or {})}
    # An unquoted empty field is null and a quoted "" is the empty string. The
    # parser reports the first as the null marker and the second as
    # ``emptyValue``; a marker that never occurs in data keeps the two apart.
    opts["nullValue"] = NULL_MARKER
    opts["emptyValue"] = ""
    reader = spark.read.options(**opts)
    if schema is None:
        return require_columns(reader.option("inferSchema", "true").csv(path), required)
    declared = spark.createDataFrame([], schema).schema
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, line in _headers(spark, path, opts["encoding"]):
        header = next(csv.reader([line], delimiter=opts.get("sep", ","), quotechar=opts["quote"]))
        by_header.setdefault(tuple(header), []).append(file)
    parts = []
    for header, files in by_header.items():
        types = {f.name: f.dataType for f in declared}
        own = StructType([StructField(name, types.get(name, StringType())) for name in header])
        part = require_columns(reader.schema(own).csv(files), required)
        parts.append(part.select(*[
            F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in declared
        ]))
    empty = spark.createDataFrame([], declared)
    return functools.reduce(DataFrame.unionByName, parts) if parts else require_columns(empty, required)
