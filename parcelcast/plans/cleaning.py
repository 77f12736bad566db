"""The cleaning job: raw sale records to the cleaned Parquet table.

Steps, in order: remove spaces from column names (refusing collisions), add
the house age at the process date, keep rows whose garage and basement fields
are all present, and replace the cleaned table in full. Repeated rows and
corrected versions are kept as delivered; no value is trimmed or recased.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.columns import (
    age_at_date,
    normalize_column_names,
    parse_process_date,
    require_non_null,
)
from parcelcast.plans import recipe
from parcelcast.plans.catalog import read_table, shared_dir
from parcelcast.sources.stored import replace_table


def prepare_sales(df: DataFrame, process_date: str | _dt.date) -> DataFrame:
    """Names without spaces and ``Age`` appended, before any row is dropped."""
    parse_process_date(process_date)
    named = normalize_column_names(df)
    return age_at_date(named, recipe.YEAR_BUILT, process_date, recipe.AGE)


def complete_row() -> Column:
    """True when the garage and basement fields the cleaning job requires are all present."""
    cond = F.lit(True)
    for c in recipe.REQUIRED_NON_NULL:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_sales(df: DataFrame, process_date: str | _dt.date) -> DataFrame:
    """Cleaned rows with ``Age`` appended; a malformed process date raises first."""
    return require_non_null(prepare_sales(df, process_date), recipe.REQUIRED_NON_NULL)


def preprocess_job(
    spark: SparkSession, raw: DataFrame, cleaned_path: str, process_date: str | _dt.date
) -> DataFrame:
    """Clean ``raw`` and replace the Parquet table at ``cleaned_path``; returns it read back.

    A run that fails while it computes leaves the old table in place, and a
    second run leaves exactly one copy of each cleaned row.
    """
    replace_table(clean_sales(raw, process_date), cleaned_path)
    return spark.read.parquet(cleaned_path)


def environment_root(spark: SparkSession, tables_dir: str) -> str:
    """Per-input storage root below the shared folder, stable across runs."""
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/parcelcast/{digest}"


def cleaned_table_path(root: str, environment: str) -> str:
    return f"{root}/{environment}/cleaned/house_sales"


def preprocess_sales(
    spark: SparkSession,
    tables_dir: str,
    environment: str = "dev",
    process_date: str = recipe.DEFAULT_PROCESS_DATE,
) -> DataFrame:
    """Clean the delivered sale records and replace the environment's cleaned table."""
    parse_process_date(process_date)
    raw = read_table(spark, tables_dir, "house_sales")
    path = cleaned_table_path(environment_root(spark, tables_dir), environment)
    return preprocess_job(spark, raw, path, process_date)
