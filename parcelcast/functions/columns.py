"""Scalar column derivations: ages, sums, ratios, canonical labels, UTC parts.

Every function returns a Catalyst expression or a projected DataFrame, so the
work stays inside whole-stage code generation and filters still reach the scan.
"""

from __future__ import annotations

import datetime as _dt
import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_process_date(value: str | _dt.date) -> _dt.date:
    """Validate a ``YYYY-MM-DD`` process date; a malformed value raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"process date must be YYYY-MM-DD, got {value!r}")
    try:
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"process date must be YYYY-MM-DD, got {value!r}") from exc


def age_at_date(
    df: DataFrame, year_col: str, process_date: str | _dt.date, output: str = "Age"
) -> DataFrame:
    """Add ``output`` = calendar year of ``process_date`` minus ``year_col``, as a double.

    The age is negative when the year lies after the process year and null when
    the year is null. Only the year of the date matters.
    """
    year = parse_process_date(process_date).year
    return df.withColumn(output, (F.lit(year) - F.col(year_col).cast("bigint")).cast("double"))


def strip_spaces(name: str) -> str:
    """Delete every U+0020 space from a column name; all other characters stay."""
    return name.replace(" ", "")


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Return the space-free names, refusing two that become equal ignoring case."""
    seen: dict[str, str] = {}
    out = []
    for name in columns:
        new = strip_spaces(name)
        key = new.lower()
        if key in seen:
            raise ValueError(
                f"column names {seen[key]!r} and {name!r} collide as {new!r} after removing spaces"
            )
        seen[key] = name
        out.append(new)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Remove spaces from every column name in one projection, keeping positions and data."""
    return df.toDF(*normalized_names(df.columns))


def require_non_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null; NaN counts as a value and is kept."""
    cond = None
    for name in columns:
        term = F.col(name).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def sum_of(columns: Sequence[str], integral: bool = True) -> Column:
    """Exact sum of columns; integral terms are widened to 64 bits first.

    Null when any term is null; no term is treated as zero.
    """
    if not columns:
        raise ValueError("a sum needs at least one column")
    total = None
    for name in columns:
        term = F.col(name).cast("bigint") if integral else F.col(name)
        total = term if total is None else total + term
    return total


def sum_feature(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Add ``output`` holding the exact sum of ``columns``.

    Integer columns are widened to 64 bits; others keep their type, so
    fractions count.
    """
    if not columns:
        raise ValueError("a sum needs at least one column")
    whole = (T.ByteType, T.ShortType, T.IntegerType)
    terms = [
        F.col(c).cast("bigint") if isinstance(df.select(c).schema[0].dataType, whole) else F.col(c) for c in columns
    ]
    return df.withColumn(output, functools.reduce(operator.add, terms))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient as a double; null on a zero or null divisor instead of an error."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_feature(df: DataFrame, numerator: str, denominator: str, output: str) -> DataFrame:
    """Add ``output`` = ``numerator / denominator`` as a double, null on a zero divisor."""
    return df.withColumn(output, ratio(F.col(numerator), F.col(denominator)))


def interaction_feature(df: DataFrame, left: str, right: str, output: str) -> DataFrame:
    """Add the quality-plus-area term: the exact **sum** of two columns."""
    return sum_feature(df, [left, right], output)


def canonical_label(col: Column | str) -> Column:
    """Canonical spelling of a label: NFC, trimmed, inner white space collapsed, lower case.

    Labels that differ only in case, outer white space or Unicode composition
    map to one value, and applying the function twice changes nothing. It runs
    in an Arrow-batched UDF, so apply it to distinct labels (see
    ``operators.labels``) rather than to every row of a large table.
    """
    from parcelcast.functions.text import canonical_udf

    return canonical_udf(F.col(col) if isinstance(col, str) else col)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_wall_clock(spark: SparkSession, col: Column | str) -> Column:
    """Shift a timestamp so that session-zone field extraction yields its UTC fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_utc_timestamp(c, session_time_zone(spark))


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    days = F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def month_number(year: Column, month: Column) -> Column:
    """Months counted through the years, so that a difference is a number of months."""
    return year * 12 + month - 1
