"""Error metrics computed as one distributed aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error(label: str, prediction: str) -> Column:
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    return diff * diff


def rmse_row(df: DataFrame, label: str, prediction: str) -> tuple[int, float]:
    """``(n, rmse)`` over all rows of ``df``, in one pass.

    An empty input raises ``ValueError``, and so does a null label or
    prediction, naming the column.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(label).alias("n_label"),
        F.count(prediction).alias("n_prediction"),
        F.sqrt(F.avg(squared_error(label, prediction))).alias("rmse"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("cannot compute RMSE of an empty table")
    if row["n_label"] != row["n"]:
        raise ValueError(f"column {label!r} holds {row['n'] - row['n_label']} null value(s)")
    if row["n_prediction"] != row["n"]:
        raise ValueError(
            f"column {prediction!r} holds {row['n'] - row['n_prediction']} null value(s)"
        )
    return int(row["n"]), float(row["rmse"])


def rmse_by(df: DataFrame, label: str, prediction: str, by: list[str]) -> DataFrame:
    """Per-group ``n``, ``rmse`` and mean residual (label minus prediction)."""
    residual = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.avg(residual).alias("mean_residual"),
    )
