"""Spark ML stages for the feature pipeline that stock MLlib does not provide.

Each stage only builds Catalyst expressions in ``_transform``; no row passes
through Python. All are ``DefaultParamsWritable``, so a ``PipelineModel``
holding them saves and loads like any other.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVALID_POLICIES = ("error", "skip", "keep")


def monomials(terms: Sequence[Column], degree: int) -> list[Column]:
    """All monomials of ``terms`` up to ``degree``, without the constant term.

    Ordered by the power of the last term, then recursively over the others:
    ``[x, y]`` at degree 2 gives ``[x, x², y, x·y, y²]``, and ``[x]`` gives
    ``[x, x²]`` (the order of Spark's ``PolynomialExpansion``).
    """
    if degree < 1:
        raise ValueError("degree must be at least 1")

    def expand(cols: Sequence[Column], d: int) -> list[Column | None]:
        # None stands for the constant 1, dropped at the end.
        if not cols:
            return [None]
        out: list[Column | None] = []
        last = cols[-1]
        power: Column | None = None
        for i in range(d + 1):
            for m in expand(cols[:-1], d - i):
                if power is None:
                    out.append(m)
                else:
                    out.append(power if m is None else m * power)
            power = last if power is None else power * last
        return out

    return [m for m in expand(list(terms), degree) if m is not None]


class FillValues(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace nulls (and NaN in floating columns) with fitted per-column values."""

    values = Param(Params._dummy(), "values", "JSON object of column -> fill value",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, values: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fills: dict[str, float | int]) -> "FillValues":
        return cls(values=json.dumps(fills, sort_keys=True))

    def fills(self) -> dict[str, float | int]:
        return json.loads(self.getOrDefault(self.values))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.fills()
        out = dataset
        for name, value in fills.items():
            kind = dataset.schema[name].dataType
            if isinstance(kind, (T.FloatType, T.DoubleType)):
                missing = F.col(name).isNull() | F.isnan(name)
            else:
                missing = F.col(name).isNull()
            out = out.withColumn(
                name, F.when(missing, F.lit(value).cast(kind)).otherwise(F.col(name))
            )
        return out


class PolynomialTerms(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Expand numeric columns into an array of all monomials up to ``degree``."""

    inputCols = Param(Params._dummy(), "inputCols", "numeric input columns",
                      typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output array column",
                      typeConverter=TypeConverters.toString)
    degree = Param(Params._dummy(), "degree", "highest total degree",
                   typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None, degree=2):
        super().__init__()
        self._setDefault(degree=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]
        return dataset.withColumn(
            self.getOrDefault(self.outputCol),
            F.array(*monomials(terms, self.getOrDefault(self.degree))),
        )


def assemble_expression(
    schema: T.StructType, inputs: Sequence[str]
) -> tuple[Column, Column]:
    """The concatenated feature array and a flag that is true when any input is missing."""
    parts = []
    bad = F.lit(False)
    for name in inputs:
        kind = schema[name].dataType
        if isinstance(kind, T.ArrayType):
            arr = F.transform(F.col(name), lambda x: x.cast("double"))
            bad = bad | F.col(name).isNull() | F.exists(
                arr, lambda x: x.isNull() | F.isnan(x)
            )
            parts.append(arr)
        else:
            value = F.col(name).cast("double")
            bad = bad | value.isNull() | F.isnan(value)
            parts.append(F.array(value))
    return F.concat(*parts), bad


class ArrayAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate scalar and array columns, in list order, into ``array<double>``.

    ``handleInvalid``: ``error`` fails on any null or NaN input, ``skip`` drops
    such rows, ``keep`` turns each null into NaN. With ``vectorCol`` set, an ML
    vector copy is added for the estimators.
    """

    inputCols = Param(Params._dummy(), "inputCols", "ordered inputs",
                      typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output array column",
                      typeConverter=TypeConverters.toString)
    handleInvalid = Param(Params._dummy(), "handleInvalid", "error, skip or keep",
                          typeConverter=TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "optional vector copy",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", handleInvalid="error",
                 vectorCol=None):
        super().__init__()
        self._setDefault(outputCol="features", handleInvalid="error")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        policy = self.getOrDefault(self.handleInvalid)
        if policy not in INVALID_POLICIES:
            raise ValueError(f"handleInvalid must be one of {INVALID_POLICIES}")
        inputs = self.getOrDefault(self.inputCols)
        features, bad = assemble_expression(dataset.schema, inputs)
        out_col = self.getOrDefault(self.outputCol)
        if policy == "error":
            message = F.lit(f"null or NaN among feature inputs {inputs}; "
                            "use handleInvalid='skip' or 'keep'")
            out = dataset.withColumn(
                out_col, F.when(bad, F.raise_error(message)).otherwise(features)
            )
        elif policy == "skip":
            out = dataset.where(~bad).withColumn(out_col, features)
        else:
            out = dataset.withColumn(
                out_col, F.transform(features, lambda x: F.coalesce(x, F.lit(float("nan"))))
            )
        if self.isSet(self.vectorCol):
            out = out.withColumn(self.getOrDefault(self.vectorCol), array_to_vector(out_col))
        return out
