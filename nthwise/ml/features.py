"""Spark ML stages that extract classifier features from text and numeric columns."""

from __future__ import annotations

import math
from typing import Self

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasNumFeatures,
    HasOutputCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.numbers import as_double, is_finite
from nthwise.functions.text import tokenize
from nthwise.operators.cells import (
    cell_count_bound,
    column_name,
    column_values,
    finite_values,
)
from nthwise.operators.percentiles import MEDIAN, summarize

DEFAULT_HASH_WIDTH = 1 << 18


class _OutputColMixin(HasOutputCol):
    def setOutputCol(self, value: str) -> Self:
        return self._set(outputCol=value)


class _InputColMixin(HasInputCol):
    def setInputCol(self, value: str) -> Self:
        return self._set(inputCol=value)


class _InputColsMixin(HasInputCols):
    def setInputCols(self, value: list[str]) -> Self:
        return self._set(inputCols=value)


class TextTokenizer(
    Transformer,
    _InputColMixin,
    _OutputColMixin,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Transformer that splits text into lowercase tokens; see :func:`nthwise.functions.text.tokenize`."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), tokenize(F.col(self.getInputCol()))
        )


class TermHasher(
    Transformer,
    _InputColMixin,
    _OutputColMixin,
    HasNumFeatures,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Null-safe ``HashingTF`` wrapper that adds a sparse term frequency vector, or null for null input."""

    binary = Param(
        Params._dummy(),
        "binary",
        "give 1 instead of the count",
        TypeConverters.toBoolean,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        numFeatures: int = DEFAULT_HASH_WIDTH,
        binary: bool = False,
    ):
        super().__init__()
        self._setDefault(numFeatures=DEFAULT_HASH_WIDTH, binary=False)
        self._set(**self._input_kwargs)

    def getBinary(self) -> bool:
        return self.getOrDefault("binary")

    def setBinary(self, value: bool) -> Self:
        return self._set(binary=value)

    def setNumFeatures(self, value: int) -> Self:
        return self._set(numFeatures=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        width = require_positive("numFeatures", self.getNumFeatures())
        binary = self.getBinary()
        hasher = HashingTF(
            inputCol="_terms", outputCol="_hashed", numFeatures=width, binary=binary
        )
        tokens = F.col(self.getInputCol())
        hashed_df = hasher.transform(
            dataset.withColumn("_terms", F.coalesce(tokens, F.array()))
        )
        vectors = F.when(tokens.isNotNull(), F.col("_hashed"))
        return hashed_df.withColumn(self.getOutputCol(), vectors).drop(
            "_terms", "_hashed"
        )


class MedianBinarizer(
    Estimator,
    _InputColsMixin,
    _OutputColMixin,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that uses the exact median of each input column's finite values as its binarization threshold."""

    @keyword_only
    def __init__(
        self, *, inputCols: list[str] | None = None, outputCol: str | None = None
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianBinarizerModel:
        columns = self.getInputCols()
        values_df = finite_values(column_values(dataset, columns))
        summary = summarize(
            values_df, ["col_index"], MEDIAN, size=cell_count_bound(dataset, columns)
        )
        medians = dict(summary.select(column_name(dataset), "median").collect())
        thresholds = [medians.get(name, math.inf) for name in columns]
        return self._copyValues(MedianBinarizerModel(medians=thresholds))


class MedianBinarizerModel(
    Model,
    _InputColsMixin,
    _OutputColMixin,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Model that adds an array with one feature per input column: 1 if finite and above the median, otherwise 0."""

    medians = Param(
        Params._dummy(),
        "medians",
        "one per input column; infinite if it had no values",
        TypeConverters.toListFloat,
    )

    @keyword_only
    def __init__(self, *, medians: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = []
        for name, median in zip(
            self.getInputCols(), self.getOrDefault("medians"), strict=True
        ):
            value = as_double(F.col(name), dataset.schema[name].dataType)
            features.append(
                F.when(is_finite(value) & (value > median), 1.0).otherwise(0.0)
            )
        return dataset.withColumn(self.getOutputCol(), F.array(*features))
