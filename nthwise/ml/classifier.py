"""Bernoulli naive Bayes as a Spark ML estimator and model."""

from __future__ import annotations

import json
import math
from typing import Self

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.ml.bayes import COUNTS_SCHEMA, BayesCounts
from nthwise.ml.examples import (
    as_examples,
    example_status,
    resolve_features,
    infer_width,
    invalidate_labels_above,
    with_active_features,
)
from nthwise.ml.scoring import best_class, with_scores
from nthwise.sources.files import Location

# The raw prediction vector has an entry for every label up to the maximum, so an outlier label should fail the fit.
DEFAULT_MAX_LABEL = 99

_METADATA_FILE = "metadata/part-00000"


class _BernoulliNBParams(
    HasFeaturesCol, HasLabelCol, HasPredictionCol, HasRawPredictionCol, HasHandleInvalid
):
    scoreCol = Param(
        Params._dummy(),
        "scoreCol",
        "column for the winning class's score",
        TypeConverters.toString,
    )
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "count added to both outcomes of a feature",
        TypeConverters.toFloat,
    )
    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "feature width; inferred if unset",
        TypeConverters.toInt,
    )
    maxLabel = Param(
        Params._dummy(), "maxLabel", "highest valid label", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            scoreCol="score",
            smoothing=1.0,
            handleInvalid="error",
            maxLabel=DEFAULT_MAX_LABEL,
        )

    def getScoreCol(self) -> str:
        return self.getOrDefault("scoreCol")

    def getSmoothing(self) -> float:
        return self.getOrDefault("smoothing")

    def getNumFeatures(self) -> int:
        return self.getOrDefault("numFeatures")

    def getMaxLabel(self) -> int:
        return self.getOrDefault("maxLabel")

    def setFeaturesCol(self, value: str) -> Self:
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def setScoreCol(self, value: str) -> Self:
        return self._set(scoreCol=value)

    def setRawPredictionCol(self, value: str) -> Self:
        return self._set(rawPredictionCol=value)

    def setHandleInvalid(self, value: str) -> Self:
        return self._set(handleInvalid=value)

    def _checked(self, dataset: DataFrame, error_reason: Column) -> DataFrame:
        """Add a row-level assertion that ``error_reason`` is null, unless ``handleInvalid`` is ``"skip"``."""
        if self.getHandleInvalid() not in ("error", "skip"):
            raise ValueError(
                f"handleInvalid must be 'error' or 'skip', got {self.getHandleInvalid()!r}"
            )
        if self.getHandleInvalid() == "skip":
            return dataset
        message = F.format_string(
            "invalid example (%s); handleInvalid='skip' passes over such rows",
            error_reason,
        )
        return dataset.filter(F.assert_true(error_reason.isNull(), message).isNull())


class BernoulliNB(
    Estimator, _BernoulliNBParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Bernoulli naive Bayes estimator for binary features stored as arrays, sparse structs or vectors.

    Labels must be whole numbers from 0 to ``maxLabel``. Invalid rows fail the job by default. With
    ``handleInvalid="skip"``, rows with invalid features or a missing or invalid label are excluded from
    training, and rows with invalid features get null predictions. Labels are never reindexed, and a class
    with no training rows is never predicted.
    """

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        scoreCol: str = "score",
        rawPredictionCol: str = "rawPrediction",
        numFeatures: int | None = None,
        smoothing: float = 1.0,
        handleInvalid: str = "error",
        maxLabel: int = DEFAULT_MAX_LABEL,
    ):
        super().__init__()
        self._set(
            **{
                name: value
                for name, value in self._input_kwargs.items()
                if value is not None
            }
        )

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def setNumFeatures(self, value: int) -> Self:
        return self._set(numFeatures=value)

    def setSmoothing(self, value: float) -> Self:
        return self._set(smoothing=value)

    def setMaxLabel(self, value: int) -> Self:
        return self._set(maxLabel=value)

    def _fit(self, dataset: DataFrame) -> BernoulliNBModel:
        features = self.getFeaturesCol()
        label = self.getLabelCol()
        max_label = self.getMaxLabel()
        width = (
            self.getNumFeatures()
            if self.isSet("numFeatures")
            else infer_width(dataset, features)
        )
        status = example_status(dataset, width, features, label, max_label=max_label)
        examples = as_examples(
            self._checked(dataset, F.nullif(status, F.lit("ok"))),
            width,
            features,
            label,
        )
        bayes = BayesCounts.fit(
            invalidate_labels_above(examples, max_label), width, self.getSmoothing()
        )
        return self._copyValues(BernoulliNBModel(bayes))


class BernoulliNBModel(Model, _BernoulliNBParams, MLReadable, MLWritable):
    """Fitted model that adds the predicted label, its score and the raw prediction vector to a DataFrame.

    The vector holds the class scores indexed by label, with negative infinity for classes with no training
    rows. ``bayes`` exposes the model's counts, parameters and weights as DataFrames.
    """

    def __init__(self, bayes: BayesCounts):
        super().__init__()
        self.bayes = bayes
        self._set(numFeatures=bayes.width, smoothing=bayes.smoothing)

    @property
    def numClasses(self) -> int:
        """The highest training label plus 1."""
        return int(self.bayes.counts.agg(F.max("label")).first()[0]) + 1

    @property
    def pi(self) -> DataFrame:
        """The ``label`` and ``log_prior`` of each trained class."""
        return self.bayes.priors().select("label", "log_prior")

    @property
    def theta(self) -> DataFrame:
        """The ``log_likelihood`` of each ``feature`` being active, for each trained ``label``."""
        return self.bayes.dense_terms().select("label", "feature", "log_likelihood")

    def without(self, examples: DataFrame) -> BernoulliNBModel:
        """Return a model refitted without the given training rows (``label`` and ``active`` columns)."""
        return self._copyValues(
            BernoulliNBModel(self.bayes.minus(examples).require_trained())
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getFeaturesCol()
        width = self.bayes.width
        validated_df = self._checked(
            dataset, resolve_features(dataset, features).defect(width)
        )
        scored_df = with_scores(
            with_active_features(validated_df, width, features, "_active"),
            self.bayes,
            "_active",
            "_scores",
        )
        output_columns = {
            self.getRawPredictionCol(): _scores_by_label(F.col("_scores")),
            self.getPredictionCol(): F.col("_best.label"),
            self.getScoreCol(): F.col("_best.score"),
        }
        predictions = scored_df.withColumn("_best", best_class(F.col("_scores")))
        return predictions.withColumns(output_columns).drop(
            "_active", "_scores", "_best"
        )


class _ModelWriter(MLWriter):
    def __init__(self, model: BernoulliNBModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model = self._model
        # Follow Spark ML's persistence layout so the model can be saved and loaded as a Pipeline stage.
        metadata = {
            "class": f"{type(model).__module__}.{type(model).__name__}",
            "uid": model.uid,
            "sparkVersion": self.sparkSession.version,
            "paramMap": {
                param.name: value for param, value in model.extractParamMap().items()
            },
            "defaultParamMap": {},
            "numClasses": model.numClasses,
            "numFeatures": model.bayes.width,
        }
        model.bayes.counts.write.parquet(f"{path}/data")
        Location(self.sparkSession, f"{path}/{_METADATA_FILE}").write_text(
            json.dumps(metadata)
        )


class _ModelReader(MLReader):
    def load(self, path: str) -> BernoulliNBModel:
        metadata = json.loads(
            Location(self.sparkSession, f"{path}/{_METADATA_FILE}").read_text()
        )
        counts = self.sparkSession.read.schema(COUNTS_SCHEMA).parquet(f"{path}/data")
        model = BernoulliNBModel(
            BayesCounts(
                counts, metadata["numFeatures"], metadata["paramMap"]["smoothing"]
            )
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


def _scores_by_label(scores: Column) -> Column:
    score_map = F.map_from_entries(scores)
    labels = F.sequence(F.lit(0), F.array_max(scores["label"]).cast("int")).cast(
        "array<double>"
    )
    dense_scores = F.transform(
        labels,
        lambda label: F.coalesce(F.try_element_at(score_map, label), F.lit(-math.inf)),
    )
    return F.when(F.array_size(scores) > 0, array_to_vector(dense_scores))
