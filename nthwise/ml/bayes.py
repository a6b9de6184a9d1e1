"""The Bernoulli naive Bayes model: a table of counts, and the formulas that turn it into scores.

With ``N`` training rows, ``K`` their highest label plus 1, ``c`` rows in a class and ``m`` of those
setting a feature, the feature's probability is ``p = (m + a) / (c + 2a)`` for the smoothing ``a``. A class
scores ``ln(c / (N + K))`` plus, over all features, ``ln(p)`` if set and ``ln(1 - p)`` if not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.ml.examples import filter_labelled
from nthwise.plans.workspace import materialize

# In counts, the feature that every row of a class sets; in terms, the stand-in for its unseen features.
CLASS_TOTAL_FEATURE = -1

COUNTS_SCHEMA = "label double, feature int, n bigint"


def count_features(examples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``label`` and ``feature``, the ``n`` labelled examples that set it, from one pass."""
    feature = F.explode(F.array_append("active", CLASS_TOTAL_FEATURE)).alias("feature")
    pairs = filter_labelled(examples).select(*keys, "label", feature)
    return pairs.groupBy(*keys, "label", "feature").agg(F.count("*").alias("n"))


def merge_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge rows of counts. The counts of two training sets add up to the counts of their union."""
    return counts.groupBy(*keys, "label", "feature").agg(F.sum("n").alias("n"))


@dataclass(frozen=True, eq=False)
class BayesCounts:
    """One model, or one per value of ``keys``, as the counts of the class and feature pairs that were seen.

    ``width`` and ``smoothing`` are numbers, or columns over ``keys`` if they differ between the models.
    """

    counts: DataFrame
    width: int | Column
    smoothing: float | Column = 1.0
    keys: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, examples: DataFrame, width: int, smoothing: float = 1.0
    ) -> BayesCounts:
        """Train on the labelled examples; refuses an empty training set. The model lasts as long as the session."""
        if not smoothing > 0:
            raise ValueError(f"smoothing must be above 0, got {smoothing!r}")
        return cls(
            materialize(count_features(examples), lasting=True), width, smoothing
        ).require_trained()

    def plus(self, examples: DataFrame) -> BayesCounts:
        """The model after also training on more examples, without rereading earlier ones."""
        combined = self.counts.unionByName(count_features(examples, self.keys))
        return replace(
            self, counts=materialize(merge_counts(combined, self.keys), lasting=True)
        )

    def minus(self, examples: DataFrame) -> BayesCounts:
        """The model as if it had not been trained on these of its examples, without rereading the others."""
        combined = self.counts.unionByName(
            count_features(examples, self.keys).withColumn("n", -F.col("n"))
        )
        return replace(
            self,
            counts=materialize(
                merge_counts(combined, self.keys).filter(F.col("n") > 0), lasting=True
            ),
        )

    @cached_property
    def size(self) -> int:
        """The number of classes, and of class and feature pairs seen, in all models."""
        return self.counts.count()

    @property
    def fits_inline(self) -> bool:
        """Whether the model is small enough to be handed to every task."""
        return self.size <= settings.MAX_INLINE_WEIGHTS.get(self.counts.sparkSession)

    def require_trained(self) -> BayesCounts:
        if self.size == 0:
            raise ValueError("the training set is empty")
        return self

    def dense(self) -> BayesCounts:
        """The same model with a count, if only 0, for every feature of every class."""
        every_feature = F.explode(F.sequence(F.lit(0), F.lit(self.width) - 1))
        zeros = self._classes().select(
            *self.keys, "label", every_feature.alias("feature"), F.lit(0).alias("n")
        )
        return replace(
            self, counts=merge_counts(self.counts.unionByName(zeros), self.keys)
        )

    def priors(self) -> DataFrame:
        """Per class with training rows: ``label``, ``class_rows``, ``log_prior``. The priors sum to ``N / (N + K)``."""
        all_classes = Window.partitionBy(*self.keys, "feature")
        log_prior = F.ln(
            F.col("n")
            / (F.sum("n").over(all_classes) + F.max("label").over(all_classes) + 1)
        )
        return self._classes().select(
            *self.keys,
            "label",
            F.col("n").alias("class_rows"),
            log_prior.alias("log_prior"),
        )

    def terms(self) -> DataFrame:
        """The model's numbers, per class and counted feature, and under ``WHOLE_CLASS`` for any other feature.

        Besides the priors there are ``set_rows``, ``log_likelihood`` (``ln p``), ``log_absent``
        (``ln(1 - p)``) and the linear form: a class scores its ``intercept`` plus the ``weight`` of each
        set feature. The intercept is the log prior plus ``absent_sum``, all features' ``log_absent``.
        """
        counted = F.col("feature") != CLASS_TOTAL_FEATURE
        in_class = Window.partitionBy(*self.keys, "label")
        classes = self.priors().withColumns(
            {"feature": F.lit(CLASS_TOTAL_FEATURE), "n": F.lit(0)}
        )
        rows = (
            self.counts.filter(counted)
            .unionByName(classes, allowMissingColumns=True)
            .withColumnRenamed("n", "set_rows")
            .withColumns(
                {
                    name: F.max(name).over(in_class)
                    for name in ("class_rows", "log_prior")
                }
            )
            .withColumns(self._logarithms())
        )

        uncounted = F.lit(self.width) - F.count_if(counted).over(in_class)
        rows = rows.withColumn("_features", F.when(counted, 1).otherwise(uncounted))
        rows = rows.withColumn(
            "absent_sum", F.sum(F.col("log_absent") * F.col("_features")).over(in_class)
        )
        return rows.withColumn(
            "intercept", F.col("absent_sum") + F.col("log_prior")
        ).drop("_features")

    def parameter_table(self, dense: bool = False) -> DataFrame:
        """``label``, ``feature``, ``class_rows``, ``set_rows``, ``log_prior`` and ``log_likelihood``.

        Lists the pairs seen and a row with feature -1 for each class's unseen ones, or with ``dense`` all pairs.
        """
        terms = self.dense_terms() if dense else self.terms()
        return terms.select(
            *self.keys,
            "label",
            "feature",
            "class_rows",
            "set_rows",
            "log_prior",
            "log_likelihood",
        )

    def weight_table(self) -> DataFrame:
        """The linear form of :meth:`terms`, for every class and feature."""
        linear_form = ["log_absent", "weight", "absent_sum", "intercept"]
        return self.dense_terms().select(*self.keys, "label", "feature", *linear_form)

    def dense_terms(self) -> DataFrame:
        """The rows of :meth:`terms` for every class and every feature, seen or not."""
        return self.dense().terms().filter(F.col("feature") != CLASS_TOTAL_FEATURE)

    def _logarithms(self) -> dict[str, Column]:
        # Written through the odds, the logarithms stay accurate for probabilities near 0 and near 1.
        odds = (F.col("set_rows") + self.smoothing) / (
            F.col("class_rows") - F.col("set_rows") + self.smoothing
        )
        return {
            "log_likelihood": -F.log1p(1 / odds),
            "log_absent": -F.log1p(odds),
            "weight": F.ln(odds),
        }

    def _classes(self) -> DataFrame:
        return self.counts.filter(F.col("feature") == CLASS_TOTAL_FEATURE)


def class_balance(examples: DataFrame) -> DataFrame:
    """``class_rows`` and ``log_prior`` for each ``label`` up to the highest; a class without rows has no prior."""
    sizes = filter_labelled(examples).groupBy("label").agg(F.count("*").alias("n"))
    listed = sizes.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("label").cast("int"), "n"))
        ).alias("sizes"),
        F.sum("n").alias("rows"),
        F.max("label").cast("int").alias("highest"),
    )
    size = F.try_element_at("sizes", F.col("label"))
    return listed.withColumn(
        "label", F.explode(F.sequence(F.lit(0), "highest"))
    ).select(
        F.col("label").cast("double"),
        F.coalesce(size, F.lit(0)).alias("class_rows"),
        F.ln(size / (F.col("rows") + F.col("highest") + 1)).alias("log_prior"),
    )
