"""Jobs that evaluate and tune the classifier on held-out examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.functions.times import utc_day
from nthwise.jobs.inputs import (
    MARKER_WIDTH,
    TRAIT_WIDTH,
    load_marker_examples,
    load_trait_examples,
)
from nthwise.ml import evaluation, tuning
from nthwise.ml.bayes import BayesCounts, count_features
from nthwise.plans.workspace import materialize


def nb_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Cross-validate on the trait sheets and return each fold's confusion matrix of care classes."""
    return evaluation.cross_validate(
        load_trait_examples(spark, data_dir), "sheet_id", TRAIT_WIDTH, folds=folds
    )


def nb_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining by scoring each day's trait sheets with a model trained on earlier days."""
    examples = load_trait_examples(spark, data_dir).withColumn(
        "day", utc_day(F.col("received_at"))
    )
    return evaluation.backtest_by_day(examples, "day", TRAIT_WIDTH)


def nb_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC of each care class."""
    train_df, test_df = evaluation.train_test_split(
        load_trait_examples(spark, data_dir), "sheet_id"
    )
    return evaluation.class_auc(
        test_df, BayesCounts(materialize(count_features(train_df)), TRAIT_WIDTH)
    )


def nb_confidence_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess calibration by comparing held-out accuracy with mean confidence in each confidence decile."""
    train_df, test_df = evaluation.train_test_split(
        load_trait_examples(spark, data_dir), "sheet_id"
    )
    deciles = evaluation.confidence_tiles(
        test_df, "sheet_id", BayesCounts.fit(train_df, TRAIT_WIDTH), tiles=10
    )
    return deciles.withColumnRenamed("tile", "decile")


def nb_forward_selection(
    spark: SparkSession, data_dir: str, *, steps: int = 8
) -> DataFrame:
    """Run greedy forward feature selection, adding the best-performing trait at each step."""
    train_df, test_df = evaluation.train_test_split(
        load_trait_examples(spark, data_dir), "sheet_id"
    )
    return tuning.select_features(train_df, test_df, TRAIT_WIDTH, steps)


def nb_smoothing_search(
    spark: SparkSession,
    data_dir: str,
    *,
    strengths: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Evaluate the held-out accuracy of each smoothing strength on the marker panels."""
    train_df, test_df = evaluation.train_test_split(
        load_marker_examples(spark, data_dir), "panel_id"
    )
    return tuning.search_smoothing(train_df, test_df, MARKER_WIDTH, strengths)
