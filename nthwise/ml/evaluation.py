"""Classifier evaluation on held-out examples.

Counts are additive, so all models in a cross-validation or backtest are trained in a single aggregation
pass and evaluated in a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.columns import literal_array
from nthwise.functions.numbers import fixed_point_sort_key, tile_for_position
from nthwise.ml.bayes import BayesCounts, merge_counts, count_features
from nthwise.ml.examples import filter_labelled
from nthwise.ml.scoring import probability, with_prediction, with_scores
from nthwise.operators.ordering import value_spans, with_rank_counts
from nthwise.plans.skew import broadcast_join
from nthwise.plans.workspace import materialize, pin


def assign_fold(id_column: str, folds: int) -> Column:
    """Assign each row a deterministic fold from 0 to ``folds - 1``, based only on its integer ID."""
    return F.pmod(F.col(id_column), F.lit(require_positive("folds", folds))).cast("int")


def train_test_split(
    df: DataFrame, id_column: str, folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test sets, using fold 0 as the test set."""
    is_test = assign_fold(id_column, folds) == 0
    return df.filter(~is_test), df.filter(is_test)


def count_correct(test_df: DataFrame, model: BayesCounts) -> DataFrame:
    """Count the labelled examples (``tested``) and correct predictions (``correct``) per model."""
    predictions = with_prediction(filter_labelled(test_df), model)
    return predictions.groupBy(*model.keys).agg(
        F.count("*").alias("tested"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )


def cross_validate(
    examples: DataFrame, id_column: str, width: int, *, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return confusion counts ``n`` per ``fold``, ``label`` and ``prediction``."""
    folds_df = filter_labelled(examples).withColumn(
        "fold", assign_fold(id_column, folds)
    )
    other_folds = F.explode(
        F.array_remove(literal_array(range(folds), "int"), F.col("fold"))
    )
    counts = merge_counts(
        count_features(folds_df, ["fold"]).withColumn("fold", other_folds), ["fold"]
    )
    predictions = with_prediction(
        folds_df, BayesCounts(materialize(counts), width, keys=("fold",))
    )
    return (
        predictions.filter(F.isnotnull("scores"))
        .groupBy("fold", "label", "prediction")
        .agg(F.count("*").alias("n"))
    )


def backtest_by_day(examples: DataFrame, date_column: str, width: int) -> DataFrame:
    """Run an expanding-window backtest, evaluating each date with a model trained on all earlier dates.

    Returns ``training_rows``, ``tested`` and ``correct`` per date.
    """
    daily_counts = materialize(
        count_features(examples.filter(F.isnotnull(date_column)), [date_column])
    )
    # Build an index with one row per date that has examples.
    sorted_dates = daily_counts.agg(
        F.sort_array(F.collect_set(date_column)).alias("_days")
    )
    dates = pin(
        sorted_dates.select(
            F.posexplode("_days").alias("_turn", date_column),
            (F.size("_days") - 1).alias("_last"),
        )
    )

    # Forward-fill each cumulative count from the following date through the date of its next update.
    history_window = Window.partitionBy("label", "feature").orderBy("_turn")
    cumulative_counts = broadcast_join(daily_counts, dates, [date_column]).withColumns(
        {
            "n": F.sum("n").over(history_window),
            "_until": F.coalesce(F.lead("_turn").over(history_window), "_last"),
        }
    )
    filled_counts = cumulative_counts.filter("_turn < _until").select(
        "label",
        "feature",
        "n",
        F.explode(F.sequence(F.col("_turn") + 1, "_until")).alias("_turn"),
    )
    counts = broadcast_join(filled_counts, dates, ["_turn"]).select(
        date_column, "label", "feature", "n"
    )

    models = BayesCounts(materialize(counts), width, keys=(date_column,))
    training_sizes = (
        models.priors()
        .groupBy(date_column)
        .agg(F.sum("class_rows").alias("training_rows"))
    )
    return training_sizes.join(count_correct(examples, models), date_column)


def class_auc(test_df: DataFrame, model: BayesCounts) -> DataFrame:
    """Return the exact one-vs-rest ROC ``auc`` and the ``positives`` and ``negatives`` per trained ``label``.

    AUC is the fraction of positive-negative test pairs in which the positive has the higher probability,
    compared to nine decimal places, with ties counting as half. It is computed from cumulative counts in
    sorted order, without generating the pairs.
    """
    scored_df = with_scores(filter_labelled(test_df), model).withColumnRenamed(
        "label", "truth"
    )
    is_positive = F.col("truth") == F.col("label")
    counts = (
        scored_df.select("truth", "scores", F.inline("scores"))
        .groupBy(
            "label",
            fixed_point_sort_key(probability(F.col("score"), F.col("scores"))).alias(
                "value"
            ),
        )
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    spans = value_spans(materialize(counts), ["label"], ["positives", "negatives"])
    all_class_spans = spans.unionByName(
        model.priors().select("label"), allowMissingColumns=True
    ).fillna(0)
    u_statistic = F.expr("sum(positives * (negatives_before + negatives / 2))")
    return all_class_spans.groupBy("label").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def confidence_tiles(
    test_df: DataFrame, id_column: str, model: BayesCounts, *, tiles: int = 10
) -> DataFrame:
    """Group predictions into equal-frequency bins by ascending confidence.

    Returns ``n``, ``correct`` and ``mean_confidence`` per ``tile``. Confidence is the probability of the
    predicted class. Rows are ordered by confidence to nine decimal places, then by unique ID.
    """
    predictions = with_prediction(filter_labelled(test_df), model)
    confidence_df = predictions.withColumn(
        "confidence", probability(F.col("score"), F.col("scores"))
    ).select(
        F.struct(
            fixed_point_sort_key(F.col("confidence")).alias("confidence"), id_column
        ).alias("value"),
        "confidence",
        (F.col("prediction") == F.col("label")).alias("right"),
    )
    tile = tile_for_position(
        F.col("n_before") + 1, F.col("n_total"), require_positive("tiles", tiles)
    )
    by_tile = with_rank_counts(materialize(confidence_df), []).groupBy(
        tile.alias("tile")
    )
    return by_tile.agg(
        F.count("*").alias("n"),
        F.count_if("right").alias("correct"),
        F.avg("confidence").alias("mean_confidence"),
    )
