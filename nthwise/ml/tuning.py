"""Hyperparameter tuning (smoothing, hash width) and feature selection based on holdout accuracy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.columns import literal_array
from nthwise.ml.bayes import BayesCounts, count_features
from nthwise.ml.evaluation import count_correct
from nthwise.ml.examples import filter_labelled
from nthwise.ml.scoring import TIE_TOLERANCE
from nthwise.ml.text import build_hashed_examples
from nthwise.plans.search import evaluate_once
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize

_STEP_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "feature": pa.int32(),
        "tested": pa.int64(),
        "correct": pa.int64(),
    }
)


def search_smoothing(
    train_df: DataFrame, test_df: DataFrame, width: int, alphas: Iterable[float]
) -> DataFrame:
    """Evaluate each smoothing value in ``alphas`` on the test set.

    Returns ``smoothing``, the ``tested`` and ``correct`` counts, and a ``best`` flag, with ties going to the
    largest value. Smoothing doesn't affect the feature counts, so all candidates share one training pass.
    """
    alphas = sorted({float(alpha) for alpha in alphas})
    if not all(alpha > 0 for alpha in alphas):
        raise ValueError(f"smoothing must be above 0, got {alphas}")
    smoothing = F.explode(literal_array(alphas, "double"))
    counts = BayesCounts.fit(train_df, width).counts.withColumn("smoothing", smoothing)
    models = BayesCounts(counts, width, F.col("smoothing"), ("smoothing",))
    results = _accuracy_per_model(test_df.withColumn("smoothing", smoothing), models)
    ranked = results.agg(
        F.sort_array(
            F.collect_list(F.struct("correct", "smoothing", "tested")), False
        ).alias("all")
    )
    indexed = ranked.select(F.posexplode("all").alias("place", "result"))
    return indexed.select(
        "result.smoothing",
        "result.tested",
        "result.correct",
        (F.col("place") == 0).alias("best"),
    )


def search_hash_width(
    train_df: DataFrame,
    test_df: DataFrame,
    text: str,
    label: str,
    widths: Iterable[int],
) -> DataFrame:
    """Return a text classifier's ``tested`` and ``correct`` counts per hash ``width``, reading each input once."""
    widths = sorted({require_positive("a width", width) for width in widths})
    counts = count_features(
        build_hashed_examples(train_df, text, label, widths), ["width"]
    )
    models = BayesCounts(
        materialize(counts), F.col("width"), keys=("width",)
    ).require_trained()
    return _accuracy_per_model(
        build_hashed_examples(test_df, text, label, widths), models
    )


def select_features(
    train_df: DataFrame, test_df: DataFrame, width: int, steps: int
) -> DataFrame:
    """Run greedy forward selection, returning the added ``feature``, ``tested`` and ``correct`` per ``step``.

    Each step adds the feature that maximizes test accuracy, with ties going to the lowest index. Naive Bayes
    treats features as independent, so the model is trained once. Each step then evaluates all candidates in
    one pass over the distinct test rows.
    """
    steps = min(require_positive("steps", steps), width)
    model = BayesCounts.fit(train_df, width)
    labels, priors = zip(
        *sorted(model.priors().select("label", "log_prior").collect()), strict=True
    )
    by_label = F.sort_array(
        F.collect_list(F.struct("label", "log_likelihood", "log_absent"))
    )
    term_arrays = [
        by_label[term].alias(term) for term in ("log_likelihood", "log_absent")
    ]
    terms = materialize(model.dense_terms().groupBy("feature").agg(*term_arrays))
    distinct_rows = materialize(
        filter_labelled(test_df).groupBy("label", "active").agg(F.count("*").alias("n"))
    )
    selected, report = [], []
    for step in range(1, steps + 1):
        trials = _evaluate_candidates(distinct_rows, terms, labels, priors, selected)
        best = trials.orderBy(F.desc("correct"), "feature").first() or Row(
            feature=len(selected), tested=0, correct=0
        )
        selected.append(best.feature)
        report.append({"step": step, **best.asDict()})
    return train_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(report, _STEP_SCHEMA)
    )


def _accuracy_per_model(test_df: DataFrame, models: BayesCounts) -> DataFrame:
    """Return ``count_correct`` results with a row for every model, even if the test set is empty."""
    model_keys = models.counts.select(*models.keys).distinct()
    return model_keys.join(
        count_correct(test_df, models), list(models.keys), "left"
    ).fillna(0)


def _evaluate_candidates(
    test_df: DataFrame,
    terms: DataFrame,
    labels: Sequence[float],
    priors: Sequence[float],
    selected: list[int],
) -> DataFrame:
    """Return the ``tested`` and ``correct`` counts obtained by adding each unselected ``feature``.

    ``terms`` holds each feature's log probabilities by class.
    """

    def add_feature_term(acc: Column, entry: Column) -> Column:
        term = F.when(
            F.array_contains("active", entry["feature"]), entry["log_likelihood"]
        ).otherwise(entry["log_absent"])
        return F.zip_with(acc, term, lambda score, log_prob: score + log_prob)

    is_selected = F.col("feature").isin(selected)
    selected_terms = literal_array(
        terms.filter(is_selected).toArrow().to_pylist(), terms.schema.simpleString()
    )
    baseline = evaluate_once(
        test_df,
        "_so_far",
        F.aggregate(selected_terms, literal_array(priors, "double"), add_feature_term),
    )
    candidates = baseline.withColumn(
        "feature", F.explode(F.sequence(F.lit(0), F.lit(terms.count() - 1)))
    )
    flagged = candidates.filter(~is_selected).withColumn(
        "_set", F.array_contains("active", F.col("feature"))
    )
    trials = join_lookup(flagged.drop("active"), terms, ["feature"])
    candidate_term = F.when(F.col("_set"), F.col("log_likelihood")).otherwise(
        F.col("log_absent")
    )
    scores = {
        f"_score{k}": F.col("_so_far")[k] + candidate_term[k]
        for k in range(len(labels))
    }

    tie_threshold = F.greatest(*scores, F.lit(None)) - TIE_TOLERANCE
    prediction = F.coalesce(
        *[
            F.when(F.col(score) >= tie_threshold, label)
            for score, label in zip(scores, labels)
        ]
    )
    correct = F.sum(F.when(prediction == F.col("label"), F.col("n")).otherwise(0))
    return (
        trials.withColumns(scores)
        .groupBy("feature")
        .agg(F.sum("n").alias("tested"), correct.alias("correct"))
    )
