"""Per-class scoring whose cost scales with the number of active features, not the feature vector size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.ml.bayes import CLASS_TOTAL_FEATURE, BayesCounts
from nthwise.ml.inline_scoring import Scorer, make_inline_scorer
from nthwise.plans.skew import broadcast_join, join_lookup
from nthwise.plans.workspace import materialize, pin

# Scores within this tolerance are tied, since floating-point sums vary with summation order.
TIE_TOLERANCE = 1e-9


def best_class(scores: Column) -> Column:
    """Return the ``label`` and ``score`` of the highest-scoring class, breaking ties by the lowest label."""
    return F.aggregate(
        scores,
        F.get(scores, 0),
        lambda best, entry: F.when(
            entry["score"] > best["score"] + TIE_TOLERANCE, entry
        ).otherwise(best),
    )


def probability(score: Column, scores: Column) -> Column:
    """Return the softmax probability of ``score`` over all class ``scores``."""
    return 1 / F.aggregate(
        scores, F.lit(0.0), lambda acc, entry: acc + F.exp(entry["score"] - score)
    )


def scorer_of(model: BayesCounts, lasting: bool = False) -> Scorer:
    """Build a reusable scorer. If ``lasting`` is true, it remains valid after the enclosing scratch scope exits.

    Models that fit inline score without a shuffle. Larger models stay in DataFrames and score with joins.
    """
    if model.fits_inline:
        return make_inline_scorer(model)
    return partial(
        _score_by_join, list(model.keys), *_classes_and_gains(model, lasting)
    )


def with_scores(
    examples: DataFrame,
    model: BayesCounts | Scorer,
    active: str = "active",
    name: str = "scores",
) -> DataFrame:
    """Add an array with the ``label`` and ``score`` of each trained class, sorted by ascending label.

    If ``model`` has keys, each example is scored by the model with matching keys. The array is null if no
    model matches or ``active`` is null. To score a stream with a model of any size, score its micro-batches.
    """
    return (scorer_of(model) if isinstance(model, BayesCounts) else model)(
        examples, active, name
    )


def with_prediction(examples: DataFrame, model: BayesCounts | Scorer) -> DataFrame:
    """Apply :func:`with_scores` and add the highest-scoring label as ``prediction``, along with its ``score``."""
    scored_df = with_scores(examples, model).withColumn(
        "_best", best_class(F.col("scores"))
    )
    return scored_df.withColumns(
        {"prediction": F.col("_best.label"), "score": F.col("_best.score")}
    ).drop("_best")


def _score_by_join(
    keys: list[str],
    classes: DataFrame,
    gains: DataFrame,
    examples: DataFrame,
    active: str,
    name: str,
) -> DataFrame:
    """Deduplicate the feature arrays, score each once, and join the scores back on the array's hash.

    A class score is a baseline that treats all active features as unseen, plus a gain (weight minus
    unseen weight) for each one seen with that class in training.
    """
    join_keys = [*keys, "_digest"]
    hashed_df = examples.withColumn(
        "_digest", F.sha2(F.col(active).cast("string"), 256)
    )
    distinct_df = materialize(
        hashed_df.filter(F.isnotnull(active))
        .select(*join_keys, F.col(active).alias("active"))
        .distinct()
    )

    baseline_score = (
        F.col("intercept") + F.col("unseen_weight") * F.size("active")
    ).alias("score")
    baseline_df = (
        broadcast_join(distinct_df, classes, keys)
        .select("*", F.inline("classes"))
        .select(*join_keys, "label", baseline_score)
    )
    active_features = distinct_df.select(
        *join_keys, F.explode("active").alias("feature")
    )
    matched_gains = join_lookup(active_features, gains, [*keys, "feature"]).select(
        *join_keys, F.inline("gains")
    )

    totals = (
        baseline_df.unionByName(matched_gains)
        .groupBy(*join_keys, "label")
        .agg(F.sum("score").alias("score"))
    )
    scores = totals.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("label", "score"))).alias(name)
    )
    return join_lookup(hashed_df, materialize(scores), join_keys, "left").select(
        *examples.columns, name
    )


def _classes_and_gains(
    model: BayesCounts, lasting: bool
) -> tuple[DataFrame, DataFrame]:
    """Build the scoring lookup tables: ``classes`` for each model and per-class ``gains`` for each seen feature."""
    keys = model.keys
    terms = materialize(model.terms())
    is_total = F.col("feature") == CLASS_TOTAL_FEATURE
    classes = terms.filter(is_total).select(
        *keys, "label", "intercept", F.col("weight").alias("unseen_weight")
    )
    seen_terms = broadcast_join(
        terms.filter(~is_total), classes.drop("intercept"), [*keys, "label"]
    )
    gain = F.struct("label", (F.col("weight") - F.col("unseen_weight")).alias("score"))
    class_params = F.struct("label", "intercept", "unseen_weight")
    classes_by_model = classes.groupBy(*keys).agg(
        F.collect_list(class_params).alias("classes")
    )
    return pin(classes_by_model), materialize(
        seen_terms.groupBy(*keys, "feature").agg(F.collect_list(gain).alias("gains")),
        lasting,
    )
