"""Model explainability: feature importance per class and feature contributions per prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nthwise.functions.numbers import fraction_sort_keys, fixed_point_sort_key
from nthwise.ml.bayes import CLASS_TOTAL_FEATURE, BayesCounts
from nthwise.ml.examples import usable
from nthwise.ml.scoring import best_class, with_prediction
from nthwise.operators.ordering import top_rows
from nthwise.plans.skew import broadcast_join, join_lookup
from nthwise.plans.workspace import materialize, pin


def top_discriminative_features(counts: DataFrame, places: int = 20) -> DataFrame:
    """Rank the most discriminative features for each ``label`` (one-vs-rest) from a model's counts.

    Returns the rank (``place``), the ``feature``, its row counts inside (``set_rows``) and outside
    (``other_rows``) the class, and the ``ratio`` of its smoothed probabilities inside and outside the class.
    Ties are broken by the lowest feature index.
    """
    other_count = F.sum("n").over(Window.partitionBy("feature")) - F.col("n")
    is_total = F.col("feature") == CLASS_TOTAL_FEATURE
    class_counts = counts.filter(is_total).select(
        "label", F.col("n").alias("class_rows"), other_count.alias("outside_rows")
    )
    feature_counts = counts.filter(~is_total).select(
        "label",
        "feature",
        F.col("n").alias("set_rows"),
        other_count.alias("other_rows"),
    )

    ratio_sort_keys = fraction_sort_keys(F.col("set_rows") + 1, F.col("other_rows") + 1)
    top_features = top_rows(
        feature_counts,
        ["label"],
        [*[-key for key in ratio_sort_keys], F.col("feature")],
        places,
    )
    ratio = F.expr(
        "((set_rows + 1) / (class_rows + 2)) / ((other_rows + 1) / (outside_rows + 2)) AS ratio"
    )
    rank = F.col("rank").cast("int").alias("place")
    return broadcast_join(top_features, class_counts, ["label"]).select(
        "label", rank, "feature", "set_rows", "other_rows", ratio
    )


def explain_predictions(
    examples: DataFrame, id_column: str, model: BayesCounts
) -> DataFrame:
    """Return each usable example's ``prediction``, ``runner_up`` and top contributing ``feature``.

    A feature's contribution (``pull``) is its term in the predicted class's score minus its term in the
    runner-up's, whether or not the feature is active. Contributions are compared to nine decimal places,
    with ties broken by the lowest feature index. A single-class model yields no rows.

    For a row with k active features, only those and the top k + 1 features by inactive contribution for its
    class pair are considered.
    """
    pair_keys = ["prediction", "runner_up"]
    other_scores = F.filter(
        "scores", lambda entry: entry["label"] != F.col("prediction")
    )
    predictions = with_prediction(usable(examples), model).filter(F.size("scores") >= 2)
    predictions = predictions.withColumn("_losers", other_scores).withColumn(
        "runner_up", best_class(F.col("_losers"))["label"]
    )
    predictions = materialize(
        predictions.select(
            F.monotonically_increasing_id().alias("_row"),
            id_column,
            *pair_keys,
            "active",
        )
    )

    max_rank = F.size("active") + 1
    class_pairs = pin(
        predictions.groupBy(*pair_keys).agg(F.max(max_rank).alias("_depth"))
    )
    contributions = _feature_contributions(model, class_pairs.select(*pair_keys))
    active_df, inactive_df = (
        contributions.select(*pair_keys, "feature", F.col(state).alias("pull"))
        for state in ("_set", "_unset")
    )
    sort_keys = [-fixed_point_sort_key(F.col("pull")), F.col("feature")]
    top_inactive = materialize(
        top_rows(
            inactive_df,
            pair_keys,
            sort_keys,
            class_pairs.agg(F.max("_depth")).first()[0] or 1,
        )
    )

    active_candidates = join_lookup(
        predictions.withColumn("feature", F.explode("active")),
        active_df,
        [*pair_keys, "feature"],
    )
    inactive_candidates = join_lookup(
        predictions.withColumn("rank", F.explode(F.sequence(F.lit(1), max_rank))),
        top_inactive,
        [*pair_keys, "rank"],
    )
    candidates = active_candidates.unionByName(
        inactive_candidates.filter(~F.array_contains("active", F.col("feature"))).drop(
            "rank"
        )
    )
    top_features = candidates.groupBy("_row", id_column, *pair_keys).agg(
        F.min(F.struct(*sort_keys, "pull")).alias("_best")
    )
    return top_features.select(id_column, *pair_keys, "_best.feature", "_best.pull")


def _feature_contributions(model: BayesCounts, class_pairs: DataFrame) -> DataFrame:
    """Compute each feature's contribution per class pair when active (``_set``) and inactive (``_unset``)."""
    terms = materialize(
        model.dense_terms().select("label", "feature", "log_likelihood", "log_absent")
    )
    predicted_terms = broadcast_join(
        terms.toDF("prediction", "feature", "_set", "_unset"),
        class_pairs,
        ["prediction"],
        "inner",
    )
    paired_terms = predicted_terms.join(
        terms.withColumnRenamed("label", "runner_up"), ["runner_up", "feature"]
    )
    contributions = [
        F.expr("_set - log_likelihood AS _set"),
        F.expr("_unset - log_absent AS _unset"),
    ]
    return materialize(
        paired_terms.select(*class_pairs.columns, "feature", *contributions)
    )
