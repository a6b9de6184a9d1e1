"""Shuffle-free scoring for models small enough to broadcast.

Scoring is a sparse matrix product. Expressing it in Spark SQL without a shuffle requires nested higher-order
functions, which are interpreted and several times slower than NumPy on Arrow batches. Only the (class, feature)
pairs seen in training are broadcast, so the cost is independent of the feature vector size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.ml.bayes import CLASS_TOTAL_FEATURE, BayesCounts
from nthwise.plans.search import evaluate_once
from nthwise.plans.skew import broadcast_join

# Takes (examples, active features column, output column) and adds an array of class scores.
Scorer = Callable[[DataFrame, str, str], DataFrame]

_NO_MODEL = -1


def make_inline_scorer(model: BayesCounts) -> Scorer:
    """Build a broadcast scorer for a model that satisfies ``fits_inline``."""
    spark = model.counts.sparkSession
    keys = list(model.keys)
    weights = F.collect_list(F.struct("feature", "weight")).alias("_weights")
    classes = model.terms().groupBy(*keys, "label", "intercept").agg(weights).toArrow()
    model_id_by_key: dict[tuple, int] = {}
    class_keys = (
        tuple(row[key] for key in keys)
        for row in classes.drop_columns("_weights").to_pylist()
    )
    class_model_ids = np.array(
        [model_id_by_key.setdefault(key, len(model_id_by_key)) for key in class_keys],
        int,
    )
    scoring_udf = _make_scoring_function(spark, classes, class_model_ids)

    def score(examples: DataFrame, active: str, name: str) -> DataFrame:
        if keys:
            model_lookup = spark.createDataFrame(
                classes.select(keys).append_column("_model", [class_model_ids])
            ).distinct()
            indexed_df = broadcast_join(examples, model_lookup, keys).fillna(
                {"_model": _NO_MODEL}
            )
        else:
            indexed_df = examples.withColumn("_model", F.lit(0))
        scored_df = indexed_df.withColumn(name, scoring_udf("_model", active)).drop(
            "_model"
        )
        return evaluate_once(scored_df, name, F.col(name))

    return score


def _make_scoring_function(
    spark: SparkSession, classes: pa.Table, class_model_ids: np.ndarray
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a model ID and an array of active features to an array of class scores."""
    # One row per model and one column per label. Classes missing from a model have a NaN intercept.
    # The extra last row, indexed by _NO_MODEL, is all NaN.
    labels, class_label_indices = np.unique(
        classes["label"].to_numpy(), return_inverse=True
    )
    intercepts = np.full((class_model_ids.max(initial=0) + 2, len(labels)), np.nan)
    intercepts[class_model_ids, class_label_indices] = classes["intercept"].to_numpy()

    # A class score is a baseline that treats all active features as unseen, plus a gain (weight minus
    # unseen weight) for each one seen with that class in training.
    weight_lists = classes["_weights"].combine_chunks()
    class_indices = weight_lists.value_parent_indices().to_numpy()
    features, weights = (field.to_numpy() for field in weight_lists.flatten().flatten())
    model_indices = class_model_ids[class_indices]
    label_indices = class_label_indices[class_indices]
    is_seen = features != CLASS_TOTAL_FEATURE
    unseen_weights = np.zeros(intercepts.shape)
    unseen_weights[model_indices[~is_seen], label_indices[~is_seen]] = weights[~is_seen]
    packed_keys = ((model_indices << 32) + features)[is_seen]
    gains = (weights - unseen_weights[model_indices, label_indices])[is_seen]
    sort_order = np.lexsort([packed_keys, label_indices[is_seen]])
    indices_by_label = np.split(
        sort_order,
        np.searchsorted(label_indices[is_seen][sort_order], np.arange(1, len(labels))),
    )
    lookup_tables = spark.sparkContext.broadcast(
        [(packed_keys[indices], gains[indices]) for indices in indices_by_label]
    )

    @F.arrow_udf("array<struct<label: double, score: double>>")
    def class_scores(models: pa.Array, active: pa.Array) -> pa.Array:
        model_ids = models.to_numpy().astype(np.int64)
        row_indices = active.value_parent_indices().to_numpy()
        encoded_keys = pa.array(
            (model_ids[row_indices] << 32) + active.flatten().to_numpy()
        ).dictionary_encode()
        distinct_keys = encoded_keys.dictionary.to_numpy()
        key_indices = encoded_keys.indices.to_numpy()
        scores = (
            intercepts[model_ids]
            + unseen_weights[model_ids]
            * np.bincount(row_indices, minlength=len(model_ids))[:, None]
        )
        for label_index, (label_keys, label_gains) in enumerate(lookup_tables.value):
            if len(label_keys):
                positions = np.minimum(
                    np.searchsorted(label_keys, distinct_keys), len(label_keys) - 1
                )
                matched_gains = np.where(
                    label_keys[positions] == distinct_keys, label_gains[positions], 0
                )
                scores[:, label_index] += np.bincount(
                    row_indices, matched_gains[key_indices], len(model_ids)
                )

        has_score = (
            ~np.isnan(scores)
            & active.is_valid().to_numpy(zero_copy_only=False)[:, None]
        )
        entries = pa.StructArray.from_arrays(
            [labels[has_score.nonzero()[1]], scores[has_score]], ["label", "score"]
        )
        offsets = np.concatenate([[0], has_score.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, entries, mask=pa.array(~has_score.any(axis=1))
        )

    return class_scores
