"""Streaming training and scoring for the classifier."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nthwise.functions.times import utc_day
from nthwise.ml.bayes import BayesCounts, merge_counts, count_features
from nthwise.ml.scoring import Scorer, scorer_of, with_prediction
from nthwise.sources.store import TableStore
from nthwise.streaming.batches import make_store_writer

# Sentinel prediction used in the daily counts for rows that could not be classified.
UNCLASSIFIED = -1.0


def save_model(registry: TableStore, model: BayesCounts) -> None:
    """Save ``model`` as the registry's current model, within the caller's transaction."""
    model_df = model.counts.withColumns(
        {"width": F.lit(model.width), "smoothing": F.lit(float(model.smoothing))}
    )
    registry.replace("model", model_df, F.lit(0))


def latest_model(registry: TableStore) -> BayesCounts:
    """Refresh the registry and load its latest model. Afterwards, ``registry.version`` is that model's version."""
    registry.refresh()
    return _load_model(registry)


def train_continuously(
    examples: DataFrame, registry: TableStore, width: int, *, smoothing: float = 1.0
) -> DataStreamWriter:
    """Save a new model version in ``registry`` after each micro-batch of examples.

    The saved model is the only state: each batch's counts are merged into it, so no example is read twice.
    """

    def process_batch(batch: DataFrame) -> None:
        counts_df = count_features(batch)
        if "model" in registry:
            counts_df = merge_counts(
                counts_df.unionByName(registry.read("model").select(*counts_df.columns))
            )
        save_model(registry, BayesCounts(counts_df, width, smoothing))

    return make_store_writer(examples, registry, process_batch)


def score_stream(
    examples: DataFrame, store: TableStore, model: BayesCounts, arrival: str
) -> DataStreamWriter:
    """Append each example's ``prediction`` and ``score`` to ``predictions``, and update ``daily_counts``.

    For each UTC arrival ``day`` and ``prediction``, ``daily_counts`` holds the row count (``n``) and the number
    of rows whose label matches the prediction (``agreeing``).
    """
    scorer = scorer_of(model, lasting=True)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "prediction").agg(
            F.sum("n").alias("n"), F.sum("agreeing").alias("agreeing")
        )

    def process_batch(batch: DataFrame) -> None:
        day = utc_day(F.col(arrival))
        counts_df = store.append(
            "predictions", _predict_batch(batch, scorer), day
        ).select(
            day.alias("day"),
            F.coalesce("prediction", F.lit(UNCLASSIFIED)).alias("prediction"),
            F.lit(1).cast("long").alias("n"),
            F.when(F.col("prediction") == F.col("label"), 1)
            .otherwise(0)
            .cast("long")
            .alias("agreeing"),
        )
        store.merge("daily_counts", counts_df, F.trunc("day", "month"), sum_counts)

    return make_store_writer(examples, store, process_batch)


def score_with_latest_model(
    examples: DataFrame,
    store: TableStore,
    registry_path: str,
    arrival: str,
    *,
    also_trains: bool = False,
) -> DataStreamWriter:
    """Append each example's ``prediction``, ``score`` and ``model_version`` to the ``predictions`` table.

    Each micro-batch uses the latest model in the registry, which is loaded once per version. Training runs as a
    separate query and commits atomically, so scoring never blocks on it or reads a partially written model. Until
    a model exists, predictions are null and ``model_version`` is 0.

    Set ``also_trains`` if the same micro-batches also train the registry's model. To prevent data leakage, a batch
    is then never scored by a model trained on it, even when the training query is ahead.
    """
    registry = TableStore(store.spark, registry_path)

    @lru_cache(maxsize=1)
    def load_scorer(version: int) -> Scorer:
        return scorer_of(_load_model(registry.as_of(version)), lasting=True)

    def process_batch(batch: DataFrame) -> None:
        registry.refresh()
        version = (
            min(registry.version, store.last_batch + 1)
            if also_trains
            else registry.version
        )
        scored_df = _predict_batch(
            batch, load_scorer(version) if version else _with_null_scores
        )
        store.append(
            "predictions",
            scored_df.withColumn("model_version", F.lit(version)),
            utc_day(F.col(arrival)),
        )

    return make_store_writer(examples, store, process_batch)


def _load_model(registry: TableStore) -> BayesCounts:
    model_df = registry.read("model")
    width, smoothing = model_df.select("width", "smoothing").first() or (0, 1.0)
    return BayesCounts(model_df.drop("width", "smoothing"), width, smoothing)


def _predict_batch(batch: DataFrame, scorer: Scorer) -> DataFrame:
    return with_prediction(batch, scorer).drop("active", "scores")


def _with_null_scores(examples: DataFrame, _: str, name: str) -> DataFrame:
    return examples.withColumn(
        name, F.lit(None).cast("array<struct<label: double, score: double>>")
    )
