"""Jobs that replay a table as a stream and update results incrementally. Rerun with the same ``out_dir`` to resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.incremental import PeriodReport
from nthwise.jobs.inputs import (
    MAX_CLASS_LABEL,
    READINGS_SCHEMA,
    TRAIT_SHEETS_SCHEMA,
    TRAIT_WIDTH,
    resolve_output_dir,
    load_trait_examples,
    with_time_buckets,
)
from nthwise.ml.bayes import BayesCounts
from nthwise.ml.examples import as_examples, invalidate_labels_above
from nthwise.operators.cells import finite_values, keyed_values
from nthwise.operators.percentiles import RANGE_AND_MEDIAN, summarize
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize
from nthwise.sources.store import TableStore
from nthwise.sources.tables import read_table, table_path
from nthwise.streaming import classification
from nthwise.streaming.batches import run_available_now
from nthwise.streaming.ranks import (
    alert_above,
    track_periods,
    track_ranks,
    track_top_values,
)
from nthwise.streaming.replay import replay_table


def stream_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (8, 1000, 20_000_000),
    batches: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each station's exact order statistics and median over the readings stream."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "stream_rank_statistics")
    )
    run_available_now(
        track_ranks(
            _stream_readings(store, data_dir, batches), store, "station", "value", ranks
        )
    )
    return store.read("ranks")


def stream_key_top_values(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 3,
    batches: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the top-N readings per animal, ignoring duplicate deliveries."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "stream_key_top_values")
    )
    readings = _stream_readings(store, data_dir, batches)
    run_available_now(
        track_top_values(
            readings, store, "animal_id", "value", "reading_id", places=places
        )
    )
    return store.read("top")


def stream_hourly_medians(
    spark: SparkSession, data_dir: str, *, batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Maintain the exact median per event-time hour, updating it when late readings arrive."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "stream_hourly_medians")
    )
    hourly = PeriodReport(
        store,
        id_column="reading_id",
        period="hour_start",
        value="value",
        percents=RANGE_AND_MEDIAN,
    )
    run_available_now(
        track_periods(
            finite_values(
                with_time_buckets(_stream_readings(store, data_dir, batches))
            ),
            hourly,
        )
    )
    return hourly.report()


def stream_rank_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 99,
    batches: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit one alert for each streamed reading above the given percentile of its species' registered weights."""
    animals = read_table(spark, data_dir, "animals")
    weights = finite_values(keyed_values(animals, "species", "weight_kg"))
    thresholds = materialize(
        summarize(weights, ["species"], {"threshold": percent}).drop("n")
    )
    limits = join_lookup(
        animals.select("animal_id", "species"), thresholds, ["species"]
    )

    store = TableStore(spark, resolve_output_dir(spark, out_dir, "stream_rank_alerts"))
    readings = _stream_readings(store, data_dir, batches)
    writer = alert_above(
        readings,
        store,
        limits,
        "animal_id",
        "value",
        id_column="reading_id",
        arrival="received_at",
    )
    run_available_now(writer)
    return store.read("alerts").select(
        "reading_id", "animal_id", "species", "value", "threshold"
    )


def stream_nb_training(
    spark: SparkSession, data_dir: str, *, batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Incrementally train and save a model on the stream of labelled trait sheets; return its final parameters."""
    registry = TableStore(
        spark, resolve_output_dir(spark, out_dir, "stream_nb_training")
    )
    run_available_now(
        classification.train_continuously(
            _stream_trait_examples(registry, data_dir, batches), registry, TRAIT_WIDTH
        )
    )
    return classification.latest_model(registry).parameter_table(dense=True)


def stream_nb_scoring(
    spark: SparkSession, data_dir: str, *, batches: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Score the stream of trait sheets with a saved model and return daily prediction counts."""
    store = TableStore(spark, resolve_output_dir(spark, out_dir, "stream_nb_scoring"))
    if "model" not in store:
        with store.transaction():
            classification.save_model(
                store,
                BayesCounts.fit(load_trait_examples(spark, data_dir), TRAIT_WIDTH),
            )
    model = classification.latest_model(store)
    run_available_now(
        classification.score_stream(
            _stream_trait_examples(store, data_dir, batches),
            store,
            model,
            "received_at",
        )
    )
    return store.read("daily_counts")


def stream_scoring_with_refits(
    spark: SparkSession, data_dir: str, *, batches: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Run scoring and continuous training concurrently; return each trait sheet's prediction and model version.

    Neither query blocks the other. Sheets scored before the first model is available get no prediction.
    """
    base_dir = resolve_output_dir(spark, out_dir, "stream_scoring_with_refits")
    registry = TableStore(spark, f"{base_dir}/models")
    store = TableStore(spark, f"{base_dir}/scored")
    examples = _stream_trait_examples(store, data_dir, batches)
    run_available_now(
        classification.train_continuously(examples, registry, TRAIT_WIDTH),
        classification.score_with_latest_model(
            examples, store, registry.path, "received_at", also_trains=True
        ),
    )
    label = F.col("given_label").alias("label")
    return store.read("predictions").select(
        "sheet_id", "received_at", label, "prediction", "score", "model_version"
    )


def _stream_readings(store: TableStore, data_dir: str, batches: int) -> DataFrame:
    return _replay_as_stream(
        store, table_path(data_dir, "readings"), READINGS_SCHEMA, batches
    )


def _stream_trait_examples(store: TableStore, data_dir: str, batches: int) -> DataFrame:
    sheets = _replay_as_stream(
        store, table_path(data_dir, "trait_sheets"), TRAIT_SHEETS_SCHEMA, batches
    )
    validated = invalidate_labels_above(
        sheets.withColumn("given_label", F.col("label")), MAX_CLASS_LABEL
    )
    return as_examples(
        validated, TRAIT_WIDTH, keep=["sheet_id", "received_at", "given_label"]
    )


def _replay_as_stream(
    store: TableStore, path: str, schema: str, batches: int
) -> DataFrame:
    return replay_table(
        store.spark,
        path,
        schema,
        "received_at",
        f"{store.path}/replay",
        batches=batches,
    )
