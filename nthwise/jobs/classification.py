"""Jobs that validate examples, train the naive Bayes classifier and run predictions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.jobs.inputs import (
    ATTRIBUTES,
    MAX_CLASS_LABEL,
    MARKER_WIDTH,
    TRAIT_WIDTH,
    load_marker_examples,
    resolve_output_dir,
    load_trait_examples,
)
from nthwise.ml import BernoulliNB, BernoulliNBModel, MedianBinarizer
from nthwise.ml.audit import find_suspect_labels
from nthwise.ml.bayes import BayesCounts, class_balance, count_features
from nthwise.ml.examples import (
    explode_active_features,
    summarize_training,
    unlabelled,
    usable,
    invalidate_labels_above,
    with_status,
)
from nthwise.ml.explanation import explain_predictions, top_discriminative_features
from nthwise.ml.scoring import with_scores
from nthwise.ml.self_training import self_train
from nthwise.ml.splits import best_splits
from nthwise.plans.skew import repartition_if_small
from nthwise.plans.workspace import materialize
from nthwise.sources.tables import read_table


def validate_examples(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each marker panel's status and write ``panels`` partitioned by it, so valid rows form a training set."""
    path = f"{resolve_output_dir(spark, out_dir, 'validate_examples')}/panels"
    validated_df = with_status(
        read_table(spark, data_dir, "marker_panels"),
        MARKER_WIDTH,
        max_label=MAX_CLASS_LABEL,
    )
    validated_df.write.partitionBy("status").parquet(path)
    return (
        spark.read.schema(validated_df.schema)
        .parquet(path)
        .select("panel_id", "label", "status")
    )


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active features of each labelled trait sheet and marker panel in long format."""

    def explode_with_source(
        source: str, examples_df: DataFrame, id_column: str
    ) -> DataFrame:
        id_exprs = [F.lit(source).alias("source"), F.col(id_column).alias("example_id")]
        return explode_active_features(examples_df).select(
            *id_exprs, "feature", "label"
        )

    traits_df = explode_with_source(
        "trait_sheets", load_trait_examples(spark, data_dir), "sheet_id"
    )
    return traits_df.unionByName(
        explode_with_source(
            "marker_panels", load_marker_examples(spark, data_dir), "panel_id"
        )
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trait sheets before training: row counts, classes and feature widths."""
    sheets_df = read_table(spark, data_dir, "trait_sheets")
    return summarize_training(
        invalidate_labels_above(sheets_df, MAX_CLASS_LABEL), TRAIT_WIDTH
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and priors of the trait sheets, including classes with no examples."""
    return class_balance(load_trait_examples(spark, data_dir))


def nb_fit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train and save a ``model`` on the trait sheets, ``quarantine`` invalid rows and return all model parameters."""
    sheets_df = repartition_if_small(read_table(spark, data_dir, "trait_sheets"))
    job_dir = resolve_output_dir(spark, out_dir, "nb_fit")
    _quarantine_invalid_rows(sheets_df, TRAIT_WIDTH, job_dir)
    return _fit_and_reload_model(sheets_df, TRAIT_WIDTH, job_dir).bayes.parameter_table(
        dense=True
    )


def nb_sparse_fit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train and save a marker panel ``model``, ``quarantine`` invalid rows and return observed class-feature pairs."""
    panels_df = repartition_if_small(read_table(spark, data_dir, "marker_panels"))
    job_dir = resolve_output_dir(spark, out_dir, "nb_sparse_fit")
    _quarantine_invalid_rows(panels_df, MARKER_WIDTH, job_dir)
    return _fit_and_reload_model(
        panels_df, MARKER_WIDTH, job_dir
    ).bayes.parameter_table()


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the care class of every trait sheet, labelled or not."""
    sheets_df = repartition_if_small(read_table(spark, data_dir, "trait_sheets"))
    return (
        _build_classifier(TRAIT_WIDTH)
        .fit(sheets_df)
        .transform(sheets_df)
        .select("sheet_id", "prediction", "score")
    )


def nb_sparse_predict(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict the lineage of every marker panel using a saved and reloaded ``model``."""
    panels_df = repartition_if_small(read_table(spark, data_dir, "marker_panels"))
    model = _fit_and_reload_model(
        panels_df, MARKER_WIDTH, resolve_output_dir(spark, out_dir, "nb_sparse_predict")
    )
    return model.transform(panels_df).select("panel_id", "prediction", "score")


def nb_median_split_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the species of every animal from its attributes, binarized at their exact medians."""
    animals_df = read_table(spark, data_dir, "animals")
    binarizer = MedianBinarizer(inputCols=list(ATTRIBUTES), outputCol="features")
    model = Pipeline(
        stages=[binarizer, _build_classifier(len(ATTRIBUTES), "species")]
    ).fit(animals_df)
    return model.transform(animals_df).select("animal_id", "prediction", "score")


def nb_weights(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the trait model as a table of linear ``weights`` and intercepts for external scoring."""
    path = f"{resolve_output_dir(spark, out_dir, 'nb_weights')}/weights"
    BayesCounts.fit(
        load_trait_examples(spark, data_dir), TRAIT_WIDTH
    ).weight_table().write.parquet(path)
    return spark.read.parquet(path)


def nb_raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class scores for every usable trait sheet, for use with custom decision rules."""
    examples_df = load_trait_examples(spark, data_dir)
    return with_scores(
        usable(examples_df), BayesCounts.fit(examples_df, TRAIT_WIDTH)
    ).select("sheet_id", F.inline("scores"))


def nb_self_training(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.9, max_passes: int = 10
) -> DataFrame:
    """Pseudo-label the unlabelled trait sheets from high-confidence predictions, refitting the model iteratively."""
    examples_df = load_trait_examples(spark, data_dir)
    return self_train(
        examples_df,
        "sheet_id",
        TRAIT_WIDTH,
        confidence=confidence,
        max_passes=max_passes,
    )


def nb_top_features(
    spark: SparkSession, data_dir: str, *, places: int = 20
) -> DataFrame:
    """Return the most discriminative markers for each lineage (one-vs-rest)."""
    return top_discriminative_features(
        materialize(count_features(load_marker_examples(spark, data_dir))), places
    )


def nb_explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, runner-up and top contributing trait for each unlabelled trait sheet."""
    examples_df = load_trait_examples(spark, data_dir)
    model = BayesCounts(materialize(count_features(examples_df)), TRAIT_WIDTH)
    return explain_predictions(unlabelled(examples_df), "sheet_id", model)


def nb_label_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    odds: float = 100.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Find likely mislabelled trait sheets, write them to ``review`` and save a ``model`` that excludes them."""
    job_dir = resolve_output_dir(spark, out_dir, "nb_label_audit")
    model = _build_classifier(TRAIT_WIDTH).fit(
        repartition_if_small(read_table(spark, data_dir, "trait_sheets"))
    )
    find_suspect_labels(
        load_trait_examples(spark, data_dir), model.bayes, odds
    ).write.parquet(f"{job_dir}/review")
    suspects_df = spark.read.parquet(f"{job_dir}/review")
    model.without(suspects_df).save(f"{job_dir}/model")
    return suspects_df.select("sheet_id", "label", "suggested_label", "margin")


def best_split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the binarization threshold for each attribute that best separates the species."""
    return best_splits(read_table(spark, data_dir, "animals"), "species", ATTRIBUTES)


def _build_classifier(num_features: int, label_column: str = "label") -> BernoulliNB:
    classifier = BernoulliNB(
        numFeatures=num_features, maxLabel=MAX_CLASS_LABEL, handleInvalid="skip"
    )
    return classifier.setFeaturesCol("features").setLabelCol(label_column)


def _fit_and_reload_model(
    df: DataFrame, num_features: int, job_dir: str
) -> BernoulliNBModel:
    _build_classifier(num_features).fit(df).save(f"{job_dir}/model")
    return BernoulliNBModel.load(f"{job_dir}/model")


def _quarantine_invalid_rows(df: DataFrame, num_features: int, job_dir: str) -> None:
    validated_df = with_status(df, num_features, max_label=MAX_CLASS_LABEL)
    validated_df.filter(~F.col("status").isin("ok", "unlabelled")).write.parquet(
        f"{job_dir}/quarantine"
    )
