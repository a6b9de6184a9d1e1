"""Validate labelled examples and convert them to the common schema used for training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import ColumnNames, as_name_list, require_positive
from nthwise.functions.features import FeatureAccessor, read_features
from nthwise.plans.search import evaluate_once

# Largest label for which the class count fits in a 32-bit int. Any lower limit is up to the caller.
MAX_SUPPORTED_LABEL = (1 << 31) - 2


def is_class_label(label: Column, max_label: int = MAX_SUPPORTED_LABEL) -> Column:
    """Check whether a double label is a whole number from 0 to ``max_label``."""
    return label.between(0, max_label) & (label == F.rint(label))


def invalidate_labels_above(
    df: DataFrame, max_label: int, label: str = "label"
) -> DataFrame:
    """Replace labels above ``max_label`` with the invalid label -1, for data that uses them as error codes."""
    label_value = F.col(label).cast("double")
    return df.withColumn(
        label, F.when(label_value > max_label, -1.0).otherwise(label_value)
    )


def resolve_features(df: DataFrame, features: str) -> FeatureAccessor:
    """Return an accessor for the feature column based on its data type."""
    return read_features(F.col(features), df.schema[features].dataType)


def example_status(
    df: DataFrame,
    width: int,
    features: str = "features",
    label: str = "label",
    *,
    max_label: int = MAX_SUPPORTED_LABEL,
) -> Column:
    """Return ``ok`` for a valid training row, otherwise its feature error, ``unlabelled`` or ``bad_label``."""
    label_value = F.col(label).cast("double")
    is_valid_label = is_class_label(label_value, max_label)
    label_status = (
        F.when(label_value.isNull(), "unlabelled")
        .when(is_valid_label, "ok")
        .otherwise("bad_label")
    )
    return F.coalesce(resolve_features(df, features).defect(width), label_status)


def with_status(
    df: DataFrame,
    width: int,
    features: str = "features",
    label: str = "label",
    *,
    max_label: int = MAX_SUPPORTED_LABEL,
) -> DataFrame:
    """Add each row's :func:`example_status` as ``status`` and cast the label to double."""
    status = example_status(df, width, features, label, max_label=max_label)
    return evaluate_once(df, "status", status).withColumn(
        label, F.col(label).cast("double")
    )


def with_active_features(
    df: DataFrame, width: int, features: str = "features", name: str = "active"
) -> DataFrame:
    """Add an array column of active feature indices, which is null for rows with invalid features."""
    accessor = resolve_features(df, features)
    active = F.when(
        accessor.defect(require_positive("width", width)).isNull(), accessor.active
    )
    return evaluate_once(df.withColumn(name, active), name, F.col(name))


def as_examples(
    df: DataFrame,
    width: int,
    features: str = "features",
    label: str = "label",
    *,
    keep: ColumnNames = (),
) -> DataFrame:
    """Convert all rows to the *example* schema: the ``keep`` columns, a double ``label`` and ``active`` features."""
    active_df = with_active_features(df, width, features, "_active")
    return active_df.select(
        *as_name_list(keep),
        F.col(label).cast("double").alias("label"),
        F.col("_active").alias("active"),
    )


def usable(examples: DataFrame) -> DataFrame:
    """Return the examples with valid features."""
    return examples.filter(F.isnotnull("active"))


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Return the examples with valid features and a valid label, for training or evaluation."""
    return usable(examples).filter(is_class_label(F.col("label")))


def unlabelled(examples: DataFrame) -> DataFrame:
    """Return the examples with valid features and a null label."""
    return usable(examples).filter(F.isnull("label"))


def explode_active_features(examples: DataFrame) -> DataFrame:
    """Explode each labelled example into one row per active ``feature``."""
    return (
        filter_labelled(examples)
        .withColumn("feature", F.explode("active"))
        .drop("active")
    )


def infer_width(df: DataFrame, features: str = "features") -> int:
    """Infer the number of features, raising ``ValueError`` if the data is empty or the widths differ."""
    width = resolve_features(df, features).width
    min_width, max_width = df.agg(F.min(width), F.max(width)).first()
    if min_width is None:
        raise ValueError("the training set is empty")
    if min_width != max_width:
        raise ValueError(
            f"feature widths range from {min_width} to {max_width}; state the width that is meant"
        )
    return max_width


def summarize_training(
    df: DataFrame, width: int, features: str = "features", label: str = "label"
) -> DataFrame:
    """Return a single-row summary of row counts, class counts and the range of feature widths.

    ``num_classes`` is the highest training label plus 1, and ``classes_present`` counts distinct training labels.
    """
    accessor = resolve_features(df, features)
    label_value = F.col(label).cast("double")
    validation_df = df.select(
        accessor.defect(width).isNull().alias("usable"),
        accessor.width.alias("width"),
        label_value.alias("label"),
    )
    training_label = F.when(
        F.col("usable") & is_class_label(F.col("label")), F.col("label").cast("int")
    )
    return validation_df.agg(
        F.count("*").alias("total_rows"),
        F.count_if("usable").alias("usable_rows"),
        F.count(training_label).alias("training_rows"),
        (F.max(training_label) + 1).alias("num_classes"),
        F.size(F.collect_set(training_label)).alias("classes_present"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )
