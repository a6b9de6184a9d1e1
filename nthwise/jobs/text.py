"""Jobs that tokenize, hash and classify text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.functions.columns import literal_array
from nthwise.jobs.inputs import MAX_CLASS_LABEL
from nthwise.ml.evaluation import train_test_split
from nthwise.ml.examples import invalidate_labels_above
from nthwise.ml.features import DEFAULT_HASH_WIDTH, TermHasher, TextTokenizer
from nthwise.ml.text import count_class_tokens, find_hash_collisions, text_classifier
from nthwise.ml.tuning import search_hash_width
from nthwise.plans.skew import repartition_if_small
from nthwise.sources.tables import read_table


def tokenize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listing names into arrays of lowercase tokens."""
    return _load_tokenized_listings(spark, data_dir).select(
        "listing_id", "tokenized_name"
    )


def hash_name_terms(
    spark: SparkSession, data_dir: str, *, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Encode listing names as sparse term-frequency vectors using feature hashing, which needs no vocabulary."""
    hasher = TermHasher(inputCol="tokenized_name", outputCol="terms", numFeatures=width)
    vector = F.unwrap_udt("terms")
    hashed = hasher.transform(_load_tokenized_listings(spark, data_dir))
    return hashed.select(
        "listing_id",
        vector["indices"].alias("indices"),
        vector["values"].alias("counts"),
    )


def class_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing names containing each token per class, as a readable view of the classifier's counts."""
    return count_class_tokens(
        invalidate_labels_above(_load_listings(spark, data_dir), MAX_CLASS_LABEL),
        "name",
        "label",
    )


def hash_collisions(
    spark: SparkSession, data_dir: str, *, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Find feature hash collisions between distinct tokens, to check whether ``width`` is large enough."""
    return find_hash_collisions(_load_listings(spark, data_dir), "name", width=width)


def text_classify(
    spark: SparkSession, data_dir: str, *, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Train a classifier on the raw names of labelled listings and predict a category for every listing."""
    listings = _load_listings(spark, data_dir)
    model = text_classifier(
        "name", "label", width=width, max_label=MAX_CLASS_LABEL, handle_invalid="skip"
    ).fit(listings)
    return model.transform(listings).select("listing_id", "prediction", "score")


def document_classify_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = ("de", "en", "es", "fr"),
) -> DataFrame:
    """Predict the language of each held-out document with a classifier trained on the remaining documents."""
    lang_codes = literal_array(languages, "string")
    documents = read_table(spark, data_dir, "documents").filter(
        F.isnotnull("text") & F.col("lang").isin(*languages)
    )
    labelled = repartition_if_small(documents).withColumn(
        "label", F.array_position(lang_codes, F.col("lang")) - 1
    )
    train_df, test_df = train_test_split(labelled, "doc_id")
    classifier = text_classifier(
        "text", "label", max_label=len(languages) - 1, handle_invalid="skip"
    )
    predictions = classifier.fit(train_df).transform(test_df)
    predicted_lang = F.get(lang_codes, F.col("prediction").cast("int")).alias(
        "predicted_lang"
    )
    return predictions.select("doc_id", "lang", predicted_lang, "score")


def hash_width_search(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[int] = (256, 4096, 32_768, 262_144),
) -> DataFrame:
    """Evaluate the holdout accuracy of the listing name classifier at each hash width."""
    train_df, test_df = train_test_split(
        invalidate_labels_above(_load_listings(spark, data_dir), MAX_CLASS_LABEL),
        "listing_id",
    )
    return search_hash_width(train_df, test_df, "name", "label", widths)


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "listings"))


def _load_tokenized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTokenizer(inputCol="name", outputCol="tokenized_name").transform(
        read_table(spark, data_dir, "listings")
    )
