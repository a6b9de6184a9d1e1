"""Text classification pipeline and token statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.functions.text import tokenize
from nthwise.ml.classifier import DEFAULT_MAX_LABEL, BernoulliNB
from nthwise.ml.examples import is_class_label
from nthwise.ml.features import DEFAULT_HASH_WIDTH, TermHasher, TextTokenizer
from nthwise.plans.search import evaluate_once


def text_classifier(
    text: str,
    label: str,
    *,
    width: int = DEFAULT_HASH_WIDTH,
    smoothing: float = 1.0,
    max_label: int = DEFAULT_MAX_LABEL,
    handle_invalid: str = "error",
) -> Pipeline:
    """Build a Pipeline that tokenizes, hashes and classifies text.

    Rows with null text, or without a whole-number label from 0 to ``max_label``, fail the fit. With
    ``handle_invalid="skip"``, they are excluded from training instead.
    """
    classifier = BernoulliNB(labelCol=label, numFeatures=width, smoothing=smoothing)
    return Pipeline(
        stages=[
            TextTokenizer(inputCol=text, outputCol="tokens"),
            TermHasher(
                inputCol="tokens", outputCol="features", numFeatures=width, binary=True
            ),
            classifier.setMaxLabel(max_label).setHandleInvalid(handle_invalid),
        ]
    )


def build_hashed_examples(
    df: DataFrame, text: str, label: str, widths: Sequence[int]
) -> DataFrame:
    """Build one example per row and hash ``width``, tokenizing the text only once."""
    tokens_df = df.select(
        F.col(label).cast("double").alias("label"),
        tokenize(F.col(text)).alias("tokens"),
    )
    feature_structs = []
    for width in widths:
        tokens_df = TermHasher(
            inputCol="tokens", outputCol=f"_at{width}", numFeatures=width
        ).transform(tokens_df)
        feature_structs.append(
            F.struct(
                F.lit(width).alias("width"),
                F.unwrap_udt(f"_at{width}")["indices"].alias("active"),
            )
        )
    return tokens_df.select("label", F.inline(F.array(*feature_structs)))


def count_class_tokens(df: DataFrame, text: str, label: str) -> DataFrame:
    """Compute the document frequency (``set_rows``) and total ``occurrences`` per ``label`` and ``token``."""
    text_df = df.select(
        F.col(label).cast("double").alias("label"), F.col(text).alias("text")
    )
    tokens_df = evaluate_once(
        text_df.filter(is_class_label(F.col("label"))),
        "tokens",
        F.sort_array(tokenize(F.col("text"))),
    )
    exploded_df = tokens_df.select(
        "label", "tokens", F.posexplode("tokens").alias("place", "token")
    )
    # The array is sorted, so a token's first occurrence is the one that differs from the previous element.
    is_first_occurrence = ~F.get("tokens", F.col("place") - 1).eqNullSafe(
        F.col("token")
    )
    return (
        exploded_df.select("label", "token", is_first_occurrence.alias("first_use"))
        .groupBy("label", "token")
        .agg(
            F.count_if("first_use").alias("set_rows"), F.count("*").alias("occurrences")
        )
    )


def find_hash_collisions(
    df: DataFrame, text: str, *, width: int = DEFAULT_HASH_WIDTH
) -> DataFrame:
    """Find each ``feature`` index that multiple distinct tokens hash to.

    Returns the number of distinct ``tokens``, their total ``occurrences`` and the most frequent one (``top_token``).
    """
    exploded_df = df.select(F.explode(tokenize(F.col(text))).alias("token"))
    vocabulary = (
        exploded_df.groupBy("token")
        .agg(F.count("*").alias("n"))
        .withColumn("alone", F.array("token"))
    )
    hashed_df = TermHasher(
        inputCol="alone", outputCol="vector", numFeatures=width
    ).transform(vocabulary)
    feature_stats = hashed_df.groupBy(
        F.unwrap_udt("vector")["indices"][0].alias("feature")
    ).agg(
        F.count("*").alias("tokens"),
        F.sum("n").alias("occurrences"),
        F.min(F.struct(-F.col("n"), "token"))["token"].alias("top_token"),
    )
    return feature_stats.filter(F.col("tokens") > 1)
