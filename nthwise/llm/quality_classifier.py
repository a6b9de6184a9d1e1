"""Score text quality with an additive model over a small set of interpretable features."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from nthwise.llm.corpus import texts
from nthwise.llm.repetition import repeated_words
from nthwise.plans.workspace import pin

# Each class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~+=_",
    "markup": b"|<>{}[]/\\",
    "non_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
# These classes also yield a maximum per-line fraction, so clean lines cannot dilute the signal.
_JUNK_CLASSES = {
    name: np.isin(np.arange(256), list(_BYTE_CLASSES[name]))
    for name in ("symbols", "markup")
}
_IS_LETTER = np.isin(
    np.arange(256), list(string.ascii_letters.encode() + _BYTE_CLASSES["non_ascii"])
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_EXCERPT_WORDS = 16

FEATURES = (
    *(
        "words",
        "alphabetic_words",
        "bytes_per_word",
        "words_per_line",
        "distinct_words",
        "doubled_words",
    ),
    *(
        "repeated_words",
        "repeated_lines",
        "finished_lines",
        "doubled_marks",
        "loose_marks",
        *_BYTE_CLASSES,
    ),
    *(f"worst_line_{name}" for name in _JUNK_CLASSES),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a binary classifier on text features, using ``quality`` (0 or 1) from ``labels`` joined on ``doc_id``.

    Each labelled document yields two examples: its full text and a short excerpt from :func:`sample_excerpt`.
    Features have much higher variance on short texts, and labelled datasets contain too few of them to capture it.

    Training uses at most ``max_training_rows`` examples, from the documents with the smallest ID hashes. Features are
    extracted in Spark, so no text is collected to the driver for boosting. A label is used only if its document exists
    and all of that document's 0/1 labels agree. With no usable labels, every score is 0.5.
    """
    require_positive("max_training_rows", max_training_rows)
    quality = F.col("quality").cast("double")
    valid_labels = labels.select(F.col("doc_id").cast("bigint"), quality).filter(
        quality.isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
        .filter(quality.isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        texts(docs).select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = pin(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            (max_training_rows + 1) // 2
        )
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = pa.array(
                [sample_excerpt(text.as_py()) for text in batch["text"]], pa.binary()
            )
            for text_array in (batch["text"], excerpts):
                columns = [
                    batch["doc_id"],
                    batch["quality"],
                    *extract_text_features(text_array).T,
                ]
                yield pa.record_batch(columns, ["doc_id", "quality", *FEATURES])

    labelled = (
        texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", quality, F.col("text").cast("binary"))
    )
    double_fields = ", ".join(f"{name} double" for name in ("quality", *FEATURES))
    featurized = labelled.mapInArrow(
        featurize_batches, f"doc_id bigint, {double_fields}"
    )
    # Documents may have duplicate IDs, so apply the limit to the example rows as well.
    examples = (
        featurized.orderBy(F.xxhash64("doc_id"), *FEATURES)
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, examples["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for every row in one scan with no shuffle.

    Null text is treated as empty, with all features 0. Identical texts get identical scores.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(extract_text_features(batch["text"]))
            yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

    return (
        texts(docs)
        .select("doc_id", F.col("text").cast("binary"))
        .mapInArrow(score_batches, "doc_id bigint, score double")
    )


def sample_excerpt(text: bytes, size: int = _EXCERPT_WORDS) -> bytes:
    """Return up to ``size`` consecutive words, preserving inner whitespace, at an offset based on the text's hash."""
    words = re.findall(rb"\S+\s*", text)
    start = zlib.crc32(text) % max(len(words) - size + 1, 1)
    return b"".join(words[start : start + size]).strip()


def extract_text_features(batch: pa.Array) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per UTF-8 text."""
    features = np.zeros((len(batch), len(FEATURES)))
    for row, text in zip(features, batch, strict=True):
        row[:] = _compute_text_metrics(text.as_py())
    return features


def _compute_text_metrics(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_values = np.frombuffer(text, np.uint8)
    pre_punct_indices = np.flatnonzero(_IS_PUNCTUATION[byte_values[1:]])
    return [
        len(words),
        np.count_nonzero(
            _IS_LETTER[np.frombuffer(bytes(word[0] for word in words), np.uint8)]
        ),
        len(text) / len(words),
        len(words) / len(lines),
        len(set(words)) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        repeated_words(words, 5) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        np.count_nonzero(
            byte_values[pre_punct_indices] == byte_values[pre_punct_indices + 1]
        )
        / len(words),
        np.count_nonzero(byte_values[pre_punct_indices] <= ord(" ")) / len(words),
        *np.bincount(byte_values, minlength=256) @ _IN_CLASS / len(text),
        *(
            _max_line_fraction(byte_values, in_class[byte_values])
            for in_class in _JUNK_CLASSES.values()
        ),
    ]


def _max_line_fraction(byte_values: np.ndarray, class_mask: np.ndarray) -> float:
    if not class_mask.any():
        return 0.0
    line_starts = np.append(0, np.flatnonzero(byte_values[:-1] == ord("\n")) + 1)
    return (
        np.add.reduceat(class_mask, line_starts)
        / np.diff(line_starts, append=len(byte_values))
    ).max()
