"""Shared helpers for operators on document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.functions.columns import named
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.workspace import materialize

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def texts(docs: DataFrame) -> DataFrame:
    """Project documents onto a fixed set of columns to avoid name collisions.

    The columns are ``doc_id``, ``text`` (never null), ``document`` (the full input row) and ``doc_key``. The
    key combines the ID with a hash of the text to distinguish documents with null or duplicate IDs.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    text = F.coalesce("text", F.lit("")).alias("text")
    key = F.struct(doc_id, F.xxhash64(text).alias("text_hash"))
    return docs.select(
        doc_id,
        text,
        key.alias("doc_key"),
        F.struct(*map(named, docs.columns)).alias("document"),
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded`` on ``doc_key``, preserving all input columns."""
    keys = broadcast_if_small(materialize(excluded.select("doc_key")))
    return texts(docs).join(keys, "doc_key", "anti").select("document.*")


def replace_document_text(results: DataFrame, text: Column) -> DataFrame:
    """Return each result's ``document`` with its text replaced and ``n_chars`` recomputed, if present.

    Null text stays null.
    """
    document = F.col("document")
    updated = results.select(
        document, F.when(document["text"].isNotNull(), text).alias("text")
    )
    replacements = {"text": F.col("text"), "n_chars": F.length("text")}
    return updated.select(
        *(
            replacements.get(field.name, document[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in results.schema["document"].dataType
        )
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of ``column``, not counting its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (lengths.cumsum() - lengths) // size, return_index=True, return_counts=True
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)
