"""Exact substring deduplication using super-k-mer partitioning.

Sliding windows of words are packed into spans and shuffled to buckets, and each bucket sorts its windows to find
duplicates; see :mod:`nthwise.llm.superkmers`. Bucket skew is limited in three ways. Each task deduplicates locally
before the shuffle. N-grams that are frequent in a sample are never used as partition keys. Windows containing only
frequent n-grams, as in boilerplate, are salted across buckets, and each bucket's first occurrences are then compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.arguments import require_positive
from nthwise.llm.corpus import split_batches_by_bytes, texts
from nthwise.llm.superkmers import FREQUENT_BITS, Partitioning, Words, rolling_hashes
from nthwise.plans.workspace import materialize

_SLICE_BYTES = 2 << 20
_MINIMISER_WORDS = 4
# An n-gram is frequent if it occurs at least bucket_bytes / _BYTES_PER_FREQUENT_RUN times in the corpus.
_BYTES_PER_FREQUENT_RUN = 1024
# The sampling fraction is chosen so that an n-gram at that threshold is sampled about this many times.
_SAMPLED_OCCURRENCES = 16
_DICTIONARY_BYTES = 1 << 16
_DICTIONARY_SAMPLES = 4000
_DICTIONARY_SAMPLE_BYTES = 500
_DOCUMENT_KEYS = ["order", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` per row.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if it is part of a
    sequence of ``window`` words that also starts earlier in the input: in a document with a smaller id, or earlier
    in the same document. Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort
    last, and different texts sharing an id are ordered by hash. Rows with the same id and text count as one document.

    One bucket is created per ``bucket_bytes`` of text; processing it takes about 50 times that much memory.
    """
    require_positive("window", window)
    require_positive("bucket_bytes", bucket_bytes)
    max_id = F.lit(np.iinfo(np.int64).max)
    df = texts(docs).select(
        "doc_id",
        F.coalesce("doc_id", max_id).alias("order"),
        "doc_key.text_hash",
        "text",
    )
    duplicates = _repeated_windows(
        df.drop("doc_id"), _plan_partitioning(df.select("text"), window, bucket_bytes)
    )
    span = F.array("start", F.col("start") + F.col("windows") + window - 1)
    removal_spans = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set(span).alias("stretches")
    )
    joined = df.join(removal_spans, _DOCUMENT_KEYS, "left").select(
        "doc_id", "text", "stretches"
    )
    return joined.mapInArrow(
        _remove_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def _repeated_windows(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(
            None,
            map(
                partitioning.pack, split_batches_by_bytes(batches, "text", _SLICE_BYTES)
            ),
        )

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        return partitioning.count(blocks)

    buckets = df.mapInArrow(
        pack_batches, "bucket bigint, heads binary, strings binary"
    ).groupBy("bucket")
    schema = (
        "order bigint, text_hash bigint, start bigint, windows bigint, words string"
    )
    candidates = materialize(buckets.applyInArrow(find_duplicates, schema))
    rank = F.rank().over(Window.partitionBy("words").orderBy(*_DOCUMENT_KEYS, "start"))
    salted_duplicates = (
        candidates.filter(F.isnotnull("words"))
        .withColumn("copy", rank)
        .filter(F.col("copy") > 1)
    )
    return candidates.filter(F.isnull("words")).unionByName(
        salted_duplicates.drop("copy")
    )


def _plan_partitioning(df: DataFrame, window: int, bucket_bytes: int) -> Partitioning:
    total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        total_bytes // bucket_bytes, 4 * settings.parallelism(df.sparkSession)
    )
    ngram_size = min(_MINIMISER_WORDS, window)
    sample = df.sample(
        min(1.0, _SAMPLED_OCCURRENCES * _BYTES_PER_FREQUENT_RUN / bucket_bytes),
        seed=window,
    )
    return Partitioning(
        window,
        ngram_size,
        n_buckets,
        _frequent_runs(sample, ngram_size),
        _compression_dictionary(df),
    )


def _frequent_runs(sample: DataFrame, size: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            words = Words.of(batch["text"])
            hashes, counts = np.unique(
                rolling_hashes(words.hashes(), size)[words.starts(size)],
                return_counts=True,
            )
            yield pa.record_batch({"run": hashes.view(np.int64), "n": counts})

    ngram_counts = (
        sample.mapInArrow(count_ngrams, "run bigint, n bigint")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
    )
    frequent = ngram_counts.filter(F.col("n") >= _SAMPLED_OCCURRENCES / 2)
    slots = frequent.select(F.pmod("run", F.lit(FREQUENT_BITS)).alias("slot"))
    bitmasks = (
        slots.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(FREQUENT_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap.view(np.uint64)


def _compression_dictionary(df: DataFrame) -> bytes:
    """Train a shared zstd dictionary so tiny blocks compress well; with many buckets, each holds a string or two."""
    snippets = df.select(
        F.substring(F.col("text").cast("binary"), 1, _DICTIONARY_SAMPLE_BYTES)
    )
    samples = snippets.limit(_DICTIONARY_SAMPLES).collect()
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in samples], k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def remove_from_text(
        text: bytes, spans: list[list[int]] | None
    ) -> tuple[int, int, bytes]:
        if spans is None:
            return len(text.split()), 0, text
        words = re.findall(rb"\s*\S+\s*", text)
        keep_mask = np.ones(len(words), bool)
        for start, end in spans:
            keep_mask[start:end] = False
        return (
            len(words),
            len(words) - int(keep_mask.sum()),
            b"".join(compress(words, keep_mask.tolist())),
        )

    for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
        results = map(
            remove_from_text,
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["stretches"].to_pylist(),
        )
        n_words, n_removed, remaining = map(pa.array, zip(*results, strict=True))
        columns = [batch["doc_id"], n_words, n_removed, remaining.view(pa.string())]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])
