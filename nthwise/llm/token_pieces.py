"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from nthwise.arguments import require_positive
from nthwise.llm.corpus import BatchTransform, split_batches_by_bytes, texts

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 16 << 20
_WORD_BATCH_SIZE = 2048
# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE_TEXT = "It's  a\tTest,\n\nof 12 wörds .\r\nAnd\x0bso\x0con "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.

    Each document is encoded using a ``tokenizers`` JSON file, without special tokens, and ``eos_id`` is appended;
    null or empty text yields only that id. Documents longer than ``max_length`` are split into pieces of that length
    plus a remainder. ``ids`` holds little-endian uint32 values. Duplicate input rows each produce their own pieces.
    """
    splitter = make_piece_splitter(
        docs.sparkSession, tokenizer_path, max_length, eos_id
    )
    return texts(docs).select("doc_id", "text").mapInArrow(splitter, PIECE_SCHEMA)


def make_piece_splitter(
    spark: SparkSession, tokenizer_path: str, max_length: int, eos_id: int
) -> BatchTransform:
    """Build the transform that :func:`token_pieces` applies to batches of ``doc_id`` and ``text``."""
    require_positive("max_length", max_length)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    piece_bytes = max_length * ID_TYPE.itemsize

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            documents = [
                ids + eos_bytes
                for ids in broadcast.value["encoder"].encode(batch["text"])
            ]
            positions = [
                (row, start)
                for row, ids in enumerate(documents)
                for start in range(0, len(ids), piece_bytes)
            ]
            pieces = pa.array(
                [
                    documents[row][start : start + piece_bytes]
                    for row, start in positions
                ],
                pa.binary(),
            )
            rows, starts = np.array(positions).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": (starts // piece_bytes).astype(np.int32),
                    "start": starts // ID_TYPE.itemsize,
                    "length": pc.binary_length(pieces).to_numpy().astype(np.int64)
                    // ID_TYPE.itemsize,
                    "ids": pieces,
                }
            )
        # The worker outlives the task, and Arrow's pool would otherwise retain the scratch memory used by the slices.
        pa.default_memory_pool().release_unused()

    return tokenize_and_split


class Encoder:
    """Tokenizer wrapper. If whitespace is ignored, words are deduplicated per batch and common words are cached."""

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._whole(_WHITESPACE_PROBE_TEXT) == b"".join(
            self._words(_WHITESPACE_PROBE_TEXT.split()).to_pylist()
        )
        # Storing the word cache as Arrow columns takes a fifth of the memory of a dict.
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self.cache_bytes = cache_bytes

    def encode(self, batch: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        if not self.by_word:
            return [self._whole(text) for text in batch.to_pylist()]
        split = pc.ascii_split_whitespace(batch)
        encoded = split.flatten().dictionary_encode()
        token_ids = self._remembered(encoded.dictionary.cast(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, token_ids.take(encoded.indices)),
            b"",
        ).to_pylist()

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing only cache misses. ``words`` must be distinct."""
        indices = pc.index_in(self.known["word"], value_set=words)
        cached_ids = self.known["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        uncached = words.take(misses)
        new_ids = [
            self._words(uncached[i : i + _WORD_BATCH_SIZE].to_pylist())
            for i in range(0, len(uncached), _WORD_BATCH_SIZE)
        ]
        # Common words appear early, so no eviction is needed once the cache is full.
        if new_ids and self.known.nbytes < self.cache_bytes:
            self.known = pa.concat_tables(
                [
                    self.known,
                    pa.table({"word": uncached, "ids": pa.concat_arrays(new_ids)}),
                ]
            )
        ids = pa.chunked_array(
            [*cached_ids.chunks, *new_ids], pa.binary()
        ).combine_chunks()
        return ids.take(np.argsort(np.append(hits, misses)))

    def _whole(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _words(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), np.array(encoding.ids, ID_TYPE))
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
