"""NumPy and Arrow routines that run inside the substring deduplication tasks.

A window's minimiser is the smallest hash among its word n-grams. Identical windows have the same minimiser, and
adjacent windows usually do. A span of windows sharing a minimiser (a super-k-mer) is therefore shuffled to that
minimiser's bucket as a single string, and the bucket receives every occurrence of each of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

# Size in bits of the bitmap of frequent n-grams, which is indexed by n-gram hash.
FREQUENT_BITS = 1 << 26

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LARGEST_HASH = np.iinfo(np.uint64).max
_SALTS = 64
# Header fields of each packed string: document key, offset of the first window, window count and route.
_HEAD = ("order", "text_hash", "start", "windows", "route")


class Route(IntEnum):
    """Strategy for assigning a window to a bucket."""

    MINIMISER = 0
    # Identified as a duplicate on the map side, so it is shuffled without its text.
    SETTLED = 1
    # Contains only frequent n-grams. Salted individually across buckets, which each emit their first occurrence.
    SALTED = 2


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts: ``ids`` index ``vocabulary``, and ``owners`` maps each word to its text."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Words:
        split = pc.ascii_split_whitespace(batch)
        words = split.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_parent_indices(split).filter(non_empty).to_numpy(),
        )

    def starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` words that does not cross a text boundary."""
        end_doc_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_doc_indices)] == end_doc_indices)

    def places(self, starts: np.ndarray) -> np.ndarray:
        """Convert flattened word indices to offsets within their texts."""
        counts = np.bincount(self.owners)
        return starts - (counts.cumsum() - counts)[self.owners[starts]]

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of words into a space-separated string."""
        offsets = np.append(0, lengths.cumsum())
        word_ids = self.ids[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        ]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.vocabulary.take(word_ids)), " "
        )

    def repeats(
        self, starts: np.ndarray, size: int, *sort_keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier window, as ordered by ``sort_keys``.

        Sorting by hash only filters out unique windows. The remaining candidates are compared by their words.
        """
        window_hashes = rolling_hashes(_mix_hash(self.ids.astype(np.uint64)), size)[
            starts
        ]
        hash_order = np.argsort(window_hashes)
        is_run_start = _run_start_mask(window_hashes[hash_order])
        candidates = hash_order[~(is_run_start & np.roll(is_run_start, -1))]
        is_duplicate = np.zeros(len(starts), bool)
        if len(candidates):
            window_bytes = sliding_window_view(self.ids, size)[starts[candidates]].view(
                f"S{size * self.ids.itemsize}"
            )
            _, group_ids = np.unique(window_bytes.ravel(), return_inverse=True)
            candidate_keys = [column[candidates] for column in sort_keys]
            order = np.lexsort([*reversed(candidate_keys), group_ids])
            first_indices = order[_run_start_mask(group_ids[order])][group_ids]
            is_duplicate[candidates] = np.any(
                [key != key[first_indices] for key in candidate_keys], axis=0
            )
        return is_duplicate


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive hashes."""
    window_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        window_hashes *= _MULTIPLIER
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return _mix_hash(window_hashes)


@dataclass(frozen=True)
class Partitioning:
    """Parameters shared by all tasks. Only ``window`` affects the result; the rest affect skew and shuffle size."""

    window: int
    minimiser: int
    buckets: int
    frequent: np.ndarray
    dictionary: bytes

    def pack(self, docs: pa.RecordBatch) -> pa.RecordBatch | None:
        """Pack rows of ``order``, ``text_hash`` and ``text`` into one compressed block of super-k-mers per bucket."""
        words = Words.of(docs["text"])
        starts = words.starts(self.window)
        if not len(starts):
            return None
        doc_indices = words.owners[starts]
        positions = words.places(starts)
        order, text_hash = (docs[name].to_numpy()[doc_indices] for name in _HEAD[:2])
        doc_keys = (order ^ text_hash).view(np.uint64)
        keys, routes = self._routed(words, starts, doc_keys)
        is_duplicate = words.repeats(starts, self.window, order, text_hash, positions)
        keys[is_duplicate], routes[is_duplicate] = doc_keys[is_duplicate], Route.SETTLED

        span_idx = np.flatnonzero(
            _run_start_mask(doc_indices, keys, routes) | (routes == Route.SALTED)
        )
        n_windows = np.diff(span_idx, append=len(starts))
        buckets = (_mix_hash(keys[span_idx]) % np.uint64(self.buckets)).astype(np.int64)
        bucket_order = np.argsort(buckets, kind="stable")
        span_idx = span_idx[bucket_order]
        n_windows = n_windows[bucket_order]
        buckets = buckets[bucket_order]
        strings = words.packed(
            starts[span_idx],
            np.where(is_duplicate[span_idx], 0, n_windows + self.window - 1),
        )
        headers = np.stack(
            [
                order[span_idx],
                text_hash[span_idx],
                positions[span_idx],
                n_windows,
                routes[span_idx],
            ]
        )

        offsets = np.append(np.flatnonzero(_run_start_mask(buckets)), len(buckets))
        bodies = (
            pc.binary_join(pa.LargeListArray.from_arrays(offsets, strings), "\n")
            .cast(pa.binary())
            .to_pylist()
        )
        codec = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )
        blocks = {
            "bucket": buckets[offsets[:-1]],
            "heads": [
                codec.compress(part.tobytes())
                for part in np.split(headers, offsets[1:-1], axis=1)
            ],
            "strings": [codec.compress(body) for body in bodies],
        }
        return pa.record_batch(blocks)

    def count(self, blocks: pa.Table) -> pa.Table:
        """Return a bucket's duplicate spans, plus the first occurrence of each salted window with its ``words``."""
        codec = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )
        headers, bodies = (
            [codec.decompress(part) for part in blocks[col].to_pylist()]
            for col in ("heads", "strings")
        )
        order, text_hash, start, n_windows, routes = np.hstack(
            [np.frombuffer(part, np.int64).reshape(len(_HEAD), -1) for part in headers]
        )
        strings = pc.split_pattern(
            pa.array(bodies, pa.binary()).view(pa.string()), "\n"
        ).flatten()

        words = Words.of(strings)
        starts = words.starts(self.window)
        string_indices = words.owners[starts]
        positions = start[string_indices] + words.places(starts)
        is_duplicate = words.repeats(
            starts,
            self.window,
            order[string_indices],
            text_hash[string_indices],
            positions,
        )
        span_idx = np.flatnonzero(_run_start_mask(string_indices, is_duplicate))
        lengths = np.diff(span_idx, append=len(starts))[is_duplicate[span_idx]]
        unresolved = string_indices[
            ~is_duplicate & (routes[string_indices] == Route.SALTED)
        ]
        span_idx = span_idx[is_duplicate[span_idx]]
        resolved = np.flatnonzero(routes == Route.SETTLED)

        passthrough = np.concatenate([resolved, unresolved])
        output_indices = np.concatenate([string_indices[span_idx], passthrough])
        return pa.table(
            {
                "order": order[output_indices],
                "text_hash": text_hash[output_indices],
                "start": np.concatenate([positions[span_idx], start[passthrough]]),
                "windows": np.concatenate([lengths, n_windows[passthrough]]),
                "words": pa.concat_arrays(
                    [
                        pa.nulls(len(span_idx) + len(resolved), pa.string()),
                        strings.take(unresolved),
                    ]
                ),
            }
        )

    def _routed(
        self, words: Words, starts: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's partition key and route. Frequent n-grams are excluded as minimisers to avoid skew."""
        hashes = words.hashes()
        ngrams = rolling_hashes(hashes, self.minimiser)
        slots = ngrams % np.uint64(FREQUENT_BITS)
        ngrams[
            (self.frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63)))
            & np.uint64(1)
            == 1
        ] = _LARGEST_HASH
        keys = sliding_window_view(ngrams, len(hashes) - self.window + 1).min(axis=0)[
            starts
        ]
        salted = keys == _LARGEST_HASH
        if salted.any():
            keys[salted] = rolling_hashes(hashes, self.window)[starts[salted]] + salts[
                salted
            ] % np.uint64(_SALTS)
        return keys, np.where(salted, Route.SALTED, Route.MINIMISER)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed
