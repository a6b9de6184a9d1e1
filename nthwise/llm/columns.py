"""Column expressions for strings and arrays. All run in roughly linear time in the input length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all leftmost non-overlapping matches of ``pattern``, or the given capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def cumulative_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) steps, doubling the stride at each step."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<bigint>"), scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, a struct of zero-based ``start`` and exclusive ``end`` in code points."""

    # Seeking to a code point scans all preceding ones, so start from the chunk where the span begins.
    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            F.floor(span[bound] / _CHUNK_CHARS).cast("int")
            for bound in ("start", "end")
        )
        chunk_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substr(
            chunk_text, span["start"] % _CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    text_chunks = matches(text, f"(?s).{{1,{_CHUNK_CHARS}}}+")
    return let(
        text_chunks,
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )


def window_starts(length: Column, size: Column | int) -> Column:
    """Return the zero-based start index of each sliding window of ``size``, or null if the sequence is too short."""
    return F.when(length >= size, F.sequence(F.lit(0), length - size))
