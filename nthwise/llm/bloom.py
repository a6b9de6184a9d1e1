"""Join a large DataFrame of hashes to a lookup table of any size, filtering out unmatched rows before the shuffle.

If the table is too large to broadcast, a Bloom filter of bounded size is broadcast instead. All bits for a hash fall
in the same 64-bit word, so the filter is an ordinary table and a membership test is a single lookup. See Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (WEA 2007).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.plans.sizing import fits_broadcast
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 4
# Number of hash bits needed to index a bit in a 64-bit word.
_BIT_INDEX_WIDTH = 6


def join_on_hash(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to a materialized ``lookup`` table on ``key``, a 64-bit hash. ``df`` is evaluated once.

    A small table is broadcast. For a larger one, only rows that pass :func:`apply_bloom_filter` are materialized and
    joined, and hot keys are joined without a shuffle.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key)
    return join_lookup(materialize(apply_bloom_filter(df, lookup, key)), lookup, [key])


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, max_words: int = 1 << 21
) -> DataFrame:
    """Keep rows whose ``key``, a 64-bit hash, may be in the materialized ``lookup`` table, with no false negatives.

    The broadcast filter has at most ``max_words`` rows of two integers. The false positive rate is about 0.5%, and
    rises if the table has more than ``4 * max_words`` hashes. Rows with a null key are always dropped.
    """
    num_words = min(lookup.count() // _HASHES_PER_WORD + 1, max_words)
    word_index = (
        F.shiftrightunsigned(key, _BITS_PER_HASH * _BIT_INDEX_WIDTH) % num_words
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit(key, probe) for probe in range(_BITS_PER_HASH)),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    missing_bits = mask.bitwiseAND(F.bitwise_not("_bits"))
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (missing_bits == 0),
        "semi",
    )


def _bit(key: str, probe: int) -> Column:
    bit_index = F.shiftright(key, probe * _BIT_INDEX_WIDTH).bitwiseAND(
        (1 << _BIT_INDEX_WIDTH) - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
