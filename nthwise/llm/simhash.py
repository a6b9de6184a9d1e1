"""Detect near duplicates using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each indexed in its own hash table. Two fingerprints within a small Hamming
distance must be even closer in at least one segment, so each fingerprint probes a small Hamming ball around each of
its segments and verifies candidates by their full distance. See Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing" (CVPR 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.columns import literal_array
from nthwise.llm.components import connected_components
from nthwise.llm.corpus import texts, without
from nthwise.llm.repetition import word_ngrams
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_key`` and the 64-bit SimHash ``fingerprint``, as a signed bigint, for every row.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes.
    Text with fewer words forms a single shingle; null or blank text has fingerprint 0.
    """
    require_positive("shingle_words", shingle_words)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhashes = pa.array(
                [_simhash(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.select(["doc_key"]).append_column("fingerprint", simhashes)

    keyed_docs = texts(docs).select("doc_key", F.col("text").cast("binary"))
    return keyed_docs.mapInArrow(
        fingerprint_batches,
        keyed_docs.select("doc_key").schema.add("fingerprint", "long"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, n_segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` and ``first_key`` for every row.

    Documents are linked if their :func:`fingerprints` differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ID in the row's connected component, and ``first_key`` is that document's key. Null IDs sort last, so a
    component's ID is null only if all its document IDs are null. Blank texts are grouped like any others.

    Text is read once and never shuffled. Identical fingerprints are deduplicated before the search.
    """
    simhashes = materialize(fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("anonymous"), "doc_key")
    distinct_simhashes = materialize(
        simhashes.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )

    components = connected_components(
        hamming_edges(distinct_simhashes, max_distance, n_segments)
    )
    with_components = distinct_simhashes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_components.filter((F.col("n") > 1) | F.isnotnull("component"))
    members = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["doc_key"].alias("first_key")
    )
    representative_lookup = join_lookup(
        members, materialize(representatives), ["component"]
    ).select("fingerprint", "first_key")

    first_key = F.coalesce("first_key", "doc_key")
    return join_lookup(
        simhashes, representative_lookup, ["fingerprint"], "left"
    ).select(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        first_key.alias("first_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest ID from each group in :func:`near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_representative = (F.col("doc_key") == F.col("first_key")).alias("leads")
    key_counts = groups.groupBy("doc_key", is_representative).agg(
        F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_counts.filter(~F.col("leads") | (F.col("n") > 1)))
    unique_docs = without(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("leads").select("doc_key")
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = (
        texts(docs)
        .join(broadcast_if_small(repeated_representatives), "doc_key", "semi")
        .dropDuplicates(["doc_key"])
    )
    return unique_docs.union(deduplicated.select("document.*"))


def hamming_edges(
    simhashes: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return edges (``a``, ``b``) of at most ``max_distance`` bits that transitively connect all pairs that close.

    ``simhashes`` must be materialized and have distinct ``fingerprint`` values. Buckets larger than
    ``max_bucket_size`` are skipped to avoid an all-pairs comparison; fingerprints that probe them fall back to a
    meet-in-the-middle search. This bounds the work per fingerprint while preserving connectivity.
    """
    if max_distance < 0 or not 1 <= n_segments <= _BITS:
        raise ValueError(
            f"max_distance must not be negative, and segments must be from 1 to {_BITS}"
        )
    fingerprint = F.col("fingerprint")
    candidate = F.col("other")
    bucket_keys = ["mask", "bits"]
    probe_specs = _segment_probes(max_distance, n_segments)
    segmented = simhashes.select(
        fingerprint,
        F.inline(literal_array(probe_specs, "struct<mask:bigint,flips:array<bigint>>")),
    )
    segmented = segmented.withColumn("bits", fingerprint.bitwiseAND(F.col("mask")))

    hot_buckets = materialize(
        segmented.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(*bucket_keys)
    )
    entries = segmented.select(*bucket_keys, fingerprint.alias("other")).join(
        broadcast_if_small(hot_buckets), bucket_keys, "anti"
    )
    segment_index = entries.unionByName(hot_buckets, allowMissingColumns=True)

    # Distance is symmetric, so only the higher of two neighbouring buckets needs to probe the lower.
    all_probes = segmented.withColumn("probe", F.explode("flips")).withColumn(
        "probe", F.expr("bits ^ probe")
    )
    probes = all_probes.filter(F.col("probe") <= F.col("bits")).select(
        fingerprint, "mask", F.col("probe").alias("bits")
    )
    within_distance = F.bit_count(fingerprint.bitwiseXOR(candidate)).between(
        1, max_distance
    )
    hits = materialize(
        probes.join(segment_index, bucket_keys)
        .filter(candidate.isNull() | within_distance)
        .select(fingerprint, candidate)
    )

    edges = hits.filter(candidate.isNotNull()).toDF("a", "b")
    if hot_buckets.isEmpty():
        return edges
    return edges.union(
        _link_by_half_radius(
            hits.filter(candidate.isNull()).select(fingerprint).distinct(), max_distance
        )
    )


def _link_by_half_radius(simhashes: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints whose half-radius Hamming balls share a point to one representative near that point."""
    fingerprint = F.col("fingerprint")
    flip = F.col("flip")
    flips = literal_array(_flip_masks(range(_BITS), (max_distance + 1) // 2), "bigint")
    within_inner_radius = F.bit_count(flip) <= max_distance // 2
    by_midpoint = simhashes.withColumn("flip", F.explode(flips)).groupBy(
        fingerprint.bitwiseXOR(flip)
    )
    midpoints = by_midpoint.agg(
        F.min(F.when(within_inner_radius, fingerprint)).alias("a"),
        F.collect_list(fingerprint).alias("visitors"),
    )
    return midpoints.filter(F.isnotnull("a") & (F.size("visitors") > 1)).select(
        "a", F.explode("visitors").alias("b")
    )


def _segment_probes(max_distance: int, n_segments: int) -> list[dict]:
    """Return each segment's mask and bit flips to probe. The radii, each plus 1, sum to ``max_distance + 1``."""
    radius, remainder = divmod(max_distance, n_segments)
    probe_specs = []
    for segment in range(n_segments):
        positions = range(
            segment * _BITS // n_segments, (segment + 1) * _BITS // n_segments
        )
        if flips := _flip_masks(
            positions, radius if segment <= remainder else radius - 1
        ):
            probe_specs.append({"mask": _bitmask(positions), "flips": flips})
    return probe_specs


def _flip_masks(positions: Sequence[int], radius: int) -> list[int]:
    return [
        _bitmask(flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(positions, n_flips)
    ]


def _bitmask(positions: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << position for position in positions).to_bytes(_BITS // 8), signed=True
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(b" ".join, word_ngrams(words, min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while hash_bytes := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_bytes, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(0, np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
