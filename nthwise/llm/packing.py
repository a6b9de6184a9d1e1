"""Pack token pieces into bounded-length sequences using hierarchical best-fit decreasing bin packing.

Each partition packs its pieces longest first, assigning each to the fullest bin that can hold it. Nearly full bins
are finalized. Underfull bins become the items of the next level, where bins from several groups are packed the same
way until one group remains. Only bin IDs and fill sizes are shuffled up the merge tree, not the pieces themselves.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nthwise.functions.columns import named
from nthwise.llm.corpus import BatchTransform, texts
from nthwise.llm.token_pieces import PIECE_SCHEMA, make_piece_splitter
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.workspace import materialize

_GROUP_BYTES = 64 << 20
# A bin ID holds the source partition ID in its high bits and a partition-local index in this many low bits.
_BIN_BITS = 36
_PLACEMENT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("sequence_id", "offset", "open_fill")]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits. ``capacity`` is the maximum sequence length; bins with at most ``slack`` free are finalized.

    A task packs up to roughly ``group_items`` items at a time, and each merge combines ``fan_in`` groups. To stay
    within that limit, a group promotes at most ``group_items // fan_in`` bins, emptiest first, and finalizes the rest.
    """

    capacity: int = 2048
    slack: int = 8
    group_items: int = 262_144
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise ValueError(
                "capacity must be at least 1, and fan_in from 2 to group_items"
            )


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing existing columns with those names.

    Each piece's ``length`` must be between 1 and the capacity. Pieces in a sequence are contiguous from offset 0.
    Duplicate rows are packed as separate pieces, and pieces of equal length are placed in input order.
    """
    payload_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    items = pieces.select(
        F.struct(*map(named, payload_cols)).alias("row"), F.col("length").cast("bigint")
    )
    return _pack_items(items, iter, items.schema["row"], config)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    end_id: int = 0,
) -> DataFrame:
    """Split documents into :func:`~nthwise.llm.token_pieces.token_pieces` and pack them as in :func:`pack_pieces`.

    Each task tokenizes and packs in one Python worker, so token IDs are buffered and sent to the JVM only once.
    """
    split_pieces = make_piece_splitter(
        docs.sparkSession, tokenizer_path, config.capacity, end_id
    )

    def to_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in split_pieces(batches):
            yield pa.record_batch(
                {"row": pieces.to_struct_array(), "length": pieces["length"]}
            )

    row_field = StructField("row", StructType.fromDDL(PIECE_SCHEMA))
    return _pack_items(
        texts(docs).select("doc_id", "text"), to_items, row_field, config
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "ids", "doc_id", "length"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_items(
    source: DataFrame,
    to_items: BatchTransform,
    row_field: StructField,
    config: PackingConfig,
) -> DataFrame:
    """Pack the items that ``to_items`` produces from ``source``, each with a ``row`` payload and a ``length``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _BIN_BITS
        for group in _group_batches(to_items(batches), config.group_items):
            item_ids = next_id + np.arange(len(group))
            next_id += len(group)
            yield from pa.table(
                {"row": group["row"], **_place(item_ids, group["length"], config)}
            ).to_batches()

    def merge_bins(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("sequence_id")
        bin_ids = bins["sequence_id"].to_numpy()
        return pa.table({"bin": bin_ids, **_place(bin_ids, bins["open_fill"], config)})

    levels = [
        materialize(
            source.mapInArrow(
                pack_partition, StructType([row_field, *_PLACEMENT_SCHEMA])
            )
        )
    ]
    n_groups = None
    while n_groups != 1:
        underfull = (
            levels[-1]
            .filter(F.isnotnull("open_fill"))
            .select("sequence_id", "open_fill")
        )
        n_groups = underfull.count() // config.group_items + 1
        grouped = underfull.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups)))
        levels.append(
            materialize(
                grouped.applyInArrow(
                    merge_bins, f"bin bigint, {_PLACEMENT_SCHEMA.toDDL()}"
                )
            )
        )
    return reduce(_propagate_placements, reversed(levels)).select(
        "row.*", "sequence_id", "offset"
    )


def _propagate_placements(above: DataFrame, level: DataFrame) -> DataFrame:
    """Update the sequence IDs and offsets in ``level`` using the bin placements from its parent level, ``above``."""
    moved_bins = above.filter(F.col("bin") != F.col("sequence_id")).select(
        "bin", "sequence_id", "offset"
    )
    joined = level.join(
        broadcast_if_small(moved_bins.toDF("sequence_id", "host", "shift")),
        "sequence_id",
        "left",
    )
    updates = {
        "sequence_id": F.coalesce("host", "sequence_id"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    return joined.withColumns(updates).drop("host", "shift")


def _group_batches(
    batches: Iterator[pa.RecordBatch], max_items: int
) -> Iterator[pa.Table]:
    buffer, n_items, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, max_items - n_items))
            batch = batch.slice(len(buffer[-1]))
            n_items = n_items + len(buffer[-1])
            n_bytes = n_bytes + buffer[-1].nbytes
            if n_items == max_items or n_bytes >= _GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_items, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _place(
    item_ids: np.ndarray, sizes: pa.ChunkedArray, config: PackingConfig
) -> dict[str, np.ndarray | pa.Array]:
    """Pack one group. A bin takes its first item's ID; if promoted, its fill goes in that item's ``open_fill``."""
    lengths = sizes.fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > config.capacity:
        raise ValueError(f"every length must be from 1 to {config.capacity}")
    bin_indices, offsets = _pack_best_fit(lengths, config.capacity)
    fills = np.bincount(bin_indices, lengths, len(lengths)).astype(np.int64)
    underfull = np.flatnonzero((fills > 0) & (fills < config.capacity - config.slack))
    is_final = np.ones(len(lengths), bool)
    is_final[
        underfull[
            np.argsort(fills[underfull], kind="stable")[
                : config.group_items // config.fan_in
            ]
        ]
    ] = False
    return {
        "sequence_id": item_ids[bin_indices],
        "offset": offsets,
        "open_fill": pa.array(fills, mask=is_final),
    }


def _pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each item's bin (the index of the bin's first item) and offset within it."""
    bin_indices, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            bin_index, free_size = item_index, capacity
        else:
            free_size = free_sizes[best_fit_index]
            bin_index = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bin_indices[item_index], offsets[item_index] = bin_index, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_index)
    return bin_indices, offsets
