"""Connected components for graphs of any size, using randomized contraction.

Each iteration relabels every node with its minimum-hash neighbour (including itself) and merges nodes that share a
label. This removes a constant fraction of the nodes, so even a path graph needs only O(log n) iterations.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize


def connected_components(
    raw_edges: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``raw_edges`` has bigint columns ``a`` and ``b``; self-loops, duplicates and nulls are ignored. Each component is
    labelled with one of its node IDs. The graph is contracted until at most ``max_local_edges`` edges remain, then
    solved in a single task.
    """
    mappings = []
    edges = _normalize_edges(raw_edges)
    while edges.count() > max_local_edges:
        labels = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(labels)
        edges = _normalize_edges(
            _relabel_nodes(materialize(_relabel_nodes(edges, "a", labels)), "b", labels)
        )
    roots = materialize(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    return reduce(
        lambda acc, labels: materialize(_relabel_nodes(labels, "component", acc)),
        reversed(mappings),
        roots,
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        valid_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("priority"), F.col(name).alias("node")
        )
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.node", "offer.priority").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return join_lookup(df, lookup, [column], "left").withColumn(
        column, F.coalesce("new_name", column)
    )[df.columns]


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes[root]], ["node", "component"])
