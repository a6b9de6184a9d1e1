"""Compute Pareto fronts by non-dominated sorting.

A point's front within a subset is a lower bound on its front in the full dataset, so it can be pruned as soon as any
subset places it beyond the requested fronts. Points are first filtered against a few sampled pivots during the scan,
then pruned within each partition. The remaining points get their exact fronts block by block in descending order,
which guarantees that no point dominates an earlier one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import (
    ColumnNames,
    as_name_list,
    require_positive,
    require_unreserved,
)
from nthwise.functions.columns import named
from nthwise.functions.numbers import as_double, normalize_negative_zero
from nthwise.operators.cells import Columns, column_positions, finite_rows
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize, pin, scratch_folder

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIVOT_POINTS = 16
_BLOCKS_PER_TASK = 8
_SEED = 20_250_106


def pareto_fronts(
    table: DataFrame,
    columns: Columns = None,
    fronts: int = 1,
    *,
    keep: ColumnNames = (),
    block_points: int = 8192,
) -> DataFrame:
    """Return the ``keep`` columns, ``front`` and selected columns of every row in the first ``fronts`` Pareto fronts.

    A row dominates another if it is at least as large in every column and larger in at least one. Front 1 is
    non-dominated, and each later front is dominated only by earlier ones. Equal rows share a front, and rows with a
    non-finite value are excluded. ``block_points`` limits how much is buffered or broadcast at once. Fronts can be
    any size, but when anti-correlated columns make them span many blocks, the cost is quadratic in that size.
    """
    require_positive("fronts", fronts)
    require_positive("block_points", block_points)
    fields = {
        f"_axis{pos}": table.schema[pos] for pos in column_positions(table, columns)
    }
    require_unreserved(
        [*as_name_list(keep), *(field.name for field in fields.values())], ["front"]
    )
    keep_cols = [named(name) for name in as_name_list(keep)]
    axes = list(fields)
    values = [
        normalize_negative_zero(as_double(named(field.name), field.dataType)).alias(
            axis
        )
        for axis, field in fields.items()
    ]
    finite_df = finite_rows(table, columns).select(*keep_cols, *values)

    points = finite_df.select(*axes, F.lit(1).alias("front"))
    is_candidate = ~_is_dominated_by_sample(
        points.sample(block_points / max(table.count(), block_points), _SEED),
        fronts,
        block_points,
    )
    distinct = (
        _prune_dominated(points.filter(is_candidate), fronts, block_points)
        .groupBy(*axes)
        .agg(F.max("front").alias("front"))
    )
    exact_fronts = _settled(
        materialize(_prune_dominated(distinct, fronts, block_points)),
        fronts,
        block_points,
    )
    return join_lookup(finite_df.filter(is_candidate), exact_fronts, axes).select(
        *keep_cols,
        "front",
        *[F.col(axis).alias(field.name) for axis, field in fields.items()],
    )


def _is_dominated_by_sample(
    sample: DataFrame, fronts: int, block_points: int
) -> Column:
    """Check whether a row is dominated by a pivot, one of the top points in the sample's last requested front."""
    axes = sample.columns[:-1]
    last_front = _prune_dominated(sample.repartition(1), fronts, block_points).filter(
        F.col("front") == fronts
    )
    predicates = []
    for pivot in last_front.head(_PIVOT_POINTS):
        le_terms, lt_terms = (
            [f"{axis} {op} {pivot[axis]!r}D" for axis in axes] for op in ("<=", "<")
        )
        predicates.append(f"{' AND '.join(le_terms)} AND ({' OR '.join(lt_terms)})")
    return F.expr(" OR ".join(predicates) or "false")


def _settled(pending: DataFrame, fronts: int, block_points: int) -> DataFrame:
    """Return the points in the requested fronts, each with its exact ``front``.

    ``pending`` must be deduplicated and materialized.
    """
    spark = pending.sparkSession
    axes = pending.columns[:-1]
    path = f"{scratch_folder(spark).path}/fronts"
    while True:
        block = pin(pending.orderBy(*map(F.desc, axes)).limit(block_points))
        finalized = _prune_dominated(block.coalesce(1), fronts, block_points)
        finalized.write.mode("append").parquet(path)
        if pending.count() <= block_points:
            return spark.read.schema(pending.schema).parquet(path)
        remaining = pending.join(F.broadcast(block), axes, "anti")
        pending = materialize(
            _prune_dominated(remaining, fronts, block_points, finalized.toArrow())
        )


def _prune_dominated(
    points: DataFrame, fronts: int, block_points: int, *reference_tables: pa.Table
) -> DataFrame:
    """Update each point's ``front`` lower bound and drop points beyond the requested fronts.

    Each point is compared with the others in its buffer and with the points in ``reference_tables``.
    """
    buffer_limit = _BLOCKS_PER_TASK * block_points

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > buffer_limit:
                buffer = [
                    _prune_batch(
                        pa.Table.from_batches(buffer), reference_tables, fronts
                    )
                ]
                if 2 * len(buffer[0]) > buffer_limit:
                    yield buffer.pop()
        if buffer:
            yield _prune_batch(pa.Table.from_batches(buffer), reference_tables, fronts)

    return points.mapInArrow(prune_partition, points.schema)


def _prune_batch(
    points: pa.Table, reference_tables: tuple[pa.Table, ...], fronts: int
) -> pa.RecordBatch:
    """Prune one buffer of points for :func:`_prune_dominated`.

    Points are processed and returned by descending rank sum, which also puts those that prune the most first.
    """
    tables = [points, *reference_tables]
    *axes, front = (
        np.concatenate([table[name].to_numpy() for table in tables])
        for name in points.column_names
    )
    values = np.array(axes)
    # A point can only be dominated by one with a larger rank sum.
    rank_sum = sum(np.searchsorted(np.sort(axis), axis, "right") for axis in values)
    order = pending = np.argsort(-rank_sum)
    while len(pending):
        best, pending = pending[0], pending[1:]
        dominated = pending[
            (values[:, pending] <= values[:, [best]]).all(0)
            & (rank_sum[pending] < rank_sum[best])
        ]
        front[dominated] = np.maximum(front[dominated], front[best] + 1)
        pending = pending[front[pending] <= fronts]
    retained = order[(order < len(points)) & (front[order] <= fronts)]
    return pa.record_batch(
        [*(axis[retained] for axis in axes), front[retained]], schema=points.schema
    )
