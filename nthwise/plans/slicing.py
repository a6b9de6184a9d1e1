"""Split large groups into value ranges so that no single task has to sort a large group.

A window over ``partitionBy(keys).orderBy(value)`` sends each group to one task. This module first splits
every large group into *slices*: contiguous value ranges with roughly equal row counts. Windows then
run per slice, and a small index records how many of the group's rows are in preceding slices.

With cut points ``c0 < c1 < ...``, slice 0 holds the values below ``c0``, slice 1 those equal to ``c0``,
slice 2 those between ``c0`` and ``c1``, and so on. A very frequent value becomes a cut point and so gets
its own odd-numbered, *tied* slice. Its rows are counted map-side and need no shuffle, however many
there are. A small group has no cut points and falls entirely in slice 0.

Cut points come from a sample. They affect how balanced the slices are, but never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import WindowSpec

from nthwise import settings
from nthwise.functions.numbers import weighted_mean
from nthwise.plans.search import evaluate_once, with_bisection
from nthwise.plans.skew import broadcast_join
from nthwise.plans.workspace import pin

SLICE = "_slice"
_SLICE_HASH = "_slice_hash"
_IS_CUT = "_is_cut"

# Use many more slices than tasks, so that a lookup of a few ranks can prune nearly all of them.
_SLICES_PER_TASK = 128
_SAMPLES_PER_SLICE = 16
_SEED = 20_250_106


@dataclass(frozen=True)
class SizeBound:
    """Upper bounds on an input's total row count and on the row count of any single group."""

    rows: int
    group_rows: int

    @classmethod
    def of(cls, df: DataFrame, groups_per_row: int = 1) -> SizeBound:
        """Return bounds for data where each row of ``df`` adds at most one row to each of ``groups_per_row`` groups.

        A stored table is counted from its file footers, whereas counting the derived rows would scan it.
        """
        row_count = df.count()
        return cls(row_count * groups_per_row, row_count)


@dataclass(frozen=True, eq=False)
class SlicedGroups:
    """Rows with their slice number. ``cuts`` holds each large group's sorted cut points, or None if all are small."""

    rows: DataFrame
    cuts: DataFrame | None
    keys: list[str]
    weights: list[str]

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return self.keys if self.keys and self.cuts is None else [SLICE, *self.keys]

    @cached_property
    def index(self) -> DataFrame | None:
        """One row per non-empty slice of the groups that were split, so at most three rows per cut point.

        Contains the keys, the slice number and, for each weight ``w``, the slice's sum ``w``, the sum
        ``w_before`` over the group's preceding slices and the group's ``w_total``. ``value`` is a tied
        slice's value, or otherwise the slice's mean if values are doubles.
        """
        if self.cuts is None:
            return None
        is_double = isinstance(self.rows.schema["value"].dataType, DoubleType)
        mean = (
            weighted_mean(F.col("value"), F.col(self.weights[0]))
            if is_double
            else F.lit(None)
        )
        sum_exprs = [F.sum(weight_col).alias(weight_col) for weight_col in self.weights]
        sizes_df = (
            self.rows.filter(_IS_CUT)
            .groupBy(*self.partition)
            .agg(mean.alias("_mean"), *sum_exprs)
        )
        value = F.when(is_tied(), F.get("_cuts", F.shiftright(SLICE, 1))).otherwise(
            F.col("_mean")
        )
        summary_df = broadcast_join(sizes_df, self.cuts, self.keys).select(
            *self.partition, value.alias("value"), *self.weights
        )
        return pin(
            summary_df.withColumns(
                running_sums(
                    Window.partitionBy(*self.keys).orderBy(SLICE), self.weights
                )
            )
        )

    def spans(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Aggregate complete slices to one row per distinct value, with the same columns as the index."""
        grouped = self._shuffled(df, num_partitions).groupBy(
            _SLICE_HASH, SLICE, *self.keys, "value"
        )
        return self._with_group_sums(
            grouped.agg(*[F.sum(w).alias(w) for w in self.weights])
        ).drop(_SLICE_HASH)

    def standings(self, df: DataFrame) -> DataFrame:
        """Add the group's ``w_total`` and its sums over smaller and over equal values. Requires complete slices."""
        tie_window = Window.partitionBy(_SLICE_HASH, *self.partition, "value")
        sum_exprs = {
            f"{w}_before": F.min(f"{w}_before").over(tie_window) for w in self.weights
        }
        sum_exprs |= {f"{w}_tied": F.sum(w).over(tie_window) for w in self.weights}
        return (
            self._with_group_sums(self._shuffled(df))
            .withColumns(sum_exprs)
            .drop(_SLICE_HASH)
        )

    def positions(self, df: DataFrame) -> DataFrame:
        """Add each row's 1-based ``position`` in its group. Requires complete slices and a weight of 1 per row."""
        row_number = F.row_number().over(self._in_slice()).cast("long")
        df = self._shuffled(df).withColumn("position", row_number).drop(_SLICE_HASH)
        if self.index is None:
            return df
        offsets_df = self.index.select(
            *self.partition, F.col(f"{self.weights[0]}_before").alias("_offset")
        )
        position = F.col("position") + F.coalesce("_offset", F.lit(0))
        return (
            broadcast_join(df, offsets_df, self.partition)
            .withColumn("position", position)
            .drop("_offset")
        )

    def _shuffled(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Repartition a set of complete slices so that each slice is processed by a single task."""
        repartitioned_df = df.repartition(
            *([num_partitions] if num_partitions else []), *self.partition
        )
        # Spark compares the first sort column fastest, so lead with a hash that distinguishes the slices.
        return repartitioned_df.withColumn(_SLICE_HASH, F.xxhash64(*self.partition))

    def _with_group_sums(self, df: DataFrame) -> DataFrame:
        df = df.withColumns(running_sums(self._in_slice(), self.weights))
        if self.index is None:
            return df
        offset_exprs, group_sums = [], {}
        for weight_col in self.weights:
            before_col = f"{weight_col}_before"
            total_col = f"{weight_col}_total"
            offset_exprs += [
                F.col(before_col).alias(f"_{before_col}"),
                F.col(total_col).alias(f"_{total_col}"),
            ]
            group_sums[before_col] = F.col(before_col) + F.coalesce(
                f"_{before_col}", F.lit(0)
            )
            group_sums[total_col] = F.coalesce(f"_{total_col}", total_col)
        indexed_df = broadcast_join(
            df, self.index.select(*self.partition, *offset_exprs), self.partition
        )
        return indexed_df.withColumns(group_sums).select(*df.columns)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_HASH, *self.partition).orderBy("value")


def is_tied() -> Column:
    """Return whether a row is in a tied slice, which holds only the value of one cut point."""
    return F.col(SLICE) % 2 == 1


def running_sums(window: WindowSpec, weight_cols: Sequence[str]) -> dict[str, Column]:
    """For each weight ``w``, return its sums over the window's preceding rows (``w_before``) and all (``w_total``)."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {}
    for weight_col in weight_cols:
        sum_exprs[f"{weight_col}_before"] = F.sum(weight_col).over(
            running_window
        ) - F.col(weight_col)
        sum_exprs[f"{weight_col}_total"] = F.sum(weight_col).over(full_window)
    return sum_exprs


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    *,
    size: SizeBound | None = None,
    uses: int = 1,
    min_slices: int = 1,
) -> SlicedGroups:
    """Slice the groups of ``df`` by the non-null ``value`` column, which may have any orderable type.

    ``df`` is scanned to count it (unless ``size`` is given), to sample it and later to build the index.
    Its rows are not shuffled. Expensive or non-deterministic inputs should be
    materialized first. If each row will be sorted ``uses`` times, groups count as that many times larger.
    ``min_slices`` requests finer slices than the session's parallelism would give.
    """
    keys, weight_cols = list(keys), list(weight_cols)
    split_threshold = settings.WHOLE_GROUP_ROWS.get(df.sparkSession) / uses
    chosen_cuts = _choose_cuts(
        df, keys, size or SizeBound.of(df), split_threshold, min_slices
    )
    if chosen_cuts is None:
        single_slice_df = (
            df.withColumn(SLICE, F.lit(0))
            if keys
            else evaluate_once(df, SLICE, F.lit(0))
        )
        return SlicedGroups(single_slice_df, None, keys, weight_cols)
    cuts_df, max_cuts = chosen_cuts

    def is_past_boundary(boundary: Column) -> Column:
        cut = F.get("_cuts", F.shiftright(boundary, 1))
        return F.when(boundary.bitwiseAND(1) == 0, cut <= F.col("value")).otherwise(
            cut < F.col("value")
        )

    with_cuts_df = broadcast_join(df, cuts_df, keys).withColumn(
        _IS_CUT, F.isnotnull("_cuts")
    )
    sliced_df = with_bisection(with_cuts_df, SLICE, 2 * max_cuts, is_past_boundary)
    return SlicedGroups(sliced_df.drop("_cuts"), cuts_df, keys, weight_cols)


def _choose_cuts(
    df: DataFrame,
    keys: list[str],
    size: SizeBound,
    split_threshold: float,
    min_slices: int,
) -> tuple[DataFrame, int] | None:
    """Return each large group's sorted cut points and the longest list's length, or None if all groups are small.

    The sample has a fixed number of rows per slice, so neither it nor the cut point lists grow with the input.
    """
    if size.group_rows <= split_threshold:
        return None
    spark = df.sparkSession
    num_slices = min(
        max(_SLICES_PER_TASK * settings.parallelism(spark), min_slices),
        settings.MAX_SLICES.get(spark),
    )
    rows_per_slice = max(size.rows / num_slices, split_threshold / _SLICES_PER_TASK, 3)
    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    fraction = stride / rows_per_slice

    def is_cut_point(value: Column, index: Column) -> Column:
        return (index % stride == stride - 1) & ~value.eqNullSafe(
            F.get("_sample", index - stride)
        )

    grouped_sample = df.select(*keys, "value").sample(fraction, _SEED).groupBy(*keys)
    sorted_samples_df = grouped_sample.agg(
        F.sort_array(F.collect_list("value")).alias("_sample"),
        F.count("*").alias("_sampled"),
    )
    large_groups_df = sorted_samples_df.filter(F.col("_sampled") >= stride)
    cuts_df = large_groups_df.select(
        *keys, F.filter("_sample", is_cut_point).alias("_cuts"), "_sampled"
    )
    arrow_table = cuts_df.toArrow()
    if (pc.max(arrow_table["_sampled"]).as_py() or 0) <= fraction * split_threshold:
        return None
    max_cuts = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return spark.createDataFrame(arrow_table, cuts_df.schema).drop("_sampled"), max_cuts
