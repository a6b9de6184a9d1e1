"""Build histograms with cumulative counts and find the bucket that contains a given rank."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list, require_positive
from nthwise.functions.columns import literal_array
from nthwise.functions.numbers import mul_div_floor, tile_for_position, weighted_mean
from nthwise.operators.cells import (
    Columns,
    cell_count_bound,
    column_list,
    column_name,
    column_values,
    finite_values,
    keyed_values,
)
from nthwise.operators.ordering import select_ranks, value_spans
from nthwise.operators.targets import Targets
from nthwise.plans.search import with_bisection
from nthwise.plans.skew import broadcast_join
from nthwise.plans.slicing import SizeBound


def column_histograms(
    table: DataFrame, boundaries: Sequence[float], columns: Columns = None
) -> DataFrame:
    """Return the count ``n`` per column and ``bucket``, with the total of all lower buckets as ``rows_before``.

    Empty buckets are included. ``boundaries`` must be strictly increasing. A value's bucket is the number of
    boundaries at or below it, and NaN falls in the last bucket.
    """
    cells = column_values(table, columns).withColumn("n", F.lit(1))
    placeholders = column_list(table, columns).withColumns(
        {"value": F.lit(0.0), "n": F.lit(0)}
    )
    return _histogram(cells.unionByName(placeholders), ["col_index"], boundaries)


@with_column_aliases("keys")
def histograms_by_key(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    boundaries: Sequence[float],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Like :func:`column_histograms`, but per key of a long table, with an optional frequency column ``weight``."""
    values_df = keyed_values(table, keys, value, weight=weight)
    return _histogram(
        values_df if weight else values_df.withColumn("n", F.lit(1)),
        as_name_list(keys),
        boundaries,
    )


def locate_in_histograms(histograms: DataFrame, ranks: Iterable[int]) -> DataFrame:
    """Find the ``bucket`` containing each ``rank`` in each histogram, and the ``local_rank`` within that bucket."""
    located = Targets.ranks(ranks).within(
        histograms.withColumnRenamed("rows_before", "n_before")
    )
    return located.withColumn("local_rank", F.col("rank") - F.col("n_before")).drop(
        "n", "n_before", "mark"
    )


def locate_ranks(
    table: DataFrame,
    ranks: Sequence[int],
    boundaries: Sequence[float],
    columns: Columns = None,
) -> DataFrame:
    """Locate each rank in each column, returning ``col_index``, ``rank``, ``bucket``, ``local_rank`` and ``value``.

    A histogram identifies the buckets that contain a requested rank, and only cells in those buckets are ranked.
    """
    targets = Targets.ranks(ranks)
    keys = ["col_index", "bucket", "rows_before"]
    histograms = column_histograms(table, boundaries, columns).withColumn(
        "n_before", F.col("rows_before")
    )
    target_buckets = (
        targets.with_marks(histograms).filter(F.size("_marks") > 0).select(*keys, "n")
    )
    buckets_arrow = target_buckets.toArrow()
    sizes = buckets_arrow["n"].to_pylist()

    buckets = table.sparkSession.createDataFrame(
        buckets_arrow, target_buckets.schema
    ).drop("n")
    cells = broadcast_join(
        _with_bucket(column_values(table, columns), "bucket", boundaries),
        buckets,
        keys[:2],
        "inner",
    )
    local_targets = Targets(targets.marks, lambda mark, _: mark - F.col("rows_before"))
    ranked = select_ranks(
        cells, keys, local_targets, size=SizeBound(sum(sizes), max(sizes, default=0))
    )
    return ranked.select(
        "col_index",
        F.col("mark").alias("rank"),
        "bucket",
        F.col("rank").alias("local_rank"),
        "value",
    )


def equal_depth_bins(
    table: DataFrame, columns: Columns = None, *, bins: int = 10
) -> DataFrame:
    """Split each column's finite values into equal-frequency bins, returning ``n``, ``low``, ``high`` and ``mean``.

    Position ``i`` of ``t`` falls into bin ``ceil(bins * i / t)``, so a repeated value may span several bins.
    """
    require_positive("bins", bins)

    def edge_rank(mark: Column, total: Column) -> Column:
        # Marks 2b and 2b + 1 encode the first and last positions of bin b + 1.
        bin_index = F.shiftright(mark, 1)
        start = mul_div_floor(total, bin_index, bins) + 1
        return F.when(mark % 2 == 0, start).otherwise(
            F.greatest(start, mul_div_floor(total, bin_index + 1, bins))
        )

    cells = finite_values(column_values(table, columns))
    edges = Targets(tuple(range(2 * bins)), edge_rank)
    spans = value_spans(
        cells, ["col_index"], focus=edges, size=cell_count_bound(table, columns)
    )
    span_offset = F.col("n_before")
    span_end = F.col("n_before") + F.col("n")
    total = F.col("n_total")
    span_bins = F.sequence(
        tile_for_position(span_offset + 1, total, bins),
        tile_for_position(span_end, total, bins),
    )
    bin_offset = mul_div_floor(total, F.col("bin") - 1, bins)
    bin_end = mul_div_floor(total, F.col("bin"), bins)
    mean = weighted_mean(F.col("value"), F.col("n"))
    return (
        spans.withColumn("bin", F.explode(span_bins))
        .withColumn(
            "n", F.least(span_end, bin_end) - F.greatest(span_offset, bin_offset)
        )
        .filter(F.col("n") > 0)
        .groupBy("col_index", "bin")
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            mean.alias("mean"),
        )
        .select(column_name(table), "bin", "n", "low", "high", "mean")
    )


def _with_bucket(
    df: DataFrame, output_col: str, boundaries: Sequence[float]
) -> DataFrame:
    boundaries = [float(boundary) for boundary in boundaries]
    if any(map(math.isnan, boundaries)) or any(
        low >= high for low, high in pairwise(boundaries)
    ):
        raise ValueError("boundaries must be strictly rising numbers")
    boundary_array = literal_array(boundaries, "double")
    return with_bisection(
        df,
        output_col,
        len(boundaries),
        lambda index: F.get(boundary_array, index) <= F.col("value"),
    )


def _histogram(
    df: DataFrame, keys: list[str], boundaries: Sequence[float]
) -> DataFrame:
    counts = (
        _with_bucket(df, "_filled", boundaries)
        .groupBy(*keys, "_filled")
        .agg(F.sum("n").alias("n"))
    )

    # Each populated bucket also emits the empty buckets directly below it. The last also emits those above it.
    window = Window.partitionBy(*keys).orderBy("_filled")
    populated = F.col("_filled")
    bucket = F.col("bucket")
    range_end = F.when(
        F.lead(populated).over(window).isNull(), len(boundaries)
    ).otherwise(populated)
    bucket_range = F.sequence(F.lag(populated, 1, -1).over(window) + 1, range_end)
    ranges = counts.withColumns(
        {"_stretch": bucket_range, "_through": F.sum("n").over(window)}
    )
    return ranges.withColumn("bucket", F.explode("_stretch")).select(
        *keys,
        bucket,
        F.when(bucket == populated, F.col("n")).otherwise(0).alias("n"),
        (
            F.col("_through") - F.when(bucket <= populated, F.col("n")).otherwise(0)
        ).alias("rows_before"),
    )
