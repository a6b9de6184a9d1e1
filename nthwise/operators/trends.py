"""Per-key trend detection using Kendall's tau, computed over all pairs without enumerating them.

A large key is sliced by time and by value. Any two of its points then share a time slice, or else a value slice,
or else have the same order as their cells in the grid of slices. The first two cases are counted per slice. The
third is the same problem over weighted cells, and is solved by repeatedly coarsening the grid into wider strips.

Counting sorts each point several times, a cost that Spark can't infer from shuffle size. Task and slice counts
are therefore derived from the row count, using ``spark.nthwise.trendTaskRows``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from nthwise import settings
from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list, require_unreserved
from nthwise.operators.cells import finite_values, keyed_values
from nthwise.plans.skew import broadcast_join
from nthwise.plans.slicing import SLICE, SizeBound, is_tied, slice_groups
from nthwise.plans.workspace import materialize

_TIME, _LEVEL = "_time", "_level"
# Sums of squared tie group sizes, for ties in time and ties in value.
_SAME_TIME = "_same_time"
_SAME_LEVEL = "_same_level"
# Each grid strip is 2 ** _STRIP_BITS cells wide.
_STRIP_BITS = 5
# Slices are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 8


@with_column_aliases("keys", "time")
def trends_by_key(
    table: DataFrame, keys: ColumnNames, time: str, value: str
) -> DataFrame:
    """Return ``n``, ``rising``, ``falling`` and ``tau`` for each key with at least 2 finite values at non-null times.

    A pair of rows is rising (concordant) if the later has the larger value, falling (discordant) if it has the smaller,
    and neither if they tie in time or value. ``tau`` is ``(rising - falling) / sqrt(T * V)``, where ``T`` pairs differ
    in time and ``V`` in value; it is null if either is 0. ``time`` may have any orderable type.
    """
    keys = as_name_list(keys)
    require_unreserved(keys, ("rising", "falling", "tau"))
    points_df = finite_values(keyed_values(table, [*keys, time], value)).select(
        *keys,
        F.col(time).alias(_TIME),
        F.col("value").alias(_LEVEL),
        F.lit(1).cast("long").alias("n"),
    )
    partial_dfs = _partial_sums(points_df, keys, SizeBound.of(table))
    sums_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
    )

    n = F.sum("n")
    rising, falling = (F.zeroifnull(F.sum(name)) for name in ("rising", "falling"))
    untied_time_pairs, untied_value_pairs = (
        (_squared(n) - F.sum(name)).cast("double") / 2
        for name in (_SAME_TIME, _SAME_LEVEL)
    )
    tau = F.try_divide(rising - falling, F.sqrt(untied_time_pairs * untied_value_pairs))
    trends_df = sums_df.groupBy(*keys).agg(
        n.alias("n"), rising.alias("rising"), falling.alias("falling"), tau.alias("tau")
    )
    return trends_df.filter(F.col("n") > 1)


def _squared(count: Column) -> Column:
    return count.cast("decimal(19,0)") * count


def _task_count(spark: SparkSession, row_count: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / settings.TREND_TASK_ROWS.get(spark)),
    )


def _partial_sums(
    points_df: DataFrame, keys: list[str], size: SizeBound
) -> Iterator[DataFrame]:
    """Yield partial aggregates that together count every point, tie and rising or falling pair exactly once."""
    num_tasks = _task_count(points_df.sparkSession, size.rows)
    num_slices = _SLICES_PER_TASK * num_tasks
    time_slices = slice_groups(
        points_df.withColumn("value", F.col(_TIME)),
        keys,
        ["n"],
        size=size,
        min_slices=num_slices,
    )
    time_counts_df = _count_pairs_within_slices(
        time_slices.rows.filter(~is_tied()), time_slices.partition, num_tasks
    )
    if time_slices.cuts is None:
        yield time_counts_df
        return

    # A large key's value ties can span time slices, so count them only after slicing by value.
    large_keys_df = time_slices.cuts.select(*keys, F.lit(True).alias("_large"))
    small_key_ties = F.when(F.isnull("_large"), F.col(_SAME_LEVEL))
    yield broadcast_join(time_counts_df, large_keys_df, keys).withColumn(
        _SAME_LEVEL, small_key_ties
    ).drop("_large")

    pair_count_cols = [*keys, "rising", "falling"]
    large_groups_df = broadcast_join(time_slices.rows, large_keys_df, keys, "semi")
    time_bucketed_df = large_groups_df.select(
        *keys, F.col(SLICE).alias(_TIME), _LEVEL, F.col(_LEVEL).alias("value"), "n"
    )
    value_slices = slice_groups(
        time_bucketed_df, keys, ["n"], size=size, min_slices=num_slices
    )
    yield _count_pairs_within_slices(
        value_slices.rows.filter(~is_tied()), value_slices.partition, num_tasks
    ).select(*pair_count_cols, _SAME_LEVEL)

    grid_df = _build_grid(value_slices.rows, keys)
    yield _tied_slices(grid_df, keys)

    time_strip, value_strip = (
        F.shiftright(axis, _STRIP_BITS) for axis in (_TIME, _LEVEL)
    )
    while True:
        num_tasks = _task_count(grid_df.sparkSession, grid_df.count())
        yield _count_pairs_within_slices(
            grid_df.withColumn(SLICE, time_strip), [SLICE, *keys], num_tasks
        ).select(*pair_count_cols)
        if grid_df.filter(time_strip > 0).isEmpty():
            return
        coarsened_df = grid_df.withColumns({_TIME: time_strip, SLICE: value_strip})
        yield _count_pairs_within_slices(
            coarsened_df, [SLICE, *keys], num_tasks
        ).select(*pair_count_cols)
        grid_df = _build_grid(coarsened_df, keys)


def _build_grid(value_sliced_df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize the grid, summing ``n`` per key, time bucket and value slice."""
    return materialize(
        value_sliced_df.groupBy(*keys, _TIME, F.col(SLICE).alias(_LEVEL)).agg(
            F.sum("n").alias("n")
        )
    )


def _tied_slices(grid_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per tied slice with its squared size. Only rows for time slices also carry ``n``."""
    sizes_df = grid_df.groupingSets(
        [[*keys, _TIME], [*keys, _LEVEL]], *keys, _TIME, _LEVEL
    ).agg(F.sum("n").alias("n"))
    ties_df = sizes_df.withColumn(SLICE, F.coalesce(_TIME, _LEVEL)).filter(is_tied())
    time_count, value_count = (
        F.when(F.isnotnull(axis), F.col("n")) for axis in (_TIME, _LEVEL)
    )
    squared_counts = _squared(time_count).alias(_SAME_TIME), _squared(
        value_count
    ).alias(_SAME_LEVEL)
    return ties_df.select(*keys, time_count.alias("n"), *squared_counts)


def _count_pairs_within_slices(
    points_df: DataFrame, partition_cols: list[str], num_tasks: int
) -> DataFrame:
    """Return each slice's keys, ``n``, ``rising``, ``falling`` and squared tie counts, processing ``m log m`` rows.

    The ranks of two unequal values have exactly one most significant differing bit. Each point is therefore exploded
    into one row per bit and counted against the earlier points that share its higher bits but differ at that one.
    """

    def squared_tie_count_term(window: WindowSpec) -> Column:
        """Assign the first ``m`` odd numbers to ``m`` tied rows, so that they sum to ``m`` squared."""
        return (
            2 * (F.row_number().over(window) - F.rank().over(window)).cast("long") + 1
        )

    slice_window = Window.partitionBy(*partition_cols)
    time_window = slice_window.orderBy(_TIME)
    value_window = slice_window.orderBy(_LEVEL)
    repartitioned_df = points_df.repartition(num_tasks, *partition_cols)
    ranked_df = repartitioned_df.select(
        *(*partition_cols, "n"),
        F.dense_rank().over(time_window).alias("_step"),
        squared_tie_count_term(time_window).alias(_SAME_TIME),
        (F.dense_rank().over(value_window) - 1).alias("_rank"),
        squared_tie_count_term(value_window).alias(_SAME_LEVEL),
    ).withColumn("_bits", F.length(F.bin(F.max("_rank").over(slice_window))))
    per_bit_df = ranked_df.withColumn(
        "_bit", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1))
    )

    prefix_window = Window.partitionBy(
        *partition_cols, "_bit", F.expr("shiftright(_rank, _bit + 1)")
    )
    preceding_window = prefix_window.orderBy("_step").rangeBetween(
        Window.unboundedPreceding, -1
    )
    high_weight = F.col("n") * F.getbit("_rank", "_bit")
    low_weight = F.col("n") - high_weight
    terms = {
        name: F.when(F.col("_bit") == 0, F.col(name))
        for name in ("n", _SAME_TIME, _SAME_LEVEL)
    }
    terms |= {
        "rising": high_weight * F.sum(low_weight).over(preceding_window),
        "falling": low_weight * F.sum(high_weight).over(preceding_window),
    }
    sum_exprs = (F.sum(name).alias(name) for name in terms)
    return (
        per_bit_df.withColumns(terms)
        .groupBy(*partition_cols)
        .agg(*sum_exprs)
        .drop(SLICE)
    )
