"""Single-pass approximate aggregations with error bounds, for when exact ranks are not required.

Each task aggregates its rows into small sketches, and only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.columns import literal_array
from nthwise.operators.cells import (
    Columns,
    column_list,
    column_name,
    column_values,
    finite_values,
    keyed_values,
)
from nthwise.operators.targets import Targets
from nthwise.plans.skew import find_hot_keys

# Sketches are sized for this fraction of the stated error bound, leaving headroom for merge error and randomness.
_MARGIN = 0.25
_MAX_PARTIAL_SKETCHES = 1024
_MAX_KLL_SKETCH_SIZE = 65_535


def estimate_column_percentiles(
    table: DataFrame,
    percents: Iterable[int],
    columns: Columns = None,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each column's ``n`` finite values to within ``rank_error * n`` ranks."""
    sketches = _partial_sketches(
        finite_values(column_values(table, columns)), _quantile_sketch(rank_error)
    )
    estimates = percentiles_from_sketches(sketches, "col_index", percents)
    return estimates.select(column_name(table), "percent", "n", "value")


@with_column_aliases("keys")
def estimate_medians_by_key(
    table: DataFrame, keys: ColumnNames, value: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the ``median`` of each key's ``n`` finite values to within ``rank_error * n`` ranks."""
    keys = as_name_list(keys)
    median = F.percentile_approx("value", 0.5, _accuracy(rank_error))
    non_hot_rows, hot_sketches = _sketch_hot_keys(
        finite_values(keyed_values(table, keys, value)), keys, rank_error
    )
    medians = non_hot_rows.groupBy(*keys).agg(
        F.count("*").alias("n"), median.alias("median")
    )
    if hot_sketches is None:
        return medians
    return medians.union(
        hot_sketches.select(
            *keys, "n", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
        )
    )


@with_column_aliases("keys")
def sketch_by_key(
    table: DataFrame, keys: ColumnNames, value: str, *, rank_error: float = 0.01
) -> DataFrame:
    """Build a serialized KLL ``sketch`` of each key's ``n`` finite values (up to about 25 kB at the default error)."""
    keys = as_name_list(keys)
    non_hot_rows, hot_sketches = _sketch_hot_keys(
        finite_values(keyed_values(table, keys, value)), keys, rank_error
    )
    sketches = non_hot_rows.groupBy(*keys).agg(
        F.count("*").alias("n"), _quantile_sketch(rank_error).alias("sketch")
    )
    return sketches if hot_sketches is None else sketches.union(hot_sketches)


@with_column_aliases("keys")
def percentiles_from_sketches(
    sketches: DataFrame, keys: ColumnNames, percents: Iterable[int]
) -> DataFrame:
    """Merge :func:`sketch_by_key` output to estimate percentiles at any coarser grain, within the same error bound."""
    keys, percents = as_name_list(keys), Targets.percents(percents).marks
    fractions = F.lit([percent / 100 for percent in percents])
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), fractions
    )
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), estimates.alias("_values")
    )
    percent = F.get(literal_array(percents, "int"), "_place").alias("percent")
    return merged.select("*", F.posexplode("_values").alias("_place", "value")).select(
        *keys, percent, "n", "value"
    )


def estimate_distinct_values(table: DataFrame, columns: Columns = None) -> DataFrame:
    """Return each column's value count ``n`` and HyperLogLog ``distinct_estimate`` (standard error of about 0.4%)."""
    sketches = _partial_sketches(
        column_values(table, columns), F.hll_sketch_agg(F.xxhash64("value"), 16)
    )
    with_all_columns = sketches.unionByName(
        column_list(table, columns).withColumn("n", F.lit(0)), allowMissingColumns=True
    )
    estimate = F.least(F.sum("n"), F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    merged = with_all_columns.groupBy("col_index").agg(
        F.sum("n").alias("n"), estimate.alias("distinct_estimate")
    )
    return merged.select(column_name(table), "n", "distinct_estimate")


def estimate_frequent_values(
    table: DataFrame, columns: Columns = None, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters making up at least ``share`` of a column's ``n`` values, each with a ``count_estimate``.

    There are no false negatives, values below ``share / 2`` are never reported, and count error is under ``n * share / 4``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share!r}")
    # A Misra-Gries sketch that tracks m values overcounts by at most 3.5 * n / m and never undercounts.
    max_tracked = math.ceil(3.5 / (share * _MARGIN))
    k = math.ceil(2 / share)
    sketches = _partial_sketches(
        column_values(table, columns),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    merged = sketches.groupBy("col_index").agg(
        F.sum("n").alias("n"), top_k.alias("_top")
    )
    candidates = merged.select(
        "col_index", "n", F.inline("_top").alias("value", "count_estimate")
    )
    heavy_hitters = candidates.filter(
        F.col("count_estimate") >= F.col("n") * share * (1 - _MARGIN)
    )
    return heavy_hitters.select(column_name(table), "value", "n", "count_estimate")


def _sketch_hot_keys(
    pairs: DataFrame, keys: list[str], rank_error: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hot rows and, if there are hot keys, their ``n`` and ``sketch`` from a two-stage aggregation."""
    hot_keys = find_hot_keys(pairs, keys)
    if hot_keys is None:
        return pairs, None
    partials = _partial_sketches(
        hot_keys.only(pairs), _quantile_sketch(rank_error), keys
    )
    merged = partials.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    return hot_keys.without(pairs), merged


def _partial_sketches(
    df: DataFrame, sketch_agg: Column, keys: Iterable[str] = ("col_index",)
) -> DataFrame:
    """Build salted partial sketches per group, so no single task has to merge the sketches of every input partition."""
    salt = F.spark_partition_id() % min(
        settings.parallelism(df.sparkSession), _MAX_PARTIAL_SKETCHES
    )
    salted_groups = df.withColumn("_lane", salt).groupBy(*keys, "_lane")
    return salted_groups.agg(F.count("*").alias("n"), sketch_agg.alias("sketch"))


def _quantile_sketch(rank_error: float) -> Column:
    # A KLL sketch of size k has a normalized rank error of about 2.6 / k, with 99% confidence.
    sketch_size = math.ceil(2.6 * _accuracy(rank_error))
    if sketch_size > _MAX_KLL_SKETCH_SIZE:
        raise ValueError(
            f"no sketch is large enough for a rank error of {rank_error}; use exact percentiles"
        )
    return F.kll_sketch_agg_double("value", sketch_size)


def _accuracy(rank_error: float) -> int:
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, got {rank_error!r}")
    return math.ceil(1 / (rank_error * _MARGIN))
