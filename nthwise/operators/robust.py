"""Robust statistics and outlier detection, computed over finite values only."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.numbers import mul_div_ceil, clamp, mul_div_floor, weighted_mean
from nthwise.operators.cells import finite_values, keyed_values
from nthwise.operators.ordering import value_spans
from nthwise.operators.percentiles import summarize
from nthwise.operators.targets import Targets
from nthwise.plans.skew import broadcast_join, find_hot_keys
from nthwise.plans.slicing import SizeBound
from nthwise.plans.workspace import materialize, pin

_AddMedian = Callable[[DataFrame, list[str], Column, str], DataFrame]


@with_column_aliases("keys")
def trimmed_means(
    table: DataFrame, keys: ColumnNames, value: str, *, percent: int = 5
) -> DataFrame:
    """Compute means per key, trimming or winsorizing ``floor(n * percent / 100)`` of its ``n`` values in each tail.

    ``low``, ``high`` and ``trimmed_mean`` are the minimum, maximum and mean of the remaining values.
    ``winsorized_mean`` clamps the tails to ``low`` and ``high`` instead of dropping them.
    """
    if percent not in range(50):
        raise ValueError(
            f"percent must be a whole number from 0 to 49, got {percent!r}"
        )
    keys = as_name_list(keys)

    def get_tail_size(total: Column) -> Column:
        return mul_div_floor(total, percent, 100)

    bounds = Targets(
        (0, 1),
        lambda mark, total: F.when(mark == 0, get_tail_size(total) + 1).otherwise(
            total - get_tail_size(total)
        ),
    )
    spans = value_spans(
        finite_values(keyed_values(table, keys, value)),
        keys,
        focus=bounds,
        size=SizeBound.of(table),
    )

    total = F.col("n_total")
    tail_size = F.col("_outer")
    retained_count = F.least(
        F.col("n_before") + F.col("n"), total - tail_size
    ) - F.greatest("n_before", tail_size)
    retained_spans = spans.withColumn("_outer", get_tail_size(total)).filter(
        retained_count > 0
    )
    mean = weighted_mean(F.col("value"), retained_count)
    trimmed = retained_spans.groupBy(*keys).agg(
        F.max(total).alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        mean.alias("trimmed_mean"),
    )
    low = F.col("low")
    high = F.col("high")
    tail_fraction = get_tail_size(F.col("n")) / F.col("n")
    winsorized = (
        F.col("trimmed_mean") * (1 - 2 * tail_fraction)
        + low * tail_fraction
        + high * tail_fraction
    )
    return trimmed.withColumn("winsorized_mean", clamp(winsorized, low, high))


@with_column_aliases("keys", "keep")
def outliers_by_key(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    *,
    keep: ColumnNames = (),
    deviations: float = 5.0,
    min_values: int = 8,
) -> DataFrame:
    """Return rows more than ``deviations`` median absolute deviations (``mad``) from their key's ``median``.

    A key with fewer than ``min_values`` values, or with a ``mad`` of 0, has no outliers.
    """
    keys = as_name_list(keys)
    rows = finite_values(keyed_values(table, keys, value, keep=keep))
    abs_deviation = F.abs(F.col("value") - F.col("median"))

    def find_outliers(df: DataFrame, add_median: _AddMedian) -> DataFrame:
        with_median = (
            add_median(df, keys, F.col("value"), "median")
            .filter(F.col("n") >= min_values)
            .drop("n")
        )
        with_mad = add_median(with_median, keys, abs_deviation, "mad")
        outliers = with_mad.filter(
            (F.col("mad") > 0) & (abs_deviation > deviations * F.col("mad"))
        )
        return outliers.select(*as_name_list(keep), *keys, "value", "median", "mad")

    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return find_outliers(rows, _add_median_in_task)
    # Each sliced median needs several scans, so materialize and count the hot-key rows once for reuse.
    hot_rows = materialize(hot_keys.only(rows))
    hot_key_outliers = find_outliers(
        hot_rows, partial(_add_sliced_median, size=SizeBound.of(hot_rows))
    )
    return find_outliers(hot_keys.without(rows), _add_median_in_task).unionByName(
        hot_key_outliers
    )


def _add_median_in_task(
    rows: DataFrame, keys: list[str], of: Column, name: str
) -> DataFrame:
    """Add the median using window functions, for keys that fit in one task. Repeated calls share one shuffle."""
    ordered_window = Window.partitionBy(*keys).orderBy(of)
    key_window = Window.partitionBy(*keys)
    numbered = rows.withColumn(
        "_place", F.row_number().over(ordered_window)
    ).withColumn("n", F.count("*").over(key_window))
    median_value = F.when(F.col("_place") == mul_div_ceil(F.col("n"), 1, 2), of)
    return numbered.withColumn(name, F.max(median_value).over(key_window)).drop(
        "_place"
    )


def _add_sliced_median(
    rows: DataFrame, keys: list[str], of: Column, name: str, *, size: SizeBound
) -> DataFrame:
    """Add the median for hot keys, which are few enough for their medians to be broadcast."""
    return broadcast_join(
        rows,
        pin(
            summarize(
                rows.select(*keys, of.alias("value")), keys, {name: 50}, size=size
            )
        ),
        keys,
    )
