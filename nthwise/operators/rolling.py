"""Exact percentiles over rolling date windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list, require_positive
from nthwise.functions.columns import literal_array
from nthwise.operators.cells import keyed_values
from nthwise.operators.targets import Targets
from nthwise.plans.slicing import SLICE, SizeBound, is_tied, running_sums, slice_groups
from nthwise.plans.workspace import materialize


@with_column_aliases("keys", "day")
def rolling_summary(
    table: DataFrame,
    keys: ColumnNames,
    day: str,
    value: str,
    percents: Mapping[str, int],
    *,
    days: int = 7,
) -> DataFrame:
    """Compute ``n`` and the named percentiles per key and date with data, over that date and the prior ``days - 1`` days.

    This avoids replicating each row into every overlapping window. All dates for a key share the same value
    slices, so rolling counts can be computed from the counts per day and slice. These identify the slice
    containing each window's percentile, and only rows in that slice are joined to the window.
    """
    keys = as_name_list(keys)
    targets = Targets.percents(percents.values())
    day_offset = F.explode(literal_array(range(require_positive("days", days)), "int"))
    window_keys = [*keys, day]
    slice_keys = [*keys, day, SLICE]
    pairs = keyed_values(table, window_keys, value).withColumn("n", F.lit(1))
    sliced_rows = slice_groups(
        pairs, keys, ["n"], size=SizeBound.of(table), uses=days
    ).rows

    daily_counts = sliced_rows.groupBy(*slice_keys).agg(
        F.sum("n").alias("n"), F.min("value").alias("value")
    )
    rolling_counts = (
        daily_counts.withColumn("_age", day_offset)
        .withColumn(day, F.date_add(day, F.col("_age")))
        .groupBy(*slice_keys)
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("value"),
            F.count_if(F.col("_age") == 0).alias("own"),
        )
        .withColumns(
            running_sums(Window.partitionBy(*window_keys).orderBy(SLICE), ["n", "own"])
        )
    )
    marked_slices = targets.with_marks(rolling_counts.filter("own_total > 0")).filter(
        F.size("_marks") > 0
    )
    target_slices = materialize(
        marked_slices.select(*slice_keys, "value", "n", "n_before", "n_total")
    )

    source_days = target_slices.select(
        *slice_keys,
        "n_before",
        "n_total",
        F.col(day).alias("_last_day"),
        day_offset.alias("_age"),
    )
    value_counts = (
        sliced_rows.filter(~is_tied())
        .join(source_days.withColumn(day, F.date_sub(day, F.col("_age"))), slice_keys)
        .withColumn(day, F.col("_last_day"))
        .groupBy(*slice_keys, "n_before", "n_total", "value")
        .agg(F.sum("n").alias("n"))
    )
    offset_in_slice = running_sums(
        Window.partitionBy(*slice_keys).orderBy("value"), ["n"]
    )["n_before"]
    spans = value_counts.withColumn(
        "n_before", F.col("n_before") + offset_in_slice
    ).unionByName(target_slices.filter(is_tied()))
    return spans.groupBy(*window_keys).agg(
        F.max("n_total").alias("n"), *targets.pick(percents)
    )
