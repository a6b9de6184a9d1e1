"""Data profiling for inspecting a table's numeric columns before ranking them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.functions.numbers import is_finite
from nthwise.operators.cells import Columns, column_list, column_name, column_values


def profile_columns(table: DataFrame, columns: Columns = None) -> DataFrame:
    """Return one row per column with counts of ``nulls``, ``nans``, ``infinite`` and ``finite`` values.

    ``distinct_values``, ``min_value``, ``max_value``, ``mode_value`` (the smallest in case of a tie) and
    ``mode_count`` are computed over finite values only.
    """
    counts = (
        column_values(table, columns, keep_nulls=True)
        .groupBy("col_index", "value")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = column_list(table, columns).withColumn("n", F.lit(0))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    mode = F.min(
        F.when(is_finite(value), F.struct((-F.col("n")).alias("negated_count"), value))
    )
    metrics = {
        "nulls": count_where(value.isNull()),
        "nans": count_where(F.isnan(value)),
        "infinite": count_where(F.abs(value) == math.inf),
        "finite": count_where(is_finite(value)),
        "distinct_values": F.count(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mode_value": mode["value"],
        "mode_count": F.coalesce(-mode["negated_count"], F.lit(0)),
    }
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("col_index")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(column_name(table), *metrics)
    )
