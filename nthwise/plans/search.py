"""Binary search over array columns, unrolled so that it stays within whole-stage codegen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column, preventing the optimizer from inlining its expression into downstream filters and lambdas."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_bisection(
    df: DataFrame, output_col: str, size: int, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add ``output_col``, the number of indexes in ``0 .. size - 1`` that satisfy ``predicate``, using binary search.

    ``predicate(index)`` must be true up to some index and false or null from there on, including beyond ``size``.
    """
    probe = F.col(output_col)
    is_satisfied = predicate(probe)
    step = 1 << max(size.bit_length() - 1, 0)
    df = df.withColumn(output_col, F.lit(step - 1))
    direction = F.when(is_satisfied, 1).otherwise(-1)
    while step > 1:
        step //= 2
        df = df.withColumn(output_col, probe + direction * step)
    return evaluate_once(
        df, output_col, F.when(is_satisfied, probe + 1).otherwise(probe)
    )
