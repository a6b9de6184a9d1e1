"""Exhaustive search for the split threshold that minimizes Gini impurity in each numeric column.

The impurity of each side of a split can be computed from the sum of its squared class counts. Moving the rows
of one class and value across the threshold changes that sum by an amount determined by their rank within the
class. Two cumulative sum passes, one per class and one over all classes, therefore evaluate every threshold at
a cost independent of the number of classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.operators.cells import (
    Columns,
    cell_count_bound,
    column_name,
    column_values,
    finite_values,
    drop_nulls,
)
from nthwise.operators.ordering import value_spans
from nthwise.plans.workspace import materialize

# Impurities that match to this many decimal places are tied.
_DECIMALS = 9


@with_column_aliases("label")
def best_splits(table: DataFrame, label: str, columns: Columns = None) -> DataFrame:
    """Find the ``threshold`` with the lowest ``impurity`` per ``col_name``, over its ``n`` labelled, finite values.

    A split separates the ``n_above`` values greater than the threshold from the rest. Its impurity is the
    size-weighted mean of the two sides' Gini impurities. Ties are broken by the smallest threshold. Columns with
    fewer than two distinct values are omitted.
    """
    size_bound = cell_count_bound(table, columns)
    values_df = finite_values(
        column_values(drop_nulls(table, label), columns, keep=label)
    )
    # Use decimals: squared counts can overflow 64 bits, and doubles would lose precision when the
    # smaller side of a split is computed by subtraction.
    decimal_count = F.col("n").cast("decimal(19,0)")
    deltas = value_spans(values_df, ["col_index", label], size=size_bound).select(
        *("col_index", "value", "n"),
        (decimal_count * F.expr("2 * n_before + n")).alias("gain"),
        (decimal_count * F.expr("2 * (n_total - n_before) - n")).alias("loss"),
    )
    split_stats = value_spans(
        materialize(deltas), ["col_index"], ["n", "gain", "loss"], size=size_bound
    )
    candidates = split_stats.withColumn(
        "n_above", F.expr("n_total - n_before - n")
    ).filter("n_above > 0")

    weighted_purity_below = F.expr("double(gain_before + gain) / (n_before + n)")
    weighted_purity_above = F.expr("double(loss_total - loss_before - loss) / n_above")
    impurity = 1 - (weighted_purity_below + weighted_purity_above) / F.col("n_total")
    sort_key = F.struct(
        F.round(impurity, _DECIMALS),
        F.expr("value AS threshold"),
        "n_above",
        impurity.alias("impurity"),
    )
    best_df = candidates.groupBy("col_index", "n_total").agg(
        F.min(sort_key).alias("best")
    )
    return best_df.select(
        column_name(table),
        F.expr("n_total AS n"),
        "best.threshold",
        "best.n_above",
        "best.impurity",
    )
