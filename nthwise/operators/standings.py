"""Value-to-rank operators (the inverse of rank statistics) and rank-based comparisons."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list, require_positive
from nthwise.functions.numbers import integer_divide
from nthwise.operators.cells import (
    Columns,
    cell_count_bound,
    column_name,
    column_positions,
    column_values,
    finite_rows,
    finite_values,
    keyed_values,
    drop_nulls,
)
from nthwise.operators.ordering import value_spans, values_at, with_rank_counts
from nthwise.plans.skew import join_lookup
from nthwise.plans.slicing import SizeBound
from nthwise.plans.workspace import materialize


def rank_in_population(
    probes: DataFrame,
    value: str,
    population: DataFrame,
    population_value: str,
    *,
    keep: ColumnNames,
) -> DataFrame:
    """Return each probe value's hypothetical ``rank`` and number of ``ties`` in a reference population.

    The rank is 1 plus the number of smaller values. Probes don't affect each other's ranks.
    """
    population_rows = keyed_values(population, [], population_value).withColumn(
        "n", F.lit(1)
    )
    probe_rows = keyed_values(probes, [], value, keep=keep).withColumn("n", F.lit(0))
    ranked = with_rank_counts(
        probe_rows.unionByName(population_rows, allowMissingColumns=True), []
    ).filter(F.col("n") == 0)
    return ranked.select(
        *as_name_list(keep), F.expr("n_before + 1 AS rank"), F.expr("n_tied AS ties")
    )


def percentile_ranks(
    table: DataFrame, id_column: str, columns: Columns = None
) -> DataFrame:
    """Return the unique ID and selected columns, replacing each value with the fraction of its column at or below it."""
    col_indices = column_positions(table, columns)
    cells = column_values(table, columns, keep=id_column)
    ranked = with_rank_counts(
        cells, ["col_index"], size=cell_count_bound(table, columns)
    )
    cume_dist = ranked.select(
        id_column, "col_index", F.expr("(n_before + n_tied) / n_total AS value")
    )
    # Union the IDs back in to preserve rows where every selected column is null.
    with_all_ids = cume_dist.unionByName(
        table.select(id_column), allowMissingColumns=True
    )
    return with_all_ids.groupBy(id_column).agg(
        *[_cell(i).alias(table.columns[i]) for i in col_indices]
    )


def rank_correlations(
    table: DataFrame, id_column: str, columns: Columns = None
) -> DataFrame:
    """Compute Spearman's ``rho`` for each pair ``col_a``, ``col_b`` over the ``n`` rows finite in all selected columns.

    Tied values get their average rank. ``rho`` is null if either column is constant.
    """
    col_indices = column_positions(table, columns)
    if len(col_indices) < 2:
        raise ValueError("a correlation needs at least two columns")
    cells = column_values(finite_rows(table, columns), columns, keep=id_column)
    ranked = with_rank_counts(
        cells, ["col_index"], size=cell_count_bound(table, columns)
    )
    centred = ranked.withColumn("value", _centred_rank())
    pivoted = centred.groupBy(id_column).agg(
        *[_cell(i).alias(f"_c{i}") for i in col_indices]
    )

    def sum_products(a: int, b: int) -> Column:
        return F.expr(f"sum(_c{a} * _c{b})")

    def compute_correlation(a: int, b: int) -> Column:
        rho = F.try_divide(
            sum_products(a, b), F.sqrt(sum_products(a, a) * sum_products(b, b))
        )
        names = F.lit(table.columns[a]).alias("col_a"), F.lit(table.columns[b]).alias(
            "col_b"
        )
        return F.struct(*names, rho.alias("rho"))

    correlations = F.array(
        *[compute_correlation(a, b) for a, b in combinations(col_indices, 2)]
    )
    aggregated = pivoted.agg(
        F.count("*").alias("n"), correlations.alias("_correlations")
    )
    return aggregated.select("n", F.inline("_correlations")).select(
        "col_a", "col_b", "n", "rho"
    )


def kruskal_wallis_tests(
    table: DataFrame, group_column: str, columns: Columns = None
) -> DataFrame:
    """Run the Kruskal-Wallis test for differences between ``groups`` on the ``n`` finite values of each ``col_name``.

    ``effect`` is the between-group fraction of rank variance, from 0 to 1, and ``h_statistic`` is
    ``(n - 1) * effect``, which corrects for ties. Both are null for a constant column.
    """
    cells = finite_values(
        column_values(drop_nulls(table, group_column), columns, keep=group_column)
    )
    counts = materialize(
        cells.groupBy("col_index", group_column, "value").agg(F.count("*").alias("n"))
    )
    rank, n = _centred_rank(), F.col("n")
    effect_size = F.try_divide(F.sum(F.col("_sum") ** 2 / n), F.sum("_squares"))
    return (
        with_rank_counts(counts, ["col_index"])
        .groupBy("col_index", group_column)
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * rank).alias("_sum"),
            F.sum(n * rank * rank).alias("_squares"),
        )
        .groupBy("col_index")
        .agg(
            F.count("*").alias("groups"),
            F.sum(n).alias("n"),
            effect_size.alias("effect"),
        )
        .select(
            column_name(table),
            "groups",
            "n",
            ((n - 1) * F.col("effect")).alias("h_statistic"),
            "effect",
        )
    )


@with_column_aliases("keys", "keep")
def map_to_pooled(
    table: DataFrame, keys: ColumnNames, value: str, *, keep: ColumnNames = ()
) -> DataFrame:
    """Quantile-map each finite value onto the pooled distribution of all keys, adding the result as ``calibrated``.

    A value with ``i`` of its key's ``n`` values at or below it maps to rank ``ceil(i * N / n)`` of all ``N``.
    This removes per-key bias and scale while preserving the order within each key.
    """
    pairs = finite_values(keyed_values(table, keys, value, keep=keep))
    size = SizeBound.of(pairs)
    cumulative_count = (F.col("n_before") + F.col("n_tied")).cast("decimal(19,0)")
    position = integer_divide(cumulative_count * size.rows - 1, F.col("n_total")) + 1
    ranked = with_rank_counts(pairs, as_name_list(keys), size=size)
    lookups = materialize(ranked.select(*pairs.columns, position.alias("position")))
    pooled = materialize(
        values_at(pairs, [], lookups, size=size).withColumnRenamed(
            "value", "calibrated"
        )
    )
    return join_lookup(lookups, pooled, ["position"]).select(
        *as_name_list(keep), *as_name_list(keys), "value", "calibrated"
    )


def overall_ranking(
    table: DataFrame, id_column: str, columns: Columns = None
) -> DataFrame:
    """Return the unique ID, rank sum ``place_sum`` and ``overall_rank`` of rows finite in all selected columns.

    Each column is ranked in descending order from 1. The lowest rank sum ranks first overall. Ties share a rank.
    """
    cells = column_values(finite_rows(table, columns), columns, keep=id_column)
    column_ranks = with_rank_counts(
        cells, ["col_index"], size=cell_count_bound(table, columns)
    )
    rank_sums = materialize(
        column_ranks.groupBy(id_column).agg(
            F.expr("sum(n_total - n_before - n_tied + 1) AS value")
        )
    )
    ranked = with_rank_counts(rank_sums, [])
    return ranked.select(
        id_column, F.expr("value AS place_sum"), F.expr("n_before + 1 AS overall_rank")
    )


@with_column_aliases("keys", "period")
def distribution_drift(
    table: DataFrame,
    keys: ColumnNames,
    period: str,
    value: str,
    *,
    period_days: int = 7,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each key's finite values in consecutive periods.

    ``period`` names the period start date column. ``n_before`` and ``n`` are the value counts of the
    previous and current periods; a period is omitted if either is empty.
    """
    group_keys = [*as_name_list(keys), period]
    lag = F.col("_lag")
    pairs = finite_values(keyed_values(table, group_keys, value))
    current_and_lagged = pairs.withColumn("_lag", F.explode(F.lit([0, 1]))).withColumns(
        {
            period: F.date_add(
                period, lag * require_positive("period_days", period_days)
            ),
            "new": 1 - lag,
            "old": lag,
        }
    )
    spans = value_spans(
        current_and_lagged, group_keys, ["new", "old"], size=SizeBound.of(table, 2)
    )
    comparable_spans = spans.filter("new_total > 0 AND old_total > 0")
    return comparable_spans.groupBy(*group_keys).agg(
        F.sum("old").alias("n_before"),
        F.sum("new").alias("n"),
        F.expr(
            "max(abs((new_before + new) / new_total - (old_before + old) / old_total)) AS distance"
        ),
    )


def _centred_rank() -> Column:
    """Return ``2 * (average rank - group mean rank)``, which is integer-valued and sums to exactly 0 per group."""
    return F.expr("double(2 * n_before + n_tied - n_total)")


def _cell(col_index: int) -> Column:
    return F.max(F.when(F.col("col_index") == col_index, F.col("value")))
