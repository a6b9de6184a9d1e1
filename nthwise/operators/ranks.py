"""Order statistics: the n-th smallest or largest values per column or key, and the rows containing them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list, validate_num_partitions
from nthwise.operators.cells import (
    BadTextPolicy,
    Columns,
    cell_count_bound,
    column_name,
    column_values,
    keyed_values,
    value_counts,
)
from nthwise.operators.column_ranks import select_column_ranks
from nthwise.operators.ordering import (
    max_top_k_limit,
    select_ranks,
    sorted_positions,
    top_rows,
    value_spans,
)
from nthwise.operators.targets import Targets
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.slicing import SizeBound
from nthwise.plans.workspace import materialize

# Up to this rank, a per-key top-k before the shuffle needs only one pass and is faster than slicing.
_SMALL_RANK_LIMIT = 128


def rank_statistics(
    table: DataFrame,
    ranks: Iterable[int],
    columns: Columns = None,
    *,
    descending: bool = False,
    with_spans: bool = False,
    bad_text: BadTextPolicy = "error",
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the value at each rank in each column: ``col_index``, ``col_name``, ``rank``, ``value``.

    ``columns`` are names or positions of numeric or string columns, defaulting to all numeric columns.
    ``col_index`` is the position in ``table``. Ranks exceeding a column's value count are omitted.
    ``with_spans`` adds ``first_rank`` and ``last_rank``, the lowest and highest rank of the same value.
    ``num_partitions`` is the number of partitions used for sorting.
    """
    validate_num_partitions(num_partitions)
    targets = Targets.ranks(ranks, descending)
    result = select_column_ranks(
        table, columns, targets, bad_text=bad_text, num_partitions=num_partitions
    )
    offset = F.expr("n_total - n_before - n" if descending else "n_before")
    span_columns = (
        [(offset + 1).alias("first_rank"), (offset + F.col("n")).alias("last_rank")]
        if with_spans
        else []
    )
    return result.select(
        "col_index", column_name(table), "rank", "value", *span_columns
    )


@with_column_aliases("keys")
def rank_statistics_by_key(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    ranks: Iterable[int],
    *,
    weight: str | None = None,
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the value at each rank for each key of a long-format table: the keys, ``rank``, ``value``.

    ``weight`` names an optional frequency weight column. Rows with a null key are skipped.
    """
    validate_num_partitions(num_partitions)
    keys = as_name_list(keys)
    targets = Targets.ranks(ranks, descending)
    pairs = keyed_values(table, keys, value, weight=weight)
    max_rank = max(targets.marks, default=1)
    if (
        weight is None
        and num_partitions is None
        and max_rank <= min(_SMALL_RANK_LIMIT, max_top_k_limit(table.sparkSession))
    ):
        order_by = (
            [~F.isnan("value"), -F.col("value")] if descending else [F.col("value")]
        )
        result = top_rows(pairs, keys, order_by, max_rank).filter(
            F.col("rank").isin(list(targets.marks))
        )
    else:
        result = select_ranks(
            pairs,
            keys,
            targets,
            size=SizeBound.of(table),
            num_partitions=num_partitions,
        )
    return result.select(*keys, "rank", "value")


@with_column_aliases("keys")
def rank_lists(statistics: DataFrame, keys: ColumnNames) -> DataFrame:
    """Aggregate rank statistics into arrays per key: ascending ``found_ranks`` and their ``rank_values``.

    Array length is bounded by the number of requested ranks.
    """
    keys = as_name_list(keys)
    grouped = statistics.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_found")
    )
    return grouped.select(
        *keys,
        F.col("_found.rank").alias("found_ranks"),
        F.col("_found.value").alias("rank_values"),
    )


def nth_distinct_values(
    table: DataFrame, ranks: Iterable[int], columns: Columns = None
) -> DataFrame:
    """Find the n-th largest distinct value (dense rank) of each column, skipping NaN.

    Returns ``col_name``, ``rank``, ``value``, its frequency ``n`` and the count of larger values ``cells_above``.
    """
    targets = Targets.ranks(ranks, descending=True)
    counts = materialize(
        value_counts(table, columns).filter(~F.isnan("value"))
    ).withColumn("once", F.lit(1))
    result = targets.within(
        value_spans(counts, ["col_index"], ["once", "n"], focus=targets), "once"
    )
    return result.select(
        column_name(table),
        "rank",
        "value",
        "n",
        F.expr("n_total - n_before - n AS cells_above"),
    )


def sort_column_with_positions(
    table: DataFrame, column: str | int, id_column: str
) -> DataFrame:
    """Number one column's values in global sort order, returning ``position``, ``value`` and the row ID."""
    cells = column_values(table, [column], keep=id_column).withColumn(
        "value", F.struct("value", id_column)
    )
    return sorted_positions(cells, ["col_index"], size=SizeBound.of(table)).select(
        "position", "value.*"
    )


@with_column_aliases("keys")
def positions_by_key(table: DataFrame, keys: ColumnNames, value: str) -> DataFrame:
    """Number each key's values from 1 in sort order, returning the keys, ``position`` and ``value``."""
    return sorted_positions(
        keyed_values(table, keys, value), as_name_list(keys), size=SizeBound.of(table)
    )


def nth_largest_rows(
    table: DataFrame,
    ranks: Iterable[int],
    id_column: str,
    columns: Columns = None,
    *,
    show: ColumnNames = (),
) -> DataFrame:
    """Return the row with each column's n-th largest value: ``col_name``, ``rank``, unique ID, ``show``, ``value``.

    NaN is skipped, and ties are broken by ascending ID.
    """
    targets = Targets.ranks(ranks)
    cells = column_values(table, columns, keep=id_column).filter(~F.isnan("value"))
    with_sort_key = cells.withColumn(
        "value", F.struct((0.0 - F.col("value")).alias("negated"), id_column)
    )
    selected = select_ranks(
        with_sort_key, ["col_index"], targets, size=cell_count_bound(table, columns)
    )
    ranked_ids = broadcast_if_small(
        materialize(selected.select("col_index", "rank", "value.*"))
    )
    joined = table.select(id_column, *as_name_list(show)).join(ranked_ids, id_column)
    return joined.select(
        column_name(table),
        "rank",
        id_column,
        *as_name_list(show),
        (0.0 - F.col("negated")).alias("value"),
    )


@with_column_aliases("keys", "id_column", "show")
def leaderboards(
    table: DataFrame,
    keys: ColumnNames,
    id_column: str,
    columns: Columns = None,
    *,
    places: int = 3,
    show: ColumnNames = (),
) -> DataFrame:
    """Return the top ``places`` rows per key and column, ordered as in :func:`nth_largest_rows`."""
    keys = as_name_list(keys)
    display_columns = [id_column, *as_name_list(show)]
    cells = column_values(table, columns, keep=keys + display_columns).filter(
        ~F.isnan("value")
    )
    top_k = top_rows(
        cells, [*keys, "col_index"], [-F.col("value"), F.col(id_column)], places
    )
    return top_k.select(*keys, column_name(table), "rank", *display_columns, "value")
