"""Batch rank lookups, with requests supplied as DataFrames rather than as lists of ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.columns import literal_array
from nthwise.operators.cells import (
    Columns,
    cell_count_bound,
    column_positions,
    column_values,
    keyed_values,
)
from nthwise.operators.ordering import values_at
from nthwise.operators.ranks import rank_lists
from nthwise.plans.skew import broadcast_join, join_lookup
from nthwise.plans.slicing import SizeBound
from nthwise.plans.workspace import materialize


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and ``reason`` for each request that fails validation."""
    return requests.select("request_id", _validation_error().alias("reason")).filter(
        F.isnotnull("reason")
    )


def answer_requests(
    requests: DataFrame, table: DataFrame, columns: Columns = None
) -> DataFrame:
    """Evaluate a batch of rank requests against each column, sorting the table at most once.

    ``requests`` has a unique ``request_id``, a ``ranks`` array and a ``largest_first`` flag. Returns
    ``request_id``, ``col_index``, ``found_ranks`` and ``rank_values``. Invalid requests are dropped.
    """
    cells = column_values(table, columns)
    column_counts = cells.groupBy("col_index").agg(F.count("*").alias("n"))
    requested_ranks = (
        requests.filter(_validation_error().isNull())
        .select(
            "request_id",
            "largest_first",
            F.explode(F.array_distinct("ranks")).alias("rank"),
        )
        .withColumn(
            "col_index",
            F.explode(literal_array(column_positions(table, columns), "int")),
        )
    )
    position = F.when(F.col("largest_first"), F.col("n") - F.col("rank") + 1).otherwise(
        F.col("rank")
    )
    in_range = broadcast_join(
        requested_ranks, column_counts, ["col_index"], "inner"
    ).filter(F.col("rank") <= F.col("n"))
    lookups = materialize(
        in_range.select("request_id", "col_index", "rank", position.alias("position"))
    )
    rank_values = materialize(
        values_at(cells, ["col_index"], lookups, size=cell_count_bound(table, columns))
    )
    return rank_lists(
        join_lookup(lookups, rank_values, ["col_index", "position"]),
        ["request_id", "col_index"],
    )


@with_column_aliases("keys", "rank")
def look_up_ranks(
    lookups: DataFrame, table: DataFrame, keys: ColumnNames, value: str, rank: str
) -> DataFrame:
    """Look up the value for each row of ``lookups``, given its key and the ascending rank in column ``rank``.

    Adds the key's value count ``n``, a ``status`` and, when the status is ``found``, the ``value``. A null
    key or rank, or a rank below 1, is ``invalid``; a rank above ``n`` is ``out_of_range``.
    """
    keys = as_name_list(keys)
    pairs = keyed_values(table, keys, value)
    key_counts = materialize(pairs.groupBy(*keys).agg(F.count("*").alias("n")))

    group_size = F.coalesce("n", F.lit(0))
    target_rank = F.col(rank)
    has_null = F.array_contains(F.array(*map(F.isnull, [*keys, rank])), True)
    status = (
        F.when(has_null | (target_rank < 1), "invalid")
        .when(target_rank > group_size, "out_of_range")
        .otherwise("found")
    )
    derived_columns = {
        "status": status,
        "n": group_size,
        "position": target_rank.cast("long"),
    }
    with_status = materialize(
        join_lookup(lookups, key_counts, keys, "left").withColumns(derived_columns)
    )

    valid_lookups = with_status.filter(F.col("status") == "found")
    rank_values = materialize(
        values_at(pairs, keys, valid_lookups, size=SizeBound.of(table))
    )
    return join_lookup(with_status, rank_values, [*keys, "position"], "left").select(
        *lookups.columns, "status", "n", "value"
    )


def _validation_error() -> Column:
    return (
        F.when(F.isnull("ranks"), "no_list")
        .when(F.exists("ranks", lambda rank: rank.isNull()), "null_rank")
        .when(F.array_min("ranks") < 1, "rank_below_one")
    )
