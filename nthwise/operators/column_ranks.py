"""Rank selection for wide tables, with an execution plan chosen per column by type and cardinality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nthwise import settings
from nthwise.operators.cells import (
    BadTextPolicy,
    Columns,
    column_positions,
    column_values,
    value_counts,
)
from nthwise.operators.ordering import select_ranks
from nthwise.operators.targets import Targets
from nthwise.plans.slicing import SizeBound
from nthwise.plans.workspace import materialize

_SAMPLE_ROWS = 8192
# Good-Turing estimate: the fraction of singletons in a sample approximates the fraction of cells with unseen values.
_MOST_UNSEEN = 0.05
_SEED = 20_250_106


def select_column_ranks(
    table: DataFrame,
    columns: Columns,
    targets: Targets,
    *,
    bad_text: BadTextPolicy = "error",
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply :func:`nthwise.operators.ordering.select_ranks` to the selected columns, keyed by ``col_index``.

    For large tables, low-cardinality columns are scanned once and ranked from their value counts. Other columns
    are ranked in slices, with strings parsed once up front. Sampling affects only the plan, never the result.
    """
    positions = column_positions(table, columns)
    row_count = table.count()

    def unpivot(selected: list[int]) -> DataFrame:
        return column_values(table, selected, bad_text=bad_text)

    def rank_cells(cells: DataFrame, size: SizeBound | None = None) -> DataFrame:
        return select_ranks(
            cells, ["col_index"], targets, size=size, num_partitions=num_partitions
        )

    if row_count <= settings.WHOLE_GROUP_ROWS.get(table.sparkSession):
        return rank_cells(
            unpivot(positions), SizeBound(row_count * len(positions), row_count)
        )
    low_cardinality = find_low_cardinality_columns(
        table.sample(min(1.0, _SAMPLE_ROWS / row_count), _SEED), positions
    )
    high_cardinality = [pos for pos in positions if pos not in low_cardinality]
    string_cols = [
        pos
        for pos in high_cardinality
        if isinstance(table.schema[pos].dataType, StringType)
    ]
    numeric_cols = [pos for pos in high_cardinality if pos not in string_cols]

    results = []
    if low_cardinality:
        results.append(
            rank_cells(
                materialize(value_counts(table, low_cardinality, bad_text=bad_text))
            )
        )
    if string_cols:
        results.append(rank_cells(materialize(unpivot(string_cols))))
    if numeric_cols:
        results.append(
            rank_cells(
                unpivot(numeric_cols),
                SizeBound(row_count * len(numeric_cols), row_count),
            )
        )
    return reduce(DataFrame.unionByName, results)


def find_low_cardinality_columns(
    sample: DataFrame, columns: Columns = None
) -> list[int]:
    """Return the positions of columns whose sampled values are estimated to cover nearly all cells."""
    by_column = value_counts(sample, columns, bad_text="skip").groupBy("col_index")
    unseen = by_column.agg((F.count_if(F.col("n") == 1) / F.sum("n")).alias("unseen"))
    return sorted(pos for pos, fraction in unseen.collect() if fraction <= _MOST_UNSEEN)
