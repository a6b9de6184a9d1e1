"""Convert wide or keyed tables to the long format used for ranking: key columns and a double ``value``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import batched
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from nthwise.arguments import ColumnNames, as_name_list, require_unreserved
from nthwise.functions.columns import literal_array, named
from nthwise.functions.numbers import (
    as_double,
    normalize_negative_zero,
    is_finite,
    is_rankable,
    parse_double,
)
from nthwise.plans.slicing import SizeBound

Columns = Sequence[str | int] | None
BadTextPolicy = Literal["error", "skip"]

_RESULT_NAMES = ("value", "n", "n_before", "n_total", "rank", "mark", "position")

# Spark disables vectorization and codegen for scans of over 100 columns, so read wide tables in column batches.
_COLUMNS_PER_SCAN = 50


def column_positions(table: DataFrame, columns: Columns = None) -> list[int]:
    """Resolve column names or positions to 0-based positions, defaulting to all numeric columns.

    Raises ``TypeError`` if a column is neither numeric nor string.
    """
    fields, names = table.schema.fields, table.columns
    if columns is None:
        columns = [
            pos
            for pos, field in enumerate(fields)
            if isinstance(field.dataType, NumericType)
        ]
    positions = sorted(
        {_resolve_position(names, column) for column in as_name_list(columns)}
    )
    if not positions:
        raise ValueError("there is no column to rank")
    for field in (fields[pos] for pos in positions):
        if not is_rankable(field.dataType):
            raise TypeError(
                f"column {field.name!r} is {field.dataType.simpleString()}, neither numeric nor text"
            )
    return positions


def column_name(table: DataFrame) -> Column:
    """Return a ``col_name`` expression that maps ``col_index`` to the column's name in ``table``."""
    return F.get(literal_array(table.columns, "string"), "col_index").alias("col_name")


def column_list(table: DataFrame, columns: Columns = None) -> DataFrame:
    """Return one ``col_index`` row per selected column, so reports can include columns with no values."""
    positions = literal_array(column_positions(table, columns), "int")
    return table.sparkSession.range(1, numPartitions=1).select(
        F.explode(positions).alias("col_index")
    )


def cell_count_bound(table: DataFrame, columns: Columns = None) -> SizeBound:
    """Return upper bounds on the total and per-column cell counts without reading the selected columns."""
    return SizeBound.of(table, len(column_positions(table, columns)))


def unpivot_cells(
    table: DataFrame,
    columns: Columns = None,
    *,
    keep: ColumnNames = (),
    keep_nulls: bool = False,
    bad_text: BadTextPolicy = "error",
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, the column position ``col_index`` and ``value``.

    Non-numeric strings fail the job, or are treated as null if ``bad_text`` is ``"skip"``.
    """
    long_df = _unpivot(
        table, columns, keep, partial(_read_cell, bad_text=bad_text)
    ).withColumnRenamed("_cell", "value")
    return long_df if keep_nulls else long_df.filter(F.isnotnull("value"))


def column_values(table: DataFrame, columns: Columns = None, **options) -> DataFrame:
    """Apply :func:`unpivot_cells` and normalize -0.0 to 0.0 for ranking."""
    return unpivot_cells(table, columns, **options).withColumn(
        "value", normalize_negative_zero(F.col("value"))
    )


def keyed_values(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    *,
    weight: str | None = None,
    keep: ColumnNames = (),
) -> DataFrame:
    """Select the keys, ``keep`` columns and ``value`` from a long table, dropping rows with a null key or value.

    ``weight`` names an optional frequency column, returned as ``n``. Rows with a weight below 1 are dropped.
    """
    keys = as_name_list(keys)
    keep = as_name_list(keep)
    require_unreserved(keys + keep, _RESULT_NAMES)
    (position,) = column_positions(table, [value])
    number = normalize_negative_zero(
        _read_cell(named(value), table.schema[position].dataType, "error")
    ).alias("value")
    weight_cols = []
    if weight is not None:
        if not isinstance(table.schema[weight].dataType, IntegralType):
            raise TypeError(f"the counts in {weight!r} must be whole numbers")
        table = table.filter(named(weight) >= 1)
        weight_cols = [named(weight).cast("long").alias("n")]
    return drop_nulls(table.select(*keys, *keep, number, *weight_cols), *keys, "value")


def drop_nulls(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns. Unlike ``dropna``, this keeps NaN."""
    for name in names:
        df = df.filter(F.isnotnull(name))
    return df


def finite_values(df: DataFrame) -> DataFrame:
    """Return the rows whose ``value`` is neither NaN nor infinite."""
    return df.filter(is_finite(F.col("value")))


def finite_rows(table: DataFrame, columns: Columns = None) -> DataFrame:
    """Return the rows of a wide table in which all selected columns are finite."""
    for field in (
        table.schema[position] for position in column_positions(table, columns)
    ):
        table = table.filter(is_finite(as_double(named(field.name), field.dataType)))
    return table


def coerce_cells(
    table: DataFrame, columns: Columns = None, *, keep: ColumnNames = ()
) -> DataFrame:
    """Cast each cell to a double ``value`` with a ``status`` of ``ok``, ``missing`` (null) or ``bad`` (unparseable)."""

    def parse_cell(cell: Column, data_type: DataType) -> Column:
        return F.struct(
            as_double(cell, data_type).alias("value"), cell.isNull().alias("missing")
        )

    value = F.col("_cell.value")
    status = (
        F.when(F.col("_cell.missing"), "missing")
        .when(value.isNull(), "bad")
        .otherwise("ok")
    )
    long_df = _unpivot(table, columns, keep, parse_cell)
    return long_df.withColumns(
        {"value": normalize_negative_zero(value), "status": status}
    ).drop("_cell")


def unreadable_cells(
    table: DataFrame, columns: Columns = None, *, keep: ColumnNames = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``col_index``, ``col_name`` and ``text`` of cells that fail numeric parsing."""

    def string_or_null(cell: Column, data_type: DataType) -> Column:
        return cell if isinstance(data_type, StringType) else F.lit(None).cast("string")

    text = F.col("_cell")
    invalid_df = _unpivot(table, columns, keep, string_or_null).filter(
        text.isNotNull() & parse_double(text).isNull()
    )
    return invalid_df.select(
        *as_name_list(keep), "col_index", column_name(table), text.alias("text")
    )


def value_counts(
    table: DataFrame, columns: Columns = None, *, bad_text: BadTextPolicy = "error"
) -> DataFrame:
    """Count occurrences of each distinct value per column, returning ``col_index``, ``value`` and ``n``."""
    return (
        column_values(table, columns, bad_text=bad_text)
        .groupBy("col_index", "value")
        .agg(F.count("*").alias("n"))
    )


def _resolve_position(names: list[str], column: str | int) -> int:
    if isinstance(column, str):
        if names.count(column) != 1:
            raise ValueError(
                f"the table has {names.count(column)} columns named {column!r}"
            )
        return names.index(column)
    if not 0 <= column < len(names):
        raise ValueError(f"the table has no column at position {column}")
    return column


def _unpivot(
    table: DataFrame,
    columns: Columns,
    keep: ColumnNames,
    convert: Callable[[Column, DataType], Column],
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``col_index`` and ``_cell``, applying ``convert`` to each cell."""
    keep = as_name_list(keep)
    require_unreserved(keep, ("col_index", "col_name", *_RESULT_NAMES))
    selected = column_positions(table, columns)
    keep_positions = [_resolve_position(table.columns, name) for name in keep]
    if len({name.lower() for name in table.columns}) < len(table.columns):
        table = table.toDF(*[f"_c{pos}" for pos in range(len(table.columns))])
    fields = table.schema.fields
    keep_cols = [
        named(fields[pos].name).alias(name)
        for pos, name in zip(keep_positions, keep, strict=True)
    ]

    batch_dfs = []
    for positions in batched(selected, _COLUMNS_PER_SCAN):
        cells = F.array(
            *[
                convert(named(fields[pos].name), fields[pos].dataType)
                for pos in positions
            ]
        )
        col_index = F.get(literal_array(positions, "int"), "_place").alias("col_index")
        exploded = table.select(
            *keep_cols, F.posexplode(cells).alias("_place", "_cell")
        )
        batch_dfs.append(exploded.select(*keep, col_index, "_cell"))
    return reduce(DataFrame.union, batch_dfs)


def _read_cell(cell: Column, data_type: DataType, bad_text: BadTextPolicy) -> Column:
    if bad_text not in ("error", "skip"):
        raise ValueError(f"bad_text must be 'error' or 'skip', got {bad_text!r}")
    number = as_double(cell, data_type)
    if bad_text == "skip" or not isinstance(data_type, StringType):
        return number
    return F.coalesce(
        number,
        F.when(
            cell.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), cell))
        ),
    )
