"""Impute missing values in a wide table with exact medians. Null, NaN and infinite values count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, require_unreserved
from nthwise.functions.columns import named
from nthwise.functions.numbers import as_double, normalize_negative_zero, is_finite
from nthwise.operators.cells import column_positions, column_values, finite_values
from nthwise.operators.percentiles import MEDIAN, summarize
from nthwise.plans.skew import join_lookup
from nthwise.plans.slicing import SizeBound


@with_column_aliases("key")
def group_medians(table: DataFrame, key: str, columns: ColumnNames) -> DataFrame:
    """Compute the median of each column's finite values per ``key``, with the global medians under the null key.

    Output columns keep their input names, and are null where there is no finite value.
    """
    positions = column_positions(table, columns)
    cells = finite_values(column_values(table, columns, keep=key))
    with_global_key = cells.withColumn(
        key, F.explode(F.array_distinct(F.array(key, F.lit(None))))
    )
    medians = summarize(
        with_global_key,
        ["col_index", key],
        MEDIAN,
        size=SizeBound.of(table, 2 * len(positions)),
    )
    return medians.groupBy(key).agg(
        *[
            F.max(F.when(F.col("col_index") == pos, F.col("median"))).alias(
                table.columns[pos]
            )
            for pos in positions
        ]
    )


@with_column_aliases("key")
def fill_gaps(table: DataFrame, key: str, medians: DataFrame) -> DataFrame:
    """Impute missing values from materialized :func:`group_medians` output and add a per-row ``filled`` count.

    Missing values are replaced with the group median. If the key is null or unknown, or the group has no median,
    they fall back to the global median and then to null. The medians may come from a different table.
    """
    require_unreserved(table.columns, ["filled", "_medians"])
    fields = [
        table.schema[pos]
        for pos in column_positions(
            table, [name for name in medians.columns if name != key]
        )
    ]
    lookup_df = medians.select(
        key, F.array(*[named(field.name) for field in fields]).alias("_medians")
    )
    global_row = lookup_df.filter(F.isnull(key)).first()

    imputed_cols, imputed_flags = {}, []
    for index, field in enumerate(fields):
        number = normalize_negative_zero(as_double(named(field.name), field.dataType))
        finite_value = F.when(is_finite(number), number)
        median = F.coalesce(
            F.get("_medians", index),
            F.lit(global_row["_medians"][index] if global_row else None),
        )
        imputed_cols[field.name] = F.coalesce(finite_value, median)
        imputed_flags.append(finite_value.isNull() & median.isNotNull())
    return join_lookup(table, lookup_df.filter(F.isnotnull(key)), [key], "left").select(
        *[imputed_cols.get(name, named(name)).alias(name) for name in table.columns],
        F.size(F.array_remove(F.array(*imputed_flags), False)).alias("filled"),
    )
