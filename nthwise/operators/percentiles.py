"""Exact percentiles. Percentile ``p`` of ``n`` values is the value at rank ``ceil(p * n / 100)``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import ColumnAliases, with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.columns import literal_array
from nthwise.functions.numbers import mul_div_ceil
from nthwise.operators.cells import Columns, column_name, keyed_values
from nthwise.operators.column_ranks import select_column_ranks
from nthwise.operators.ordering import select_ranks, value_spans
from nthwise.operators.targets import Targets
from nthwise.plans.slicing import SizeBound

MEDIAN = {"median": 50}
RANGE_AND_MEDIAN = {"min_value": 0, "median": 50, "max_value": 100}
FIVE_NUMBERS = {"min_value": 0, "q1": 25, "median": 50, "q3": 75, "max_value": 100}


def column_percentiles(
    table: DataFrame, percents: Iterable[int], columns: Columns = None
) -> DataFrame:
    """Compute percentiles per column, returning ``col_name``, ``percent``, the value count ``n`` and ``value``."""
    result = select_column_ranks(table, columns, Targets.percents(percents))
    return result.select(
        column_name(table),
        F.expr("int(mark) AS percent"),
        F.expr("n_total AS n"),
        "value",
    )


@with_column_aliases("keys")
def percentiles_by_key(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    percents: Iterable[int],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Compute percentiles per key, returning the keys, ``percent``, the key's ``total`` count, ``rank`` and ``value``."""
    keys = as_name_list(keys)
    targets = Targets.percents(percents)
    result = select_ranks(
        keyed_values(table, keys, value, weight=weight),
        keys,
        targets,
        size=SizeBound.of(table),
    )
    return result.select(
        *keys,
        F.expr("int(mark) AS percent"),
        F.expr("n_total AS total"),
        "rank",
        "value",
    )


@with_column_aliases("keys")
def summary_by_key(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    percents: Mapping[str, int],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with the value count ``n`` and a column for each named percentile."""
    pairs = keyed_values(table, keys, value, weight=weight)
    return summarize(pairs, as_name_list(keys), percents, size=SizeBound.of(table))


def summarize(
    pairs: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    *,
    totals: Sequence[str] = (),
    size: SizeBound | None = None,
) -> DataFrame:
    """Compute :func:`summary_by_key` on long-format input, treating a null key as its own group.

    If ``pairs`` has a column ``n``, it is used as a frequency weight. ``totals`` names additional
    count columns to sum per group in the same pass.
    """
    targets = Targets.percents(percents.values())
    weighted = pairs if "n" in pairs.columns else pairs.withColumn("n", F.lit(1))
    spans = value_spans(weighted, keys, ["n", *totals], focus=targets, size=size)
    return spans.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("n", *totals)], *targets.pick(percents)
    )


@with_column_aliases("keys")
def median_intervals(
    table: DataFrame, keys: ColumnNames, value: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute the ``median`` of each key's ``n`` values, with a confidence interval from ``low`` to ``high``.

    The bounds are the values at rank ``floor((n - z * sqrt(n)) / 2)`` from each end, so the interval is
    distribution-free. They are null if the key has too few values for the confidence level.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, got {confidence!r}")
    keys = as_name_list(keys)
    z = NormalDist().inv_cdf((1 + confidence) / 2)

    def get_target_rank(mark: Column, total: Column) -> Column:
        low_rank = F.floor((total - z * F.sqrt(total)) / 2)
        return (
            F.when(mark == 0, low_rank)
            .when(mark == 1, mul_div_ceil(total, 1, 2))
            .otherwise(total + 1 - low_rank)
        )

    targets = Targets((0, 1, 2), get_target_rank)
    spans = value_spans(
        keyed_values(table, keys, value), keys, focus=targets, size=SizeBound.of(table)
    )
    return spans.groupBy(*keys).agg(
        F.sum("n").alias("n"), *targets.pick({"low": 0, "median": 1, "high": 2})
    )


def rollup_summary(
    table: DataFrame,
    keys: ColumnNames,
    value: str,
    percents: Mapping[str, int],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Summarize each rollup level (prefix of ``keys``) from the raw values, since percentiles are not additive.

    ``level`` is the name of the row's last grouping key, or ``all``. Rolled-up keys are null.
    A null key forms its own group.
    """
    key_names = as_name_list(keys)
    aliases = ColumnAliases(key_names)
    keys = aliases.of(key_names)
    pairs = keyed_values(aliases.hide(table), [], value, weight=weight, keep=keys)
    exploded = pairs.withColumn(
        "_depth", F.explode(literal_array(range(len(keys) + 1), "int"))
    )
    masked = exploded.withColumns(
        {key: F.when(F.col("_depth") > i, F.col(key)) for i, key in enumerate(keys)}
    )
    level = F.get(literal_array(["all", *key_names], "string"), "_depth").alias("level")
    summary = summarize(
        masked, ["_depth", *keys], percents, size=SizeBound.of(table, len(keys) + 1)
    )
    return aliases.restore(summary.select(level, *keys, "n", *percents))
