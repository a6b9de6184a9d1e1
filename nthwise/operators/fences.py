"""Iteratively remove outliers beyond the interquartile range (IQR) fences until none remain.

The retained values always form a contiguous range of a key's sorted values, so the values are sorted once
and each pass only updates the bounds of that range.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.aliases import with_column_aliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.columns import literal_array
from nthwise.functions.numbers import integer_divide
from nthwise.operators.cells import finite_values, keyed_values
from nthwise.operators.ordering import value_spans
from nthwise.plans.sizing import fits_broadcast
from nthwise.plans.skew import broadcast_join, join_lookup
from nthwise.plans.workspace import materialize, pin

_MARGIN_DIVISOR = 64


@with_column_aliases("keys")
def trim_to_fences(
    table: DataFrame, keys: ColumnNames, value: str, *, reach: float = 3.0
) -> DataFrame:
    """Trim each key's finite values until none lies more than ``reach`` interquartile ranges outside its quartiles.

    Returns the keys, the initial count ``n``, the final count ``kept``, the number of passes that removed
    values as ``rounds``, and the minimum and maximum retained values as ``low`` and ``high``.
    """
    if not reach > 0:
        raise ValueError(f"reach must be above 0, got {reach!r}")
    spark = table.sparkSession
    keys = as_name_list(keys)
    values_df = finite_values(keyed_values(table, keys, value))
    key_counts = values_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_keys = materialize(
        key_counts.filter(F.col("_rows") > settings.WHOLE_GROUP_ROWS.get(spark))
    )
    if large_keys.isEmpty():
        return _trim_small_keys(values_df, keys, reach)

    joined = join_lookup(values_df, large_keys, keys, "left")
    can_broadcast = fits_broadcast(large_keys)
    if not can_broadcast:
        joined = materialize(joined)
    small_key_results = _trim_small_keys(joined.filter(F.isnull("_rows")), keys, reach)
    return small_key_results.unionByName(
        _LargeKeyTrimmer(keys, reach, can_broadcast).trim(
            joined.filter(F.isnotnull("_rows"))
        )
    )


def _trim_small_keys(df: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """Trim keys whose values fit in one sorted array, using a single fold with two binary searches per pass."""
    step_sizes = literal_array([1 << exponent for exponent in range(30, -1, -1)], "int")

    def count_leading(predicate: Callable[[Column], Column]) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                predicate(F.get("_values", count + step - 1)), count + step
            ).otherwise(count)

        return F.aggregate(step_sizes, F.lit(0), advance)

    def make_state(
        start: Column, end: Column, prev_size: Column, passes: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            prev_size.alias("before"),
            passes.alias("passes"),
        )

    def run_pass(state: Column, _: Column) -> Column:
        size = state["end"] - state["start"]
        q1, q3 = (
            F.get("_values", (rank - 1).cast("int"))
            for rank in _quartile_ranks(state["start"], size)
        )
        lower_fence, upper_fence = _fences(q1, q3, reach)
        start = F.greatest(
            state["start"], count_leading(lambda value: value < lower_fence)
        )
        end = F.least(state["end"], count_leading(lambda value: value <= upper_fence))
        return F.when(size == state["before"], state).otherwise(
            make_state(start, end, size, state["passes"] + 1)
        )

    # Every pass except the last removes a value, so the number of values bounds the number of passes.
    initial_state = make_state(F.lit(0), F.size("_values"), F.lit(0), F.lit(0))
    grouped = df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("value")).alias("_values")
    )
    final_state = F.col("_last")
    return grouped.withColumn(
        "_last", F.aggregate("_values", initial_state, run_pass)
    ).select(
        *keys,
        "n",
        (final_state["end"] - final_state["start"]).cast("long").alias("kept"),
        (final_state["passes"] - 1).alias("rounds"),
        F.get("_values", final_state["start"]).alias("low"),
        F.get("_values", final_state["end"] - 1).alias("high"),
    )


@dataclass(frozen=True)
class _LargeKeyTrimmer:
    """Trim keys of any size by scanning value spans on each pass.

    If ``few_keys`` is set, broadcast joins avoid shuffling the spans. Each key's retained range has
    offset ``_skipped`` and length ``_size``.
    """

    keys: list[str]
    reach: float
    few_keys: bool

    def trim(self, df: DataFrame) -> DataFrame:
        spans = materialize(value_spans(df, self.keys))
        ranges = spans.filter("n_before = 0").selectExpr(
            *self.keys, "n_before AS _skipped", "n_total AS _size"
        )
        all_spans = spans.withColumns(
            {"_low_tail_end": F.col("n_total"), "_high_tail_start": F.lit(0)}
        )
        nearby_spans, converged = None, []
        while True:
            result = (
                None if nearby_spans is None else self._one_pass(nearby_spans, ranges)
            )
            if result is None or not result.filter("_overshot").isEmpty():
                nearby_spans = None
                result = self._one_pass(all_spans, ranges)
            converged.append(
                result.filter("kept = _size").withColumn(
                    "rounds", F.lit(len(converged))
                )
            )
            ranges = result.filter("kept < _size").selectExpr(
                *self.keys, "_skipped", "kept AS _size"
            )
            if ranges.isEmpty():
                return reduce(DataFrame.unionByName, converged).select(
                    *self.keys, "n", "kept", "rounds", "low", "high"
                )
            # Once passes remove few values, scan only the spans near the range bounds and quartiles.
            # If a bound moves beyond those spans, the pass is rerun on all spans.
            if (
                nearby_spans is None
                and result.filter(F.col("_size") - F.col("kept") > _margin()).isEmpty()
            ):
                nearby_spans = self._nearby(spans, ranges)

    def _one_pass(self, spans: DataFrame, ranges: DataFrame) -> DataFrame:
        lower_fence, upper_fence = _fences(F.min("value"), F.max("value"), self.reach)
        quartiles = self._join(spans, ranges).filter(_is_near_quartile(F.lit(0)))
        fences = quartiles.groupBy(*ranges.columns).agg(
            lower_fence.alias("_lowest"), upper_fence.alias("_highest")
        )
        inliers = self._join(spans, fences).filter(
            "n_before >= _skipped AND n_before < _skipped + _size AND value BETWEEN _lowest AND _highest"
        )
        result = inliers.groupBy(*self.keys, "_size").agg(
            F.expr("max(n_total) AS n"),
            F.expr("min(n_before) AS _skipped"),
            F.expr("max(n_before + n) - min(n_before) AS kept"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr(
                "every(n_before >= _low_tail_end) OR every(n_before + n <= _high_tail_start) AS _overshot"
            ),
        )
        return pin(result) if self.few_keys else materialize(result)

    def _nearby(self, spans: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the spans that later passes need as long as both range bounds stay within the margin."""
        margin = _margin()
        tails = {
            "_low_tail_end": F.col("_skipped") + margin,
            "_high_tail_start": F.expr("_skipped + _size") - margin,
        }
        in_range = self._join(spans, ranges).filter(
            "n_before >= _skipped AND n_before < _skipped + _size"
        )
        in_tail = F.expr("n_before < _low_tail_end OR n_before + n > _high_tail_start")
        nearby_spans = in_range.withColumns(tails).filter(
            in_tail | _is_near_quartile(margin)
        )
        return materialize(nearby_spans.drop("_skipped", "_size"))

    def _join(self, spans: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if self.few_keys:
            return broadcast_join(spans, lookup_df, self.keys, "inner")
        return join_lookup(spans, materialize(lookup_df), self.keys)


def _margin() -> Column:
    return integer_divide(F.col("_size"), _MARGIN_DIVISOR) + 1


def _is_near_quartile(margin: Column) -> Column:
    """Check whether a span is within ``margin`` positions of Q1 or Q3 of its key's retained range."""
    q1, q3 = (
        rank - F.col("n_before")
        for rank in _quartile_ranks(F.col("_skipped"), F.col("_size"))
    )
    return q1.between(1 - margin, F.col("n") + margin) | q3.between(
        1 - margin, F.col("n") + margin
    )


def _quartile_ranks(offset: Column, size: Column) -> list[Column]:
    return [offset + integer_divide(size * quartile + 3, 4) for quartile in (1, 3)]


def _fences(q1: Column, q3: Column, reach: float) -> tuple[Column, Column]:
    return q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)
