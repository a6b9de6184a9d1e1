"""Specifications of the ranks to select from each sorted group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.columns import literal_array
from nthwise.functions.numbers import mul_div_ceil, clamp
from nthwise.plans.search import evaluate_once, with_bisection
from nthwise.plans.skew import broadcast_join

POWERS_OF_TWO = tuple(1 << exponent for exponent in range(63))

_MAX_RANK = (1 << 63) - 1

# Use a linear scan for up to this many marks, and binary search for longer lists.
_FEW_MARKS = 8


@dataclass(frozen=True)
class Targets:
    """The target ranks for every group, which may depend on the group's size.

    ``marks`` identifies the targets in ascending order. ``rank_of(mark, total)`` maps a mark to its rank in a group
    of ``total`` values and must be non-decreasing in ``mark``. ``descending`` ranks from the largest value.
    """

    marks: tuple[int, ...]
    rank_of: Callable[[Column, Column], Column]
    descending: bool = False

    @classmethod
    def ranks(cls, ranks: Iterable[int], descending: bool = False) -> Targets:
        """Create targets from fixed 1-based ranks, sorted and deduplicated. Ranks below 1 are rejected."""
        valid_ranks = {require_positive("a rank", rank) for rank in ranks}
        marks = tuple(sorted(rank for rank in valid_ranks if rank <= _MAX_RANK))
        return cls(marks, lambda mark, _: mark, descending)

    @classmethod
    def percents(cls, percents: Iterable[int]) -> Targets:
        """Create percentile targets: ``p`` maps to rank ``ceil(p * n / 100)`` of ``n`` values, and 0 to the minimum."""
        marks = sorted(set(percents))
        if not all(percent in range(101) for percent in marks):
            raise ValueError(
                f"percents must be whole numbers from 0 to 100, got {marks}"
            )
        return cls(
            tuple(map(int, marks)),
            lambda mark, total: F.greatest(mul_div_ceil(total, mark, 100), F.lit(1)),
        )

    @classmethod
    def ranks_and_median(cls, ranks: Iterable[int]) -> Targets:
        """Create targets from fixed ranks plus the median, in order. A rank equal to the median's appears twice."""
        fixed_ranks = cls.ranks(ranks).marks

        def rank_of(mark: Column, total: Column) -> Column:
            rank_array = literal_array(fixed_ranks, "bigint")
            index = mark.cast("int")
            return clamp(
                mul_div_ceil(total, 1, 2),
                F.get(rank_array, index - 1),
                F.get(rank_array, index),
            )

        return cls(tuple(range(len(fixed_ranks) + 1)), rank_of)

    def with_marks(self, spans_df: DataFrame, weight_col: str = "n") -> DataFrame:
        """Add ``_marks``, the marks whose rank falls within each span's rank range, weighted by ``weight_col``."""
        if len(self.marks) <= _FEW_MARKS:
            span_marks = F.filter(
                literal_array(self.marks, "bigint"),
                lambda mark: self._in_span(mark, weight_col),
            )
            return evaluate_once(spans_df, "_marks", span_marks)

        def rank_at_most(max_rank: Column) -> Callable[[Column], Column]:
            total = F.col(f"{weight_col}_total")
            return lambda index: (index < len(self.marks)) & (
                self.rank_of(F.get("_all", index), total) <= max_rank
            )

        # Join a long list as a table so that it appears in the plan once instead of in every binary search step.
        spans_df = broadcast_join(
            spans_df,
            spans_df.sparkSession.createDataFrame(pa.table({"_all": [self.marks]})),
            [],
        )
        rank_offset = self._ranks_before(weight_col)
        spans_df = with_bisection(
            spans_df, "_passed", len(self.marks), rank_at_most(rank_offset)
        )
        spans_df = with_bisection(
            spans_df,
            "_reached",
            len(self.marks),
            rank_at_most(rank_offset + F.col(weight_col)),
        )
        span_marks = F.slice(
            "_all", F.col("_passed") + 1, F.col("_reached") - F.col("_passed")
        )
        return spans_df.withColumn("_marks", span_marks).drop(
            "_all", "_passed", "_reached"
        )

    def within(self, spans_df: DataFrame, weight_col: str = "n") -> DataFrame:
        """Explode each span into one row per target rank it contains, adding ``mark`` and ``rank``."""
        matched_df = (
            self.with_marks(spans_df, weight_col)
            .withColumn("mark", F.explode("_marks"))
            .drop("_marks")
        )
        return matched_df.withColumn(
            "rank", self.rank_of(F.col("mark"), F.col(f"{weight_col}_total"))
        )

    def pick(self, marks: Mapping[str, int]) -> list[Column]:
        """Return aggregate expressions that select the value at each named mark from a group's spans."""
        value = F.col("value")
        return [
            F.max(F.when(self._in_span(F.lit(mark), "n"), value)).alias(name)
            for name, mark in marks.items()
        ]

    def _ranks_before(self, weight_col: str) -> Column:
        return F.expr(
            f"{weight_col}_total - {weight_col}_before - {weight_col}"
            if self.descending
            else f"{weight_col}_before"
        )

    def _in_span(self, mark: Column, weight_col: str) -> Column:
        return (
            self.rank_of(mark, F.col(f"{weight_col}_total"))
            - self._ranks_before(weight_col)
        ).between(1, F.col(weight_col))
