"""Exact rank statistics and Bernoulli naive Bayes classification for large Spark tables."""

from nthwise.operators.percentiles import (
    column_percentiles,
    percentiles_by_key,
    summary_by_key,
)
from nthwise.operators.ranks import rank_lists, rank_statistics, rank_statistics_by_key

__all__ = [
    "column_percentiles",
    "percentiles_by_key",
    "rank_lists",
    "rank_statistics",
    "rank_statistics_by_key",
    "summary_by_key",
]
