"""Incrementally maintained tables. Loads are idempotent, so they are safe to replay or retry after an interruption."""

from nthwise.incremental.corrections import CorrectedTable
from nthwise.incremental.counts import CountStore
from nthwise.incremental.periods import PeriodReport

__all__ = ["CorrectedTable", "CountStore", "PeriodReport"]
