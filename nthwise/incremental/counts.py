"""A stored table of value counts that answers rank queries without rescanning historical data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import ColumnAliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.operators.cells import keyed_values
from nthwise.operators.ranks import rank_statistics_by_key
from nthwise.plans.skew import join_lookup
from nthwise.sources.store import TableStore


class CountStore:
    """Total counts per key and value, committed atomically with the log of merged batches.

    Each load appends only its own deltas. They are aggregated on read and periodically compacted by the store.
    """

    def __init__(self, store: TableStore, keys: ColumnNames):
        self.store = store
        self.keys = as_name_list(keys)
        self._aliases = ColumnAliases(self.keys)
        self._cell = [*self._aliases.of(self.keys), "value"]

    def merge(self, df: DataFrame, *, batch: str, value: str, weight: str) -> None:
        """Merge a load's value counts, skipping batches already merged. A batch must not span multiple loads."""
        values_df = keyed_values(
            self._aliases.hide(df), self._cell[:-1], value, weight=weight, keep=batch
        )
        with self.store.transaction():
            batch_ids_df = df.select(batch)
            new_ids_df = self.store.append_new(
                "merged_batches", batch_ids_df, batch, self.store.bucket_of([batch])
            )
            if "counts" in self.store and new_ids_df.isEmpty():
                return
            per_batch_df = (
                join_lookup(values_df, new_ids_df, [batch])
                .groupBy(*self._cell, batch)
                .agg(F.sum("n").alias("n"))
            )
            deltas_df = self._added_up(per_batch_df.withColumn("batches", F.lit(1)))
            self.store.append(
                "counts", deltas_df, self.store.bucket_of(self._cell), self._added_up
            )

    def counts(self) -> DataFrame:
        """Return the total count ``n`` and the number of contributing ``batches`` per key and ``value``."""
        return self._aliases.restore(self._added_up(self.store.read("counts")))

    def rank_statistics(
        self, ranks: Iterable[int], *, descending: bool = False
    ) -> DataFrame:
        """Return the value at each rank for each key, across all merged batches."""
        counts_df = self._aliases.restore(self.store.read("counts"))
        return rank_statistics_by_key(
            counts_df, self.keys, "value", ranks, weight="n", descending=descending
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._cell).agg(
            F.sum("n").alias("n"), F.sum("batches").alias("batches")
        )
