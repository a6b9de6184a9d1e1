"""A stored table of measurements that supports corrections and soft deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.aliases import ColumnAliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.columns import named
from nthwise.operators.cells import keyed_values
from nthwise.operators.percentiles import RANGE_AND_MEDIAN, summarize
from nthwise.plans.workspace import materialize, scratch_scope
from nthwise.sources.store import TableStore


class CorrectedTable:
    """A table with one current row per id, versioned by the ``fix_id`` of its latest correction.

    A deleted row is kept as a tombstone with a null value, so an older, late-arriving correction can't restore it.
    """

    def __init__(self, store: TableStore, id_column: str, value: str):
        self.store = store
        self.id_column = id_column
        self.value = value

    def insert(self, df: DataFrame) -> None:
        """Insert rows whose id is not already stored. Rows that share an id must be exact duplicates."""
        new_df = df.withColumn("fix_id", F.lit(None).cast("long"))
        with self.store.transaction():
            if "current" in self.store:
                existing_df = self.store.read_matching(
                    "current", df.select(self.id_column)
                )
                new_df = new_df.join(existing_df, self.id_column, "anti").select(
                    *map(named, existing_df.columns)
                )
            self.store.upsert("current", new_df.distinct(), [self.id_column])

    def apply(self, corrections_df: DataFrame) -> None:
        """Merge corrections, each with a ``fix_id``, a row id and a new value (null to soft-delete the row).

        The highest ``fix_id`` wins, regardless of arrival order. Corrections for unknown ids are ignored.
        Only updated rows are written.
        """
        latest_aggs = [
            F.max("fix_id").alias("_fix_id"),
            F.max_by(self.value, "fix_id").alias("_value"),
        ]
        with scratch_scope(), self.store.transaction():
            latest_df = materialize(
                corrections_df.groupBy(self.id_column).agg(*latest_aggs)
            )
            existing_df = self.store.read_matching(
                "current", latest_df.select(self.id_column)
            )
            to_update_df = existing_df.join(latest_df, self.id_column).filter(
                "fix_id IS NULL OR _fix_id > fix_id"
            )
            updated_df = to_update_df.withColumns(
                {self.value: F.col("_value"), "fix_id": F.col("_fix_id")}
            )
            self.store.upsert(
                "current", updated_df.to(existing_df.schema), [self.id_column]
            )

    def current(self) -> DataFrame:
        """Return the current snapshot of the table, including tombstones."""
        return self.store.read("current")

    def statistics(self, keys: ColumnNames) -> DataFrame:
        """Summarize current values per key: count ``n``, corrected count ``n_fixed``, range and median."""
        aliases = ColumnAliases(as_name_list(keys))
        keys = aliases.of(as_name_list(keys))
        flagged_df = aliases.hide(self.current()).withColumn(
            "n_fixed", F.isnotnull("fix_id").cast("int")
        )
        values_df = materialize(
            keyed_values(flagged_df, keys, self.value, keep="n_fixed")
        )
        return aliases.restore(
            summarize(values_df, keys, RANGE_AND_MEDIAN, totals=["n_fixed"])
        )
