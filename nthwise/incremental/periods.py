"""A stored report of exact daily or hourly percentiles, recomputed for late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from nthwise.aliases import ColumnAliases
from nthwise.arguments import ColumnNames, as_name_list
from nthwise.functions.times import utc_day
from nthwise.operators.cells import keyed_values
from nthwise.operators.percentiles import summarize
from nthwise.plans.skew import broadcast_join
from nthwise.plans.workspace import pin
from nthwise.sources.store import TableStore, distinct_partitions, exclude_stored_ids


class PeriodReport:
    """Percentiles per key and period, where ``period`` names a column of dates or period start timestamps.

    Exact percentiles can't be updated from previous results, so the raw values are also stored, deduplicated by id.
    They are partitioned by day and sorted by period, and a load reads only the periods present in its input. The
    report is also partitioned by day, and only partitions with new data are overwritten.
    """

    def __init__(
        self,
        store: TableStore,
        *,
        id_column: str,
        period: str,
        value: str,
        percents: Mapping[str, int],
        keys: ColumnNames = (),
    ):
        self.store = store
        self.id_column = id_column
        self.period = period
        self.value = value
        self.percents = percents
        self.groups = [*as_name_list(keys), period]

    def load(self, df: DataFrame) -> None:
        """Ingest rows and update the report in a single transaction."""
        with self.store.transaction():
            self.update(df)

    def update(self, df: DataFrame) -> None:
        """Like :meth:`load`, but within the caller's transaction. Rows that share an id must be exact duplicates."""
        day = self._day(df)
        aliases = ColumnAliases(self.groups[:-1])
        group_keys = aliases.of(self.groups)
        values_df = keyed_values(
            aliases.hide(df), group_keys, self.value, keep=self.id_column
        )
        # Spark writes no Parquet statistics for timestamps, so filter on a numeric period key for predicate pushdown.
        values_df = values_df.withColumn(
            "_period",
            (F.unix_date if self._is_daily(df) else F.unix_micros)(self.period),
        )
        new_df = values_df.distinct()
        if "values" in self.store:
            new_df = exclude_stored_ids(
                new_df,
                self._values_in(self._periods_of(values_df)),
                values_df.select(self.id_column),
            )
        changed_periods_df = self._periods_of(
            self.store.append("values", new_df, day, order=["_period"])
        )

        updated_df = aliases.restore(
            summarize(self._values_in(changed_periods_df), group_keys, self.percents)
        )
        if "report" in self.store:
            existing_df = self.store.read(
                "report", distinct_partitions(changed_periods_df, day)
            )
            updated_df = updated_df.unionByName(
                broadcast_join(
                    existing_df,
                    changed_periods_df.select(self.period),
                    [self.period],
                    "anti",
                )
            )
        self.store.replace("report", updated_df, day)

    def report(self) -> DataFrame:
        """Return the value count ``n`` and the named percentiles per key and period."""
        return self.store.read("report")

    def _periods_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct periods in ``df``. Their cardinality is bounded by the time range, not the row count."""
        return pin(df.select(self.period, "_period").distinct())

    def _values_in(self, periods_df: DataFrame) -> DataFrame:
        period_rows = periods_df.select(
            "_period", self._day(periods_df).cast("string")
        ).collect()
        values_df = self.store.read("values", sorted({day for _, day in period_rows}))
        return values_df.filter(
            F.col("_period").isin([period_key for period_key, _ in period_rows])
        )

    def _is_daily(self, df: DataFrame) -> bool:
        return isinstance(df.schema[self.period].dataType, DateType)

    def _day(self, df: DataFrame) -> Column:
        return F.col(self.period) if self._is_daily(df) else utc_day(F.col(self.period))
