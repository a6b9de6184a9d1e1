"""Exact rank statistics over streams. A micro-batch's cost scales with what it changes, not the total stored data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nthwise.aliases import ColumnAliases
from nthwise.arguments import ColumnNames, as_name_list, require_positive
from nthwise.functions.columns import named
from nthwise.functions.times import utc_day
from nthwise.incremental.periods import PeriodReport
from nthwise.operators.cells import finite_values, keyed_values
from nthwise.operators.ordering import top_rows, value_spans
from nthwise.operators.targets import Targets
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.skew import join_lookup
from nthwise.plans.slicing import running_sums
from nthwise.plans.workspace import materialize
from nthwise.sources.store import TableStore, distinct_partitions
from nthwise.streaming.batches import make_store_writer

# Number of log-scale ranges per power of two, so each range has a relative width of about 1%.
_RANGES_PER_DOUBLING = 64
# Bound on the absolute base-2 exponent of any finite, nonzero double.
_EXPONENT_LIMIT = 1075


def track_ranks(
    stream: DataFrame,
    store: TableStore,
    keys: ColumnNames,
    value: str,
    ranks: Iterable[int],
) -> DataStreamWriter:
    """Maintain the ``ranks`` table: per key, the count ``n`` and the ``value`` at each ``rank`` and at the median.

    Each batch appends its value counts to ``counts``, which is bucketed by value range, and its totals per key and
    range to ``totals``. For the keys in the batch, the totals identify the ranges that contain a target rank, and
    only those ranges are read and sorted.
    """
    key_names = as_name_list(keys)
    targets = Targets.ranks_and_median(ranks)
    aliases = ColumnAliases(key_names)
    keys = aliases.of(key_names)
    join_keys = [*keys, "_range"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("n").columns).agg(F.sum("n").alias("n"))

    def process_batch(batch: DataFrame) -> None:
        key_bucket = store.bucket_of(keys)
        range_bucket = store.bucket_of(["_range"])
        counts_df = sum_counts(
            batch.withColumns({"_range": _value_bucket(F.col("value")), "n": F.lit(1)})
        )
        new_df = store.append(
            "counts", counts_df, range_bucket, sum_counts, order=["_range"]
        )
        affected_keys_df = store.append(
            "totals", sum_counts(new_df.drop("value")), key_bucket, sum_counts
        ).select(*keys)

        totals_df = sum_counts(store.read_matching("totals", affected_keys_df))
        cumulative_df = totals_df.withColumns(
            running_sums(Window.partitionBy(*keys).orderBy("_range"), ["n"])
        )
        matched_df = targets.with_marks(cumulative_df).filter(F.size("_marks") > 0)
        ranges_df = materialize(
            matched_df.select(
                *join_keys, F.expr("n_before AS _below"), F.expr("n_total AS _all_n")
            )
        )

        range_ids = [
            range_id for (range_id,) in ranges_df.select("_range").distinct().collect()
        ]
        stored_df = store.read(
            "counts", distinct_partitions(ranges_df, range_bucket)
        ).filter(F.col("_range").isin(range_ids))
        spans_df = value_spans(
            stored_df.join(broadcast_if_small(ranges_df), join_keys),
            ranges_df.columns,
            ["n"],
        )
        ranked_df = targets.within(
            spans_df.withColumns(
                {"n_before": F.expr("_below + n_before"), "n_total": F.col("_all_n")}
            )
        )
        updates_df = ranked_df.select(
            *keys, "rank", F.col("n_total").alias("n"), "value"
        ).distinct()
        store.upsert("ranks", aliases.restore(updates_df), key_names)

    return make_store_writer(
        keyed_values(aliases.hide(stream), keys, value), store, process_batch
    )


def track_top_values(
    stream: DataFrame,
    store: TableStore,
    keys: ColumnNames,
    value: str,
    id_column: str,
    *,
    places: int = 3,
) -> DataStreamWriter:
    """Maintain the ``top`` table: the ``rank``, ID and ``value`` of each key's largest finite values.

    Ties go to the lower ID, and rows with the same ID must be identical. No separate deduplication state is needed:
    a duplicate either matches its original in the table or is outranked by the same rows as the original. Only keys
    whose top rows have changed are written.
    """
    key_names = as_name_list(keys)
    require_positive("places", places)
    aliases = ColumnAliases([*key_names, id_column])
    *keys, row_id = aliases.of([*key_names, id_column])

    def process_batch(batch: DataFrame) -> None:
        incoming_df = materialize(batch)
        candidates_df = incoming_df.withColumn("_new", F.lit(True))
        if "top" in store:
            stored_df = aliases.hide(
                store.read_matching("top", aliases.restore(incoming_df.select(*keys)))
            )
            candidates_df = candidates_df.unionByName(
                stored_df.drop("rank").withColumn("_new", F.lit(False))
            )
        deduplicated_df = candidates_df.groupBy(*incoming_df.columns).agg(
            F.every("_new").alias("_new")
        )
        top_df = top_rows(
            deduplicated_df, keys, [-F.col("value"), F.col(row_id)], places
        )
        changed_df = top_df.withColumn(
            "_new", F.some("_new").over(Window.partitionBy(*keys))
        ).filter("_new")
        store.upsert(
            "top",
            aliases.restore(changed_df.select(*keys, "rank", row_id, "value")),
            key_names,
        )

    return make_store_writer(
        finite_values(keyed_values(aliases.hide(stream), keys, value, keep=row_id)),
        store,
        process_batch,
    )


def track_periods(stream: DataFrame, report: PeriodReport) -> DataStreamWriter:
    """Maintain a daily or hourly report. There is no watermark, so late rows update their period."""
    return make_store_writer(stream, report.store, report.update)


def alert_above(
    stream: DataFrame,
    store: TableStore,
    limits: DataFrame,
    keys: ColumnNames,
    value: str,
    *,
    id_column: str,
    arrival: str,
) -> DataStreamWriter:
    """Append rows whose finite value exceeds their key's ``threshold`` to the ``alerts`` table, deduplicated by ID.

    ``limits`` has one row per key. It is saved on the first run, and a restarted stream reuses the saved copy.
    Rows at or below the minimum threshold are filtered out on read, and only the limits for the remaining keys
    are joined. Rows with the same ID must be identical, so deduplication only checks alerts from the same
    ``arrival`` day.
    """
    key_names = as_name_list(keys)
    aliases = ColumnAliases([*key_names, id_column, arrival])
    *keys, row_id, arrived_at = aliases.of([*key_names, id_column, arrival])
    if "limits" not in store:
        with store.transaction():
            store.replace("limits", aliases.hide(limits), store.bucket_of(keys))
    min_threshold = store.read("limits").agg(F.min("threshold")).first()[0]

    def process_batch(batch: DataFrame) -> None:
        candidates_df = materialize(batch)
        thresholds_df = materialize(
            store.read_matching("limits", candidates_df.select(*keys))
        )
        alerts_df = materialize(
            join_lookup(candidates_df, thresholds_df, keys).filter(
                F.col("value") > F.col("threshold")
            )
        )
        store.append_new(
            "alerts", aliases.restore(alerts_df), id_column, utc_day(named(arrival))
        )

    values_df = finite_values(
        keyed_values(aliases.hide(stream), keys, value, keep=[row_id, arrived_at])
    )
    return make_store_writer(
        values_df.filter(F.col("value") > F.lit(min_threshold)), store, process_batch
    )


def _value_bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing log-scale bucket ID. There are fewer than 300,000 buckets."""
    biased_exponent = (
        F.least(F.log2(F.abs(value)), F.lit(float(_EXPONENT_LIMIT))) + _EXPONENT_LIMIT
    )
    magnitude = F.ceil(biased_exponent * _RANGES_PER_DOUBLING).cast("int")
    return F.when(value == 0, 0).when(value < 0, -magnitude).otherwise(magnitude)
