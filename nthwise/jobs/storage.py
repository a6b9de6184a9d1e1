"""Jobs that load, export and maintain stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.incremental import CorrectedTable, CountStore, PeriodReport
from nthwise.jobs.inputs import ATTRIBUTES, resolve_output_dir, with_time_buckets
from nthwise.jobs.percentiles import MEDIAN_AND_P95
from nthwise.operators.cells import column_values, keyed_values
from nthwise.sources.exports import read_sorted, write_key_shards, write_sorted
from nthwise.sources.lines import load_lines
from nthwise.sources.store import TableStore
from nthwise.sources.tables import read_declared, read_table, table_path

APPLICATIONS_SCHEMA = "application_id bigint, date_of_application string, pledge decimal(12,2), referee string"


def load_pairs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse raw sensor lines into typed key-value pairs, quarantining malformed lines unchanged."""
    lines = read_table(spark, data_dir, "logger_lines").select("line_id", "line")
    return load_lines(
        lines,
        "line",
        f"{resolve_output_dir(spark, out_dir, 'load_pairs')}/lines",
        key="channel",
    )


def load_declared_schema(
    spark: SparkSession, data_dir: str, *, schema: str = APPLICATIONS_SCHEMA
) -> DataFrame:
    """Read applications with an explicit schema, keeping dates as their original strings."""
    return read_declared(spark, table_path(data_dir, "applications"), schema)


def key_sorted_export(
    spark: SparkSession, data_dir: str, *, shards: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Export readings to shards sorted by animal and value; return each animal's shard, row count and value range."""
    path = f"{resolve_output_dir(spark, out_dir, 'key_sorted_export')}/shards"
    pairs = keyed_values(read_table(spark, data_dir, "readings"), "animal_id", "value")
    exported = write_key_shards(pairs, path, "animal_id", ["value"], shards=shards)
    return exported.groupBy("animal_id", "shard").agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def value_sorted_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export all attribute values in globally sorted order and return them with their output positions."""
    path = f"{resolve_output_dir(spark, out_dir, 'value_sorted_export')}/cells"
    sort_cols = ["value", "col_index"]
    write_sorted(
        column_values(read_table(spark, data_dir, "animals"), ATTRIBUTES).select(
            *sort_cols
        ),
        path,
        sort_cols,
    )
    return read_sorted(spark, path)


def count_store_merge(
    spark: SparkSession, data_dir: str, *, loads: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Merge all tallies into a count store incrementally, repeating the last load to simulate a retry."""
    tallies = read_table(spark, data_dir, "tallies")
    load_number = F.pmod("batch_id", F.lit(require_positive("loads", loads)))
    count_store = CountStore(
        TableStore(spark, resolve_output_dir(spark, out_dir, "count_store_merge")),
        "col_index",
    )
    for number in [*range(loads), loads - 1]:
        count_store.merge(
            tallies.filter(load_number == number),
            batch="batch_id",
            value="value",
            weight="n",
        )
    return count_store.counts()


def corrected_rank_statistics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections and retractions into the stored readings and return each animal's min, median and max."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "corrected_rank_statistics")
    )
    readings = CorrectedTable(store, "reading_id", "value")
    readings.insert(
        read_table(spark, data_dir, "readings").select(
            "reading_id", "animal_id", "value"
        )
    )
    readings.apply(read_table(spark, data_dir, "reading_fixes"))
    return readings.statistics("animal_id")


def daily_percentile_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[str] = ("2025-02-03", "2025-02-24"),
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh a stored report of daily percentiles per station after each incremental load.

    Readings are split into loads by ``received_at``: before, between and after the ascending UTC dates in ``cutoffs``.
    """
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "daily_percentile_refresh")
    )
    daily = PeriodReport(
        store,
        id_column="reading_id",
        keys="station",
        period="day",
        value="value",
        percents=MEDIAN_AND_P95,
    )
    pending = with_time_buckets(read_table(spark, data_dir, "readings"))
    for cutoff in cutoffs:
        is_before_cutoff = F.col("received_at") < F.lit(f"{cutoff}T00:00:00Z").cast(
            "timestamp"
        )
        daily.load(pending.filter(is_before_cutoff))
        pending = pending.filter(~is_before_cutoff)
    daily.load(pending)
    return daily.report()
