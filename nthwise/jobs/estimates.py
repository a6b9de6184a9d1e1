"""Jobs that compute approximate statistics in a single cheap pass, with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.functions.times import week_start
from nthwise.jobs.inputs import ATTRIBUTES, resolve_output_dir, with_time_buckets
from nthwise.operators import sketches
from nthwise.sources.tables import read_table


def approx_column_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate the percentiles of each attribute, with a rank error of at most 0.1%."""
    return sketches.estimate_column_percentiles(
        read_table(spark, data_dir, "animals"), percents, ATTRIBUTES
    )


def approx_key_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median reading per animal, with a rank error of at most 0.5%."""
    return sketches.estimate_medians_by_key(
        read_table(spark, data_dir, "readings"), "animal_id", "value"
    )


def approx_merged_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 50, 90),
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``daily_sketches`` and merge them into weekly percentiles of all readings, within 1% rank error."""
    path = f"{resolve_output_dir(spark, out_dir, 'approx_merged_percentiles')}/daily_sketches"
    readings = with_time_buckets(read_table(spark, data_dir, "readings"))
    sketches.sketch_by_key(readings, ["station", "day"], "value").write.parquet(path)
    daily_sketches = spark.read.parquet(path).withColumn(
        "week_start", week_start(F.col("day"))
    )
    return sketches.percentiles_from_sketches(daily_sketches, "week_start", percents)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each attribute."""
    return sketches.estimate_distinct_values(
        read_table(spark, data_dir, "animals"), ATTRIBUTES
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find each attribute's frequent values (heavy hitters) without counting every distinct value."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "animals"), ATTRIBUTES, share=share
    )
