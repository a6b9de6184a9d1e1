"""Jobs that compute exact medians and percentiles, and the robust statistics built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.jobs.inputs import (
    ATTRIBUTES,
    resolve_output_dir,
    load_deduplicated_readings,
)
from nthwise.operators import fences, percentiles, robust, rolling
from nthwise.operators.imputation import fill_gaps, group_medians
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize
from nthwise.sources.tables import read_table

MEDIAN_AND_P95 = {"median": 50, "p95": 95}


def column_percentiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = range(1, 101)
) -> DataFrame:
    """Compute the percentiles of each animal attribute."""
    return percentiles.column_percentiles(
        read_table(spark, data_dir, "animals"), percents, ATTRIBUTES
    )


def key_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of each animal's readings."""
    readings = load_deduplicated_readings(spark, data_dir, "animal_id")
    return percentiles.summary_by_key(
        readings, "animal_id", "value", percentiles.FIVE_NUMBERS
    )


def weighted_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute percentiles from the tallies, weighting each value by its observation count."""
    tallies = read_table(spark, data_dir, "tallies")
    return percentiles.percentiles_by_key(
        tallies, "col_index", "value", percents, weight="n"
    )


def group_median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median reading by site and species, by site, and overall."""
    group_cols = ["site", "species"]
    animal_lookup = read_table(spark, data_dir, "animals").select(
        "animal_id", *group_cols
    )
    raw_readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "animal_id", "value"
    )
    readings = (
        join_lookup(raw_readings, animal_lookup, ["animal_id"], "left")
        .drop("animal_id")
        .distinct()
    )
    counts = materialize(
        readings.filter(F.isnotnull("value"))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"))
    )
    return percentiles.rollup_summary(
        counts, group_cols, "value", percentiles.MEDIAN, weight="n"
    )


def median_confidence_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute each station's median reading with a confidence interval, to separate real differences from noise."""
    readings = load_deduplicated_readings(spark, data_dir, "station")
    return percentiles.median_intervals(
        readings, "station", "value", confidence=confidence
    )


def rolling_week_percentiles(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute each station's median and 95th percentile over a rolling window of ``days`` days."""
    readings = load_deduplicated_readings(spark, data_dir, "station", "day")
    return rolling.rolling_summary(
        readings, "station", "day", "value", MEDIAN_AND_P95, days=days
    )


def trimmed_means(spark: SparkSession, data_dir: str, *, percent: int = 5) -> DataFrame:
    """Compute the trimmed and winsorized means of each station's readings."""
    return robust.trimmed_means(
        load_deduplicated_readings(spark, data_dir, "station"),
        "station",
        "value",
        percent=percent,
    )


def key_outliers(
    spark: SparkSession, data_dir: str, *, deviations: float = 5.0
) -> DataFrame:
    """Find readings more than ``deviations`` median absolute deviations (MAD) from their animal's median."""
    readings = load_deduplicated_readings(spark, data_dir, "animal_id", "reading_id")
    return robust.outliers_by_key(
        readings, "animal_id", "value", keep="reading_id", deviations=deviations
    )


def repeated_outlier_trimming(
    spark: SparkSession, data_dir: str, *, reach: float = 3.0
) -> DataFrame:
    """Summarize each station's readings after iteratively removing outliers beyond Tukey's fences (``reach`` * IQR)."""
    return fences.trim_to_fences(
        load_deduplicated_readings(spark, data_dir, "station"),
        "station",
        "value",
        reach=reach,
    )


def median_imputation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Impute missing animal attributes with per-species medians, and write ``medians`` for imputing new rows."""
    animals = read_table(spark, data_dir, "animals")
    path = f"{resolve_output_dir(spark, out_dir, 'median_imputation')}/medians"
    group_medians(animals, "species", ATTRIBUTES).write.parquet(path)
    return fill_gaps(animals, "species", spark.read.parquet(path)).select(
        "animal_id", *ATTRIBUTES, "filled"
    )
