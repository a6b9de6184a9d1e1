"""Jobs that reshape, count and profile cell values before ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nthwise.jobs.inputs import APPLICATION_FIGURES, ATTRIBUTES
from nthwise.operators import cells, histograms, profiles
from nthwise.operators.targets import POWERS_OF_TWO
from nthwise.sources.tables import read_table

BOUNDARIES = (0, 0.5, 1, 3, 10, 100, 1000)


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the animal attributes to long format, with one row per non-null cell."""
    animals_df = read_table(spark, data_dir, "animals")
    unpivoted_df = cells.unpivot_cells(animals_df, ATTRIBUTES, keep="animal_id")
    return unpivoted_df.select(
        "animal_id", "col_index", cells.column_name(animals_df), "value"
    )


def coerce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric application fields and coerce them to double, flagging missing and unparseable values."""
    return cells.coerce_cells(
        read_table(spark, data_dir, "applications"),
        APPLICATION_FIGURES,
        keep="application_id",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct value per attribute."""
    return cells.value_counts(read_table(spark, data_dir, "animals"), ATTRIBUTES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute's missing and special values, range, distinct values and most repeated value."""
    return profiles.profile_columns(read_table(spark, data_dir, "animals"), ATTRIBUTES)


def cumulative_histogram(
    spark: SparkSession, data_dir: str, *, boundaries: Sequence[float] = BOUNDARIES
) -> DataFrame:
    """Compute a histogram per attribute, with the cumulative count of all lower buckets."""
    return histograms.column_histograms(
        read_table(spark, data_dir, "animals"), boundaries, ATTRIBUTES
    )


def weighted_histogram(
    spark: SparkSession, data_dir: str, *, boundaries: Sequence[float] = BOUNDARIES
) -> DataFrame:
    """Compute weighted histograms with cumulative counts from the pre-aggregated ``tallies`` table."""
    tallies_df = read_table(spark, data_dir, "tallies")
    return histograms.histograms_by_key(
        tallies_df, "col_index", "value", boundaries, weight="n"
    )


def locate_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = POWERS_OF_TWO,
    boundaries: Sequence[float] = BOUNDARIES,
) -> DataFrame:
    """Return the histogram bucket, the rank within that bucket and the value for each attribute and rank."""
    return histograms.locate_ranks(
        read_table(spark, data_dir, "animals"), ranks, boundaries, ATTRIBUTES
    )


def equal_depth_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Split each attribute into equal-frequency bins and return their bounds and means."""
    return histograms.equal_depth_bins(
        read_table(spark, data_dir, "animals"), ATTRIBUTES, bins=bins
    )
