"""Jobs that rank values within a population and run rank-based comparisons of columns and time periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nthwise.jobs.inputs import ATTRIBUTES, load_deduplicated_readings
from nthwise.operators import fronts, standings, trends
from nthwise.sources.tables import read_table

_CRITERIA = ("weight_kg", "softness", "range_km", "temper")


def value_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each reading against the registered weights of all animals."""
    readings = load_deduplicated_readings(spark, data_dir, "reading_id")
    animals = read_table(spark, data_dir, "animals")
    return standings.rank_in_population(
        readings, "value", animals, "weight_kg", keep="reading_id"
    )


def percentile_rank_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each attribute to its percentile rank: the fraction of animals at or below the value."""
    return standings.percentile_ranks(
        read_table(spark, data_dir, "animals"), "animal_id", ATTRIBUTES
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's correlation for each pair of attributes, excluding the sparsely populated ``swim_speed``."""
    dense_cols = [name for name in ATTRIBUTES if name != "swim_speed"]
    return standings.rank_correlations(
        read_table(spark, data_dir, "animals"), "animal_id", dense_cols
    )


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the animals' ranks by weight, softness, range and temper into one overall ranking."""
    return standings.overall_ranking(
        read_table(spark, data_dir, "animals"), "animal_id", _CRITERIA
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-over-week distribution shift in each station's readings to detect sensor drift."""
    readings = load_deduplicated_readings(spark, data_dir, "station", "week_start")
    return standings.distribution_drift(readings, "station", "week_start", "value")


def species_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each attribute separates the species, using the outlier-robust Kruskal-Wallis test."""
    return standings.kruskal_wallis_tests(
        read_table(spark, data_dir, "animals"), "species", ATTRIBUTES
    )


def station_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stations by quantile-mapping each one's readings onto the pooled distribution."""
    readings = load_deduplicated_readings(spark, data_dir, "station", "reading_id")
    return standings.map_to_pooled(readings, "station", "value", keep="reading_id")


def pareto_fronts(spark: SparkSession, data_dir: str, *, tiers: int = 3) -> DataFrame:
    """Return the animals in the first ``tiers`` Pareto fronts by weight, softness, range and temper."""
    return fronts.pareto_fronts(
        read_table(spark, data_dir, "animals"), _CRITERIA, tiers, keep="animal_id"
    )


def key_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monotonic trend in each animal's readings over time, using an outlier-robust rank statistic."""
    readings = load_deduplicated_readings(spark, data_dir, "animal_id", "measured_at")
    return trends.trends_by_key(readings, "animal_id", "measured_at", "value")
