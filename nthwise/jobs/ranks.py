"""Jobs that find the n-th smallest or largest values and the rows that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nthwise.jobs.inputs import APPLICATION_FIGURES, ATTRIBUTES, resolve_output_dir
from nthwise.operators import cells, requests
from nthwise.operators import ranks as ranking
from nthwise.operators.targets import POWERS_OF_TWO
from nthwise.sources.tables import read_table


def column_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (8, 1000, 20_000_000),
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the n-th smallest values of each animal attribute."""
    animals = read_table(spark, data_dir, "animals")
    return ranking.rank_statistics(
        animals, ranks, ATTRIBUTES, num_partitions=num_partitions
    )


def wide_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (2, 4, 8, 1000, 30_000, 20_000_000),
) -> DataFrame:
    """Return an ordered list of rank statistics for each of the hundreds of scorecard columns."""
    scorecards = read_table(spark, data_dir, "scorecards")
    score_cols = [name for name in scorecards.columns if name != "card_id"]
    return ranking.rank_lists(
        ranking.rank_statistics(scorecards, ranks, score_cols),
        ["col_index", "col_name"],
    )


def mixed_type_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = POWERS_OF_TWO,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute rank statistics for the applications' integer, float, decimal and string columns.

    Values that cannot be parsed as numbers are skipped and written to ``unreadable_cells``.
    """
    applications = read_table(spark, data_dir, "applications")
    statistics = ranking.rank_statistics(
        applications, ranks, APPLICATION_FIGURES, bad_text="skip"
    )
    unparseable_cells = cells.unreadable_cells(
        applications, APPLICATION_FIGURES, keep="application_id"
    )
    unparseable_cells.write.parquet(
        f"{resolve_output_dir(spark, out_dir, 'mixed_type_rank_statistics')}/unreadable_cells"
    )
    return statistics


def repeated_value_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (1, 8, 1000, 3000, 6000, 50_000, 500_000, 20_000_000),
) -> DataFrame:
    """Compute rank statistics for the heavily tied ``lineitem`` measures, with each value's first and last rank."""
    measure_cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return ranking.rank_statistics(
        read_table(spark, data_dir, "lineitem"), ranks, measure_cols, with_spans=True
    )


def key_rank_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (2, 4, 8, 1000, 20_000_000),
) -> DataFrame:
    """Return the n-th smallest readings for each animal."""
    return ranking.rank_statistics_by_key(
        read_table(spark, data_dir, "readings"), "animal_id", "value", ranks
    )


def key_top_values(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return the largest readings for each animal."""
    readings = read_table(spark, data_dir, "readings")
    return ranking.rank_statistics_by_key(
        readings, "animal_id", "value", ranks, descending=True
    )


def weighted_rank_statistics(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = POWERS_OF_TWO
) -> DataFrame:
    """Compute count-weighted rank statistics from the tallies without exploding them into billions of rows."""
    tallies = read_table(spark, data_dir, "tallies")
    return ranking.rank_statistics_by_key(
        tallies, "col_index", "value", ranks, weight="n"
    )


def rank_request_answers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Look up each request's ranks in every attribute, and write ``invalid_requests`` with rejection reasons."""
    rank_requests = read_table(spark, data_dir, "rank_requests")
    resolved_dir = resolve_output_dir(spark, out_dir, "rank_request_answers")
    requests.invalid_requests(rank_requests).write.parquet(
        f"{resolved_dir}/invalid_requests"
    )
    return requests.answer_requests(
        rank_requests, read_table(spark, data_dir, "animals"), ATTRIBUTES
    )


def key_rank_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a large table of lookups, each requesting one animal's reading at a target rank."""
    lookups = read_table(spark, data_dir, "rank_lookups")
    readings = read_table(spark, data_dir, "readings")
    results = requests.look_up_ranks(
        lookups, readings, "animal_id", "value", "target_rank"
    )
    return results.select("lookup_id", "status", "n", "value")


def nth_distinct_values(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (1, 2, 3, 8, 1000, 20_000_000),
) -> DataFrame:
    """Return the n-th largest distinct values of each attribute."""
    return ranking.nth_distinct_values(
        read_table(spark, data_dir, "animals"), ranks, ATTRIBUTES
    )


def rank_holders(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (1, 8, 1000, 20_000_000),
) -> DataFrame:
    """Return the animals with the n-th largest values of each attribute."""
    return ranking.nth_largest_rows(
        read_table(spark, data_dir, "animals"),
        ranks,
        "animal_id",
        ATTRIBUTES,
        show="name",
    )


def site_leaderboards(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top ``places`` animals for each site and attribute."""
    animals_with_site = cells.drop_nulls(read_table(spark, data_dir, "animals"), "site")
    return ranking.leaderboards(
        animals_with_site, "site", "animal_id", ATTRIBUTES, places=places, show="name"
    )


def global_positions(
    spark: SparkSession, data_dir: str, *, column: int = 2
) -> DataFrame:
    """Assign global row numbers to the animals, ordered by the column at index ``column`` (weight by default)."""
    return ranking.sort_column_with_positions(
        read_table(spark, data_dir, "animals"), column, "animal_id"
    )


def positions_in_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the readings, partitioned by animal and ordered by value."""
    return ranking.positions_by_key(
        read_table(spark, data_dir, "readings"), "animal_id", "value"
    )
