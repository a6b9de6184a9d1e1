"""Check that keyed operators return the same rows regardless of the key column's name."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from nthwise.incremental import CorrectedTable, CountStore, PeriodReport
from nthwise.operators import (
    fences,
    histograms,
    percentiles,
    ranks,
    requests,
    robust,
    rolling,
    sketches,
    standings,
)
from nthwise.sources.store import TableStore
from nthwise.streaming.batches import run_available_now
from nthwise.streaming.ranks import alert_above, track_ranks, track_top_values
from tests.helpers import assert_rows, collect_sorted_rows, table

SPECIAL_CHARS_NAME = "a.b `c`"
MEDIAN = {"median": 50}
ROWS = [
    (n % 2, n, float(n if n < 19 else 999), date(2025, 1, 6 + 7 * (n % 3)))
    for n in range(20)
]

OPERATORS = {
    "ranks": lambda df, key: ranks.rank_lists(
        ranks.rank_statistics_by_key(df, key, "v", [1, 2]), key
    ),
    "positions": lambda df, key: ranks.positions_by_key(df, key, "v"),
    "leaderboards": lambda df, key: ranks.leaderboards(df, key, "id", ["v"]),
    "percentiles": lambda df, key: percentiles.percentiles_by_key(df, [key], "v", [50]),
    "summary": lambda df, key: percentiles.summary_by_key(df, key, "v", MEDIAN),
    "intervals": lambda df, key: percentiles.median_intervals(df, keys=key, value="v"),
    "rollup": lambda df, key: percentiles.rollup_summary(df, key, "v", MEDIAN).drop(
        "level"
    ),
    "fences": lambda df, key: fences.trim_to_fences(df, key, "v"),
    "histograms": lambda df, key: histograms.histograms_by_key(df, key, "v", [5]),
    "lookups": lambda df, key: requests.look_up_ranks(df.drop("v"), df, key, "v", "id"),
    "trimmed": lambda df, key: robust.trimmed_means(df, key, "v"),
    "outliers": lambda df, key: robust.outliers_by_key(df, key, "v"),
    "rolling": lambda df, key: rolling.rolling_summary(df, key, "day", "v", MEDIAN),
    "estimates": lambda df, key: sketches.estimate_medians_by_key(df, key, "v"),
    "sketches": lambda df, key: sketches.percentiles_from_sketches(
        sketches.sketch_by_key(df, key, "v"), key, [50]
    ),
    "pooled": lambda df, key: standings.map_to_pooled(df, key, "v"),
    "drift": lambda df, key: standings.distribution_drift(df, key, "day", "v"),
}


def make_keyed_table(spark, key: str):
    return table(spark, "key int, id long, v double, day date", ROWS).withColumnRenamed(
        "key", key
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_support_special_chars_in_key_name(spark, name):
    baseline_df, special_chars_df = (
        OPERATORS[name](make_keyed_table(spark, key), key)
        for key in ("key", SPECIAL_CHARS_NAME)
    )
    assert special_chars_df.columns == [
        SPECIAL_CHARS_NAME if column == "key" else column
        for column in baseline_df.columns
    ]
    assert (
        collect_sorted_rows(special_chars_df) == collect_sorted_rows(baseline_df) != []
    )


def test_key_name_can_match_internal_column_but_not_result_column(spark):
    assert percentiles.summary_by_key(
        make_keyed_table(spark, "rank"), "rank", "v", MEDIAN
    ).columns == ["rank", "n", "median"]
    with pytest.raises(ValueError, match="used by result columns"):
        percentiles.summary_by_key(make_keyed_table(spark, "n"), "n", "v", MEDIAN)


def test_stored_tables_support_special_chars_in_key_name(spark, tmp_path):
    df = make_keyed_table(spark, SPECIAL_CHARS_NAME)
    store = TableStore(spark, str(tmp_path), buckets=2)
    count_store = CountStore(store, SPECIAL_CHARS_NAME)
    corrected_table = CorrectedTable(store, "id", "v")
    daily_report = PeriodReport(
        store,
        id_column="id",
        period="day",
        value="v",
        percents=MEDIAN,
        keys=SPECIAL_CHARS_NAME,
    )
    count_store.merge(df, batch="day", value="v", weight="id")
    corrected_table.insert(df)
    daily_report.load(df.filter("id < 2"))
    assert_rows(count_store.rank_statistics([1]), [(0, 1, 2.0), (1, 1, 1.0)])
    assert [
        result.columns[0]
        for result in (
            count_store.counts(),
            corrected_table.statistics(SPECIAL_CHARS_NAME),
        )
    ] == [SPECIAL_CHARS_NAME] * 2
    assert_rows(
        daily_report.report(),
        [(0, date(2025, 1, 6), 1, 0.0), (1, date(2025, 1, 13), 1, 1.0)],
    )


def test_streams_support_special_chars_in_key_name(spark, tmp_path):
    df = make_keyed_table(spark, SPECIAL_CHARS_NAME).withColumn(
        "day", F.col("day").cast("timestamp")
    )
    df.repartition(2).write.parquet(str(tmp_path / "rows"))
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "rows"))
    )
    rank_store, top_store, alert_store = (
        TableStore(spark, str(tmp_path / name), buckets=2) for name in "abc"
    )
    thresholds_df = table(
        spark, "key long, threshold double", [(1, 100.0)]
    ).withColumnRenamed("key", SPECIAL_CHARS_NAME)
    run_available_now(
        track_ranks(stream_df, rank_store, SPECIAL_CHARS_NAME, "v", []),
        track_top_values(stream_df, top_store, SPECIAL_CHARS_NAME, "v", "id", places=1),
        alert_above(
            stream_df,
            alert_store,
            thresholds_df,
            SPECIAL_CHARS_NAME,
            "v",
            id_column="id",
            arrival="day",
        ),
    )
    assert_rows(rank_store.read("ranks"), [(0, 5, 10, 8.0), (1, 5, 10, 9.0)])
    assert_rows(top_store.read("top"), [(0, 1, 18, 18.0), (1, 1, 19, 999.0)])
    assert_rows(alert_store.read("alerts").drop("day"), [(1, 19, 999.0, 100.0)])
