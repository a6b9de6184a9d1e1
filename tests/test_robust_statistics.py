import math
import random
from statistics import median_low

import pytest

from nthwise import settings
from nthwise.operators.fences import trim_to_fences
from nthwise.operators.histograms import equal_depth_bins
from nthwise.operators.percentiles import median_intervals
from nthwise.operators.robust import outliers_by_key, trimmed_means
from nthwise.operators.standings import kruskal_wallis_tests
from tests.helpers import INF, NAN, assert_rows, column, configured, table


def make_keyed_table(spark, **groups):
    return table(
        spark,
        "key string, v double",
        [(key, value) for key, values in groups.items() for value in values],
    )


def test_trimmed_means_split_ties_at_cutoff(spark, any_scale):
    df = make_keyed_table(spark, a=[1] * 3 + [2] * 16 + [1000, NAN], few=[1, 2, 9])
    assert_rows(
        trimmed_means(df, "key", "v"),
        [("a", 20, 1, 2, 34 / 18, 37 / 20), ("few", 3, 1, 9, 4, 4)],
    )


def test_iqr_trimming_iterates_until_convergence(spark, any_scale):
    df = make_keyed_table(spark, a=[1, 2, 3, 4, 5, 6, 30, 100, 1000], calm=[7, 8])
    assert_rows(
        trim_to_fences(df, "key", "v"), [("a", 9, 6, 2, 1, 6), ("calm", 2, 2, 0, 7, 8)]
    )


def test_iqr_trimming_matches_reference_on_heavy_tails_and_quartile_jumps(spark):
    rng = random.Random(5)
    groups = {
        f"tail {alpha}": sorted(round(rng.paretovariate(alpha), 2) for _ in range(3000))
        for alpha in (0.5, 3)
    }
    # The first pass removes one value, which lowers Q3 so that the next pass removes a quarter of the values.
    groups["leap"] = [*range(750), *range(10_000, 10_250), 10**9]
    expected = []
    for key, values in groups.items():
        remaining, passes = values, 0
        while True:
            q1, q3 = (
                remaining[math.ceil(len(remaining) * quantile) - 1]
                for quantile in (0.25, 0.75)
            )
            inliers = [
                value
                for value in remaining
                if q1 - 3 * (q3 - q1) <= value <= q3 + 3 * (q3 - q1)
            ]
            if inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        expected.append(
            (key, len(values), len(remaining), passes, remaining[0], remaining[-1])
        )
    for whole_group_rows in (100, 100_000):
        with configured(spark, {settings.WHOLE_GROUP_ROWS.key: whole_group_rows}):
            assert_rows(
                trim_to_fences(make_keyed_table(spark, **groups), "key", "v"), expected
            )


def test_outlier_detection_skips_small_and_zero_mad_groups(spark, any_scale):
    df = make_keyed_table(
        spark, a=[-6, 2, 3, 4, 5, 6, 7, 15], flat=[1] * 7 + [99], few=[1, 2, 3, 99]
    )
    assert_rows(outliers_by_key(df, "key", "v"), [("a", 15, 4, 2)])


def test_hot_key_medians_do_not_rescan_other_keys(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(10_000, numPartitions=2).selectExpr(
        "if(id < 2000, 0, id) AS key", "if(id = 0, 1e6, id) AS v"
    )
    with configured(spark, {settings.WHOLE_GROUP_ROWS.key: 100}):
        assert_rows(
            outliers_by_key(df.mapInArrow(count_rows, df.schema), "key", "v"),
            [(0, 1e6, 1000, 500)],
        )
    assert rows_read.value <= 4 * 10_000


def test_outlier_detection_handles_nulls_special_values_and_duplicate_ids(
    spark, any_scale
):
    rng = random.Random(7)
    groups = {
        "hot": [
            *(rng.gauss(0, 1) for _ in range(900)),
            -0.0,
            0.0,
            50.0,
            50.0,
            -1e308,
            None,
            NAN,
            INF,
            -INF,
        ],
        "flat": [3.0] * 500 + [99.0],
        "small": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 99.0, None],
        "few finite": [NAN] * 300 + [1.0, 2.0, 3.0, 99.0],
        None: [*map(float, range(300)), 1e9],
    }
    rows = [
        (rng.choice([None, 1, 2]), key, value)
        for key, values in groups.items()
        for value in values
    ]
    expected = []
    for key in ("hot", "small"):
        finite_rows = [
            row
            for row in rows
            if row[1] == key and row[2] is not None and math.isfinite(row[2])
        ]
        median = median_low(row[2] for row in finite_rows)
        mad = median_low(abs(row[2] - median) for row in finite_rows)
        expected += [
            (*row, median, mad) for row in finite_rows if abs(row[2] - median) > 5 * mad
        ]
    schema = "id bigint, key string, v double"
    assert_rows(
        outliers_by_key(table(spark, schema, rows), "key", "v", keep="id"), expected
    )
    assert_rows(outliers_by_key(table(spark, schema, []), "key", "v", keep="id"), [])


def test_means_of_huge_values_do_not_overflow(spark, any_scale):
    values = [1e306 * step for step in range(1, 161)]
    assert equal_depth_bins(
        column(spark, values), bins=1
    ).first().mean == pytest.approx(80.5e306)


def test_fewer_values_than_bins(spark, any_scale):
    bins = equal_depth_bins(column(spark, [5, 5, 5, 5, 5, 8]))
    assert_rows(
        bins.select("bin", "n", "mean"),
        [(2, 1, 5), (4, 1, 5), (5, 1, 5), (7, 1, 5), (9, 1, 5), (10, 1, 8)],
    )


def test_median_confidence_intervals(spark):
    intervals = median_intervals(
        make_keyed_table(spark, a=range(1, 101), few=[1, 2, 3]), "key", "v"
    )
    assert_rows(intervals, [("a", 100, 40, 50, 61), ("few", 3, None, 2, None)])


def test_kruskal_wallis_on_fully_separated_groups(spark):
    df = make_keyed_table(spark, a=[1, 2, 3], b=[4, 5, 6], c=[7, 8, 900])
    assert_rows(kruskal_wallis_tests(df, "key"), [("v", 3, 9, 7.2, 0.9)])
