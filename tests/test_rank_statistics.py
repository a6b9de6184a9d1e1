from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nthwise import rank_lists, rank_statistics, rank_statistics_by_key
from nthwise.operators.histograms import histograms_by_key, locate_in_histograms
from nthwise.operators.percentiles import column_percentiles, percentiles_by_key
from nthwise.operators.ranks import leaderboards
from nthwise.operators.requests import invalid_requests
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    column,
    ranking_columns_by,
    collect_sorted_rows,
    table,
)

PANDAS = [
    ("Mama", 15.0, 0.25, 2467.0, 0.0),
    ("Papa", 2.0, 1000.0, 35.4, 0.0),
    ("Baby", 10.0, 2.0, 50.0, 0.0),
    ("Toy", 3.0, 8.5, 0.2, 98.0),
]


@pytest.fixture
def unreadable(spark):
    """A DataFrame that raises an error as soon as a row is read."""
    return (
        spark.range(1)
        .select("id", F.col("id").cast("double").alias("v"))
        .where(F.raise_error("read").isNull())
    )


@pytest.mark.parametrize("plan", ["whole", "counted", "sliced"])
def test_second_and_fourth_smallest_per_numeric_column(spark, plan):
    df = table(spark, "name string, a double, b double, c double, d double", PANDAS)
    with ranking_columns_by(spark, plan):
        result = rank_statistics(df, [4, 2])
    assert_rows(
        rank_lists(result, "col_index"),
        [
            (1, [2, 4], [3.0, 15.0]),
            (2, [2, 4], [2.0, 1000.0]),
            (3, [2, 4], [35.4, 2467.0]),
            (4, [2, 4], [0.0, 98.0]),
        ],
    )


def test_top_three_values_per_key(spark):
    df = table(
        spark,
        "key int, v double",
        [(key, row[key]) for row in PANDAS for key in range(1, 5)],
    )
    top_values = rank_lists(
        rank_statistics_by_key(df, "key", "v", [1, 2, 3], descending=True), "key"
    )
    assert_rows(
        top_values.select("key", "rank_values"),
        [
            (1, [15.0, 10.0, 3.0]),
            (2, [1000.0, 8.5, 2.0]),
            (3, [2467.0, 50.0, 35.4]),
            (4, [98.0, 0.0, 0.0]),
        ],
    )


@pytest.mark.parametrize(
    ("data_type", "values", "ranks", "expected"),
    [
        pytest.param(
            "double",
            [5, 5, 5, 9],
            [1, 3, 4],
            [(1, 5), (3, 5), (4, 9)],
            id="repeats take positions",
        ),
        pytest.param(
            "double", [1, 2], [2, 3, 2**70], [(2, 2)], id="ranks beyond the size"
        ),
        pytest.param("double", [1, 2], [], [], id="no ranks"),
        pytest.param(
            "double",
            [30, 10, 20],
            [3, 1, 3],
            [(1, 10), (3, 30)],
            id="unsorted and repeated ranks",
        ),
        pytest.param("double", [], [1], [], id="no rows"),
        pytest.param("double", [None, 2, 1], [1, 3], [(1, 1)], id="nulls"),
        pytest.param(
            "double",
            [NAN, INF, -INF, 0],
            [1, 3, 4],
            [(1, -INF), (3, INF), (4, NAN)],
            id="special values",
        ),
        pytest.param("string", ["10", "9"], [1], [(1, 9)], id="text ranks as numbers"),
        pytest.param("float", [0.1], [1], [(1, 0.1)], id="floats read as they print"),
        pytest.param("decimal(5,2)", [Decimal("0.10")], [1], [(1, 0.1)], id="decimals"),
    ],
)
def test_edge_cases(spark, data_type, values, ranks, expected):
    assert_rows(
        rank_statistics(column(spark, values, data_type), ranks, ["v"]).select(
            "rank", "value"
        ),
        expected,
    )


def test_normalizes_negative_zero(spark, any_scale):
    result = rank_statistics(column(spark, [-0.0] * 9 + [0.0]), [1], with_spans=True)
    assert repr(collect_sorted_rows(result)) == "[(0, 'v', 1, 0.0, 1, 10)]"


def test_descending_spans_start_at_largest_value(spark, any_scale):
    result = rank_statistics(
        column(spark, [1, 7, 7, 7, NAN, 2]), [1, 3, 6], descending=True, with_spans=True
    )
    assert_rows(
        result.drop("col_index", "col_name"),
        [(1, NAN, 1, 1), (3, 7, 2, 4), (6, 1, 6, 6)],
    )


def test_selects_columns_by_arbitrary_name_or_position(spark):
    df = table(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)]).toDF(
        "x.y`", "value", "twice", "twice"
    )
    result = rank_statistics(df, [1], ["x.y`", "value", 3])
    assert_rows(result, [(0, "x.y`", 1, 1), (1, "value", 1, 2), (3, "twice", 1, 4)])


def test_supports_arbitrary_key_column_names(spark, any_scale):
    rows = [("a", 1, float(value)) for value in range(9)]
    df = table(spark, "a string, b int, v double", rows).toDF("n", "x.y", "my value")
    result = rank_statistics_by_key(df, ["n", "x.y"], "my value", [2, 1000])
    assert result.columns == ["n", "x.y", "rank", "value"]
    assert_rows(result, [("a", 1, 2, 1.0)])


@pytest.mark.parametrize("rank", [0, -1, 1.5, None, True])
def test_rejects_invalid_ranks_before_reading(unreadable, rank):
    with pytest.raises(ValueError, match="rank"):
        rank_statistics(unreadable, [1, rank])
    with pytest.raises(ValueError, match="rank"):
        rank_statistics_by_key(unreadable, "id", "v", [1, rank])


def test_rejects_invalid_arguments_and_column_types_before_reading(unreadable):
    with pytest.raises(ValueError, match="num_partitions"):
        rank_statistics(unreadable, [1], num_partitions=0)
    with pytest.raises(TypeError, match="neither numeric nor text"):
        rank_statistics(unreadable.withColumn("flag", F.lit(True)), [1], ["v", "flag"])
    with pytest.raises(ValueError, match="columns named"):
        rank_statistics(unreadable, [1], ["absent"])
    with pytest.raises(ValueError, match="percents"):
        column_percentiles(unreadable, [101])
    with pytest.raises(ValueError, match="places"):
        leaderboards(unreadable, [], "id", ["v"], places=0)


def test_non_numeric_strings_raise_unless_skipped(spark):
    df = column(spark, ["1", "x"], "string")
    with pytest.raises(PySparkException, match="not a number: x"):
        rank_statistics(df, [1], ["v"]).collect()
    assert_rows(rank_statistics(df, [1, 2], ["v"], bad_text="skip"), [(0, "v", 1, 1.0)])


def test_weighted_ranks_and_histogram(spark, any_scale):
    weighted_df = table(
        spark,
        "v double, copies long",
        [(1.0, 3), (2.0, 1), (5.0, 2), (9.0, 4), (0.0, 0), (0.0, -1)],
    )
    ranks = [3, 4, 5, 10, 11]
    assert_rows(
        rank_statistics_by_key(weighted_df, [], "v", ranks, weight="copies"),
        [(3, 1), (4, 2), (5, 5), (10, 9)],
    )
    histogram = histograms_by_key(weighted_df, [], "v", [3.0], weight="copies")
    assert_rows(histogram, [(0, 4, 0), (1, 6, 4)])
    assert_rows(
        locate_in_histograms(histogram, ranks),
        [(0, 3, 3), (0, 4, 4), (1, 5, 1), (1, 10, 6)],
    )


def test_ranks_and_percentiles_support_int64_max(spark, any_scale):
    total = 2**63 - 1
    below_p99 = -(-99 * total // 100) - 1
    weighted_df = table(
        spark,
        "v double, copies long",
        [(1.0, below_p99), (2.0, 1), (3.0, total - below_p99 - 1)],
    )
    result = rank_statistics_by_key(
        weighted_df, [], "v", [below_p99, below_p99 + 1, total], weight="copies"
    )
    assert_rows(result, [(below_p99, 1.0), (below_p99 + 1, 2.0), (total, 3.0)])
    assert_rows(
        percentiles_by_key(weighted_df, [], "v", [99], weight="copies"),
        [(99, total, below_p99 + 1, 2.0)],
    )


def test_total_weight_overflow_raises(spark):
    weighted_df = table(spark, "v double, copies long", [(1.0, 2**62), (9.0, 2**62)])
    with pytest.raises(PySparkException, match="OVERFLOW"):
        rank_statistics_by_key(weighted_df, [], "v", [1], weight="copies").collect()
    with pytest.raises(PySparkException, match="OVERFLOW"):
        histograms_by_key(weighted_df, [], "v", [3.0], weight="copies").collect()


def test_percentile_p_of_100_values_is_pth_value(spark, any_scale):
    result = column_percentiles(column(spark, range(1, 101)), range(1, 101))
    assert_rows(result, [("v", percent, 100, percent) for percent in range(1, 101)])


def test_invalid_requests_are_reported_with_a_reason(spark):
    requests = table(
        spark,
        "request_id long, ranks array<long>",
        enumerate([None, [1, None], [2, 0], [], [1]]),
    )
    assert_rows(
        invalid_requests(requests),
        [(0, "no_list"), (1, "null_rank"), (2, "rank_below_one")],
    )
