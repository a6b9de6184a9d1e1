"""Tests against hand-calculated expected results."""

import math
from datetime import date

from nthwise.ml.bayes import BayesCounts
from nthwise.ml.evaluation import (
    backtest_by_day,
    class_auc,
    confidence_tiles,
    cross_validate,
)
from nthwise.ml.explanation import explain_predictions
from nthwise.operators.percentiles import rollup_summary
from nthwise.operators.standings import (
    distribution_drift,
    map_to_pooled,
    overall_ranking,
    rank_correlations,
)
from tests.helpers import assert_rows, table

EXAMPLES_SCHEMA = "id long, label double, active array<int>"
# The single feature is active with probability 3/4 in class 0 and 1/4 in class 1. The priors are equal.
BALANCED = [(0, 0, [0]), (1, 0, [0]), (2, 1, []), (3, 1, [])]


def test_rank_correlation(spark):
    # The ranks are 1, 2, 3, 4 and 1.5, 1.5, 4, 3. Centered, their sum of products is 3.5 and sums of squares 5 and 4.5.
    df = table(
        spark,
        "id long, a double, b double",
        [(1, 1, 7), (2, 2, 7), (3, 3, 90), (4, 40, 8), (5, None, 0)],
    )
    result = rank_correlations(df, "id", ["a", "b"]).select(
        "col_a", "col_b", "n", "rho"
    )
    assert_rows(result, [("a", "b", 4, 3.5 / math.sqrt(5 * 4.5))])


def test_distribution_drift(spark):
    # At value 2, the empirical CDF is 0.5 for the first week and 0 for the second.
    first_week = date(2025, 1, 6)
    second_week = date(2025, 1, 13)
    rows = [("s", first_week, v) for v in (1, 2, 3, 4)] + [
        ("s", second_week, v) for v in (3, 3, 5)
    ]
    result = distribution_drift(
        table(spark, "key string, week date, v double", rows), "key", "week", "v"
    )
    assert_rows(result, [("s", second_week, 4, 3, 0.5)])


def test_quantile_mapping(spark):
    # In the pooled values 1, 2, 10, 20, 30, key a's quantiles (1/2, 1) map to ranks 3 and 5,
    # and key b's (1/3, 2/3, 1) to ranks 2, 4 and 5.
    df = table(
        spark,
        "key string, v double",
        [("a", 1), ("a", 2), ("b", 10), ("b", 20), ("b", 30)],
    )
    expected = [("a", 1, 10), ("a", 2, 30), ("b", 10, 2), ("b", 20, 20), ("b", 30, 30)]
    assert_rows(map_to_pooled(df, "key", "v"), expected)


def test_overall_ranking(spark):
    # The ranks are 1, 2, 2, 4 by column a and 2, 1, 4, 3 by column b.
    df = table(
        spark,
        "id long, a double, b double",
        [(1, 9, 5), (2, 8, 6), (3, 8, 1), (4, 0, 2)],
    )
    assert_rows(
        overall_ranking(df, "id", ["a", "b"]),
        [(1, 3, 1), (2, 3, 1), (3, 6, 3), (4, 7, 4)],
    )


def test_rollup_median_is_not_median_of_medians(spark):
    rows = [("x", 1, 1), ("x", 2, 5), ("x", 2, 6), ("x", 2, 7), ("y", None, 9)]
    result = rollup_summary(
        table(spark, "site string, kind int, v double", rows),
        ["site", "kind"],
        "v",
        {"median": 50},
    )
    by_kind = [
        ("kind", "x", 1, 1, 1),
        ("kind", "x", 2, 3, 6),
        ("kind", "y", None, 1, 9),
    ]
    assert_rows(
        result,
        [
            *by_kind,
            ("site", "x", None, 4, 5),
            ("site", "y", None, 1, 9),
            ("all", None, None, 5, 6),
        ],
    )


def test_auc_and_confidence(spark):
    # For each class, two of the four positive-negative pairs are ranked correctly and two are tied.
    model = BayesCounts.fit(table(spark, EXAMPLES_SCHEMA, BALANCED), 1)
    test_df = table(
        spark, EXAMPLES_SCHEMA, [(0, 0, [0]), (1, 0, []), (2, 1, []), (3, 1, [])]
    )
    assert_rows(class_auc(test_df, model), [(0, 2, 2, 0.75), (1, 2, 2, 0.75)])
    assert_rows(
        confidence_tiles(test_df, "id", model, tiles=2),
        [(1, 2, 1, 0.75), (2, 2, 2, 0.75)],
    )


def test_cross_validation(spark):
    # The feature indicates class 0 in fold 0 and class 1 in fold 1, so every held-out row is misclassified.
    examples = table(
        spark, EXAMPLES_SCHEMA, [(0, 0, [0]), (2, 1, []), (1, 1, [0]), (3, 0, [])]
    )
    assert_rows(
        cross_validate(examples, "id", 1, folds=2),
        [(0, 0, 1, 1), (0, 1, 0, 1), (1, 0, 1, 1), (1, 1, 0, 1)],
    )


def test_backtest(spark):
    # The second day is scored by a model trained only on class 0. On the third, an inactive feature scores
    # 2 * 1/4 for class 0 and 1 * 2/3 for class 1.
    days = [date(2025, 1, day) for day in (6, 7, 7, 9)]
    examples = table(
        spark,
        f"{EXAMPLES_SCHEMA}, day date",
        [(*row, day) for row, day in zip(BALANCED, days, strict=True)],
    )
    assert_rows(
        backtest_by_day(examples, "day", 1), [(days[1], 1, 2, 1), (days[3], 3, 1, 1)]
    )


def test_explanations(spark, any_scale):
    # Features 0 to 3 are active with probabilities 3/4, 1/2, 1/4, 1/4 in class 0 and 1/4, 1/4, 1/2, 1/4 in class 1.
    model = BayesCounts.fit(
        table(
            spark,
            EXAMPLES_SCHEMA,
            [(0, 0, [0, 1]), (1, 0, [0]), (2, 1, [2]), (3, 1, [])],
        ),
        4,
    )
    test_df = table(
        spark,
        EXAMPLES_SCHEMA,
        [(7, None, [0, 1, 2, 3]), (8, None, [2]), (8, None, [2])],
    )
    expected = [(7, 0, 1, 0, math.log(3)), *[(8, 1, 0, 0, math.log(3))] * 2]
    assert_rows(explain_predictions(test_df, "id", model), expected)
