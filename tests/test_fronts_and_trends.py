"""Test Pareto fronts and trends against brute-force pairwise comparisons."""

import math
import random
from itertools import combinations

import pytest

from nthwise.operators.fronts import pareto_fronts
from nthwise.operators.trends import trends_by_key
from tests.helpers import INF, NAN, assert_rows, configured, table


def reference_pareto_fronts(rows: list[tuple], num_fronts: int) -> list[tuple]:
    def dominates(left: tuple, right: tuple) -> bool:
        return left[1:] != right[1:] and all(
            a >= b for a, b in zip(left[1:], right[1:])
        )

    results = []
    for front in range(1, num_fronts + 1):
        non_dominated = [
            row for row in rows if not any(dominates(other, row) for other in rows)
        ]
        results += [(row[0], front, *row[1:]) for row in non_dominated]
        rows = [row for row in rows if row not in non_dominated]
    return results


def test_pareto_fronts_keep_ties_and_exclude_null_and_non_finite_values(spark):
    rows = [(1, 3.0, 0.0), (2, 3.0, -0.0), (3, 1.0, 5.0), (4, 1.0, 4.0), (5, 0.0, 4.0)]
    rows += [(6, INF, 9.0), (7, 9.0, NAN), (8, None, 9.0)]
    fronts_df = pareto_fronts(
        table(spark, "id int, `a.b` double, value double", rows),
        ["a.b", "value"],
        2,
        keep="id",
    )
    assert_rows(
        fronts_df,
        [(1, 1, 3.0, 0.0), (2, 1, 3.0, 0.0), (3, 1, 1.0, 5.0), (4, 2, 1.0, 4.0)],
    )


def test_pareto_fronts_spanning_multiple_blocks_match_reference(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 4), rng.randint(0, 3)) for _ in range(600)]
    rows = [
        (key, a, b, rng.randint(0, 5) - 9 * (a + b)) for key, (a, b) in enumerate(pairs)
    ]
    anticorrelated_df = table(spark, "id int, a int, b int, c int", rows).repartition(2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_rows(
            pareto_fronts(
                anticorrelated_df, ["a", "b", "c"], 3, keep="id", block_points=20
            ),
            reference_pareto_fronts(rows, 3),
        )


def test_trends_match_known_values(spark):
    rows = [
        ("up", 1, 1.0),
        ("up", 2, 3.0),
        ("up", 3, 2.0),
        ("up", 4, 9e99),
        ("up", None, 0.0),
        ("up", 5, NAN),
    ]
    rows += [
        ("flat", 1, 0.0),
        ("flat", 2, -0.0),
        ("once", 1, 1.0),
        (None, 1, 1.0),
        (None, 2, 2.0),
    ]
    trends_df = trends_by_key(
        table(spark, "`a.b` string, rank int, v double", rows), "a.b", "rank", "v"
    )
    assert_rows(trends_df, [("up", 4, 5, 1, 4 / 6), ("flat", 2, 0, 0, None)])


@pytest.mark.usefixtures("any_scale")
def test_trends_count_every_pair_once(spark):
    rng = random.Random(4)
    keys = [0] * 500 + [rng.randint(1, 30) for _ in range(200)]
    rows = [
        (
            key,
            *(rng.choice([7, rng.randint(0, 400), rng.randint(0, 400)]) for _ in "tv"),
        )
        for key in keys
    ]
    expected = []
    for key in set(keys):
        deltas = [
            (b[1] - a[1], b[2] - a[2])
            for a, b in combinations([row for row in rows if row[0] == key], 2)
        ]
        concordant = sum(dt * dv > 0 for dt, dv in deltas)
        discordant = sum(dt * dv < 0 for dt, dv in deltas)
        denom = math.sqrt(
            sum(dt != 0 for dt, _ in deltas) * sum(dv != 0 for _, dv in deltas)
        )
        if deltas:
            expected.append(
                (
                    key,
                    keys.count(key),
                    concordant,
                    discordant,
                    (concordant - discordant) / denom if denom else None,
                )
            )
    assert_rows(
        trends_by_key(table(spark, "k int, t int, v int", rows), "k", "t", "v"),
        expected,
    )


@pytest.mark.parametrize(
    ("keys", "n"), [(10_000, 4), (1, 80_000)], ids=["small_keys", "huge_key"]
)
def test_trends_task_count_scales_with_row_count(spark, keys, n):
    sc = spark.sparkContext
    job_group = f"trends of {keys} keys"
    rows_per_task = 500
    tied_values_df = spark.range(keys * n).selectExpr(
        f"id div {n} AS k", "id AS t", "id div 2 AS v"
    )
    num_pairs = n * (n - 1) // 2
    concordant = num_pairs - n // 2
    expected = [
        (key, n, concordant, 0, math.sqrt(concordant / num_pairs))
        for key in range(keys)
    ]
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(spark, {"spark.nthwise.trendTaskRows": rows_per_task}):
            assert_rows(trends_by_key(tied_values_df, "k", "t", "v"), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= keys * n / rows_per_task
    )
