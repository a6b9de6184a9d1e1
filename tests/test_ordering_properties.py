"""Property-based tests that ordering operators match a Python sort regardless of group slicing and partitioning."""

from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from nthwise import rank_statistics, rank_statistics_by_key, settings
from nthwise.operators.cells import keyed_values
from nthwise.operators.ordering import sorted_positions, values_at, with_rank_counts
from tests.helpers import INF, NAN, assert_rows, configured, ranking_columns_by, table

VALUES = st.one_of(
    st.sampled_from([0.0, -0.0, 1.0, NAN, INF, -INF, None]),
    st.integers(-5, 5).map(float),
    st.floats(),
)
ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "", None]), VALUES),
    min_size=25,
    max_size=120,
)
FAST_SETTINGS = hypothesis_settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def sort_key(value):
    return (True, 0.0) if value != value else (False, value)


def sorted_groups(rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(values, key=sort_key) for key, values in groups.items()}


def sliced(spark, max_slices):
    return configured(
        spark, {settings.WHOLE_GROUP_ROWS.key: 1, settings.MAX_SLICES.key: max_slices}
    )


def make_pairs(spark, rows):
    return keyed_values(
        table(spark, "key string, v double", rows).repartition(3), [], "v", keep="key"
    )


@FAST_SETTINGS
@given(
    ROWS,
    st.lists(st.integers(1, 70), max_size=30),
    st.booleans(),
    st.integers(2, 40),
    st.integers(1, 5),
)
@example(
    [("hot", float(value % 17)) for value in range(90)], list(range(1, 92)), True, 9, 2
)
def test_rank_statistics(spark, rows, ranks, descending, max_slices, num_partitions):
    expected = [
        (key, rank, values[-rank] if descending else values[rank - 1])
        for key, values in sorted_groups(rows).items()
        for rank in set(ranks)
        if key is not None and rank <= len(values)
    ]
    df = table(spark, "key string, v double", rows)
    with sliced(spark, max_slices):
        result_df = rank_statistics_by_key(
            df, "key", "v", ranks, descending=descending, num_partitions=num_partitions
        )
        assert_rows(result_df, expected)


@FAST_SETTINGS
@given(ROWS, st.integers(2, 40))
def test_sorted_positions_and_value_lookup(spark, rows, max_slices):
    expected = [
        (key, *entry)
        for key, values in sorted_groups(rows).items()
        for entry in enumerate(values, 1)
    ]
    requested_rows = [row for row in expected[::2] if row[0] is not None]
    lookup_df = table(
        spark, "key string, position long", [row[:2] for row in requested_rows * 2]
    )
    with sliced(spark, max_slices):
        assert_rows(sorted_positions(make_pairs(spark, rows), ["key"]), expected)
        assert_rows(
            values_at(make_pairs(spark, rows), ["key"], lookup_df), requested_rows
        )


@FAST_SETTINGS
@given(ROWS, st.integers(2, 40))
def test_rank_counts(spark, rows, max_slices):
    expected = []
    for key, values in sorted_groups(rows).items():
        sort_keys = [sort_key(value) for value in values]
        expected += [
            (key, value, sort_keys.index(k), sort_keys.count(k), len(sort_keys))
            for value, k in zip(values, sort_keys)
        ]
    with sliced(spark, max_slices):
        assert_rows(with_rank_counts(make_pairs(spark, rows), ["key"]), expected)


@pytest.mark.parametrize("plan", ["counted", "sliced"])
@FAST_SETTINGS
@given(
    st.lists(VALUES, min_size=10, max_size=60),
    st.sets(st.integers(1, 40), min_size=1, max_size=8),
)
def test_column_rank_statistics_with_spans(spark, plan, raw_values, ranks):
    values = sorted((value for value in raw_values if value is not None), key=sort_key)
    sort_keys = list(map(sort_key, values))
    expected = []
    for rank in ranks & set(range(1, len(values) + 1)):
        offset = sort_keys.index(sort_keys[rank - 1])
        expected.append(
            (
                0,
                "v",
                rank,
                values[rank - 1],
                offset + 1,
                offset + sort_keys.count(sort_keys[rank - 1]),
            )
        )
    with ranking_columns_by(spark, plan):
        assert_rows(
            rank_statistics(
                table(spark, "v double", zip(raw_values)), ranks, with_spans=True
            ),
            expected,
        )
