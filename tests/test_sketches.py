"""Tests that estimates stay within their error bounds on tables large enough for the sketches to discard values."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nthwise.jobs import estimates
from nthwise.jobs.inputs import ATTRIBUTES
from nthwise.operators.sketches import sketch_by_key
from tests.helpers import collect_sorted_rows


@pytest.fixture(params=["large", "hostile"])
def data_dir(request, data_root, hostile_dir):
    return data_root / "sf0.1" if request.param == "large" else hostile_dir


def attribute_values(data_dir):
    animals = pq.read_table(data_dir / "animals.parquet")
    return {name: animals[name].drop_null().to_numpy() + 0.0 for name in ATTRIBUTES}


def finite_readings(data_dir):
    readings = pq.read_table(data_dir / "readings.parquet").to_pandas(
        integer_object_nulls=True
    )
    return readings[np.isfinite(readings["value"])]


def assert_near_rank(estimate, n, values, percent, accuracy):
    assert n == len(values)
    sorted_values = np.sort(values)
    rank = -(-percent * n // 100)
    max_error = math.ceil(n / accuracy)
    assert (
        sorted_values[max(1, rank - max_error) - 1]
        <= estimate
        <= sorted_values[min(n, rank + max_error) - 1]
    )


def test_column_percentiles(spark, data_dir):
    finite_values = {
        name: values[np.isfinite(values)]
        for name, values in attribute_values(data_dir).items()
    }
    result = collect_sorted_rows(
        estimates.approx_column_percentiles(spark, str(data_dir))
    )
    assert len(result) == 7 * sum(len(values) > 0 for values in finite_values.values())
    for name, percent, n, value in result:
        assert_near_rank(value, n, finite_values[name], percent, 1000)


def test_key_medians(spark, data_dir):
    values_by_animal = (
        finite_readings(data_dir).groupby("animal_id")["value"].agg(list).to_dict()
    )
    result = collect_sorted_rows(estimates.approx_key_medians(spark, str(data_dir)))
    assert len(result) == len(values_by_animal)
    for animal_id, n, median in result:
        assert_near_rank(median, n, values_by_animal[animal_id], 50, 200)


def test_weekly_percentiles_from_daily_sketches(spark, data_dir):
    readings = finite_readings(data_dir).dropna(subset=["station", "measured_at"])
    week_starts = (
        readings["measured_at"]
        - pd.to_timedelta(readings["measured_at"].dt.weekday, "D")
    ).dt.date
    values_by_week = readings.groupby(week_starts)["value"].agg(list).to_dict()
    result = collect_sorted_rows(
        estimates.approx_merged_percentiles(spark, str(data_dir))
    )
    assert len(result) == 3 * len(values_by_week)
    for week_start, percent, n, value in result:
        assert_near_rank(value, n, values_by_week[week_start], percent, 100)


def test_sketch_size_is_bounded(spark):
    assert (
        sketch_by_key(spark.range(2_000_000), [], "id")
        .select(F.length("sketch"))
        .first()[0]
        < 30_000
    )


def test_distinct_values(spark, data_dir):
    values_by_column = attribute_values(data_dir)
    result = collect_sorted_rows(estimates.approx_distinct_values(spark, str(data_dir)))
    assert len(result) == len(values_by_column)
    for name, n, estimate in result:
        distinct_count = len(np.unique(values_by_column[name]))
        assert n == len(values_by_column[name])
        assert abs(estimate - distinct_count) <= 0.02 * distinct_count


def test_frequent_values(spark, data_dir):
    result = collect_sorted_rows(estimates.approx_frequent_values(spark, str(data_dir)))
    for name, values in attribute_values(data_dir).items():
        counts = {
            repr(float(value)): count
            for value, count in zip(*np.unique(values, return_counts=True))
        }
        estimated_counts = {
            repr(value): estimate
            for column, value, _, estimate in result
            if column == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * len(values)
        } <= set(estimated_counts)
        for value, estimate in estimated_counts.items():
            assert counts[value] >= 0.005 * len(values)
            assert abs(estimate - counts[value]) <= 0.0025 * len(values)
