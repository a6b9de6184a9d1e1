"""Helpers for building small test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from nthwise import settings
from nthwise.operators import column_ranks
from nthwise.sources.files import Location

NAN, INF = math.nan, math.inf

# Floating-point results, compared with a tolerance. Other numbers are input values or counts and must match exactly.
COMPUTED_COLUMNS = {
    *(
        "score",
        "log_prior",
        "log_likelihood",
        "log_absent",
        "weight",
        "absent_sum",
        "intercept",
        "pull",
        "ratio",
    ),
    *(
        "mean",
        "trimmed_mean",
        "winsorized_mean",
        "mean_confidence",
        "rho",
        "auc",
        "distance",
        "h_statistic",
        "effect",
    ),
    *("impurity", "margin", "tau"),
}


def table(spark, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def column(spark, values, data_type: str = "double") -> DataFrame:
    return table(spark, f"v {data_type}", [(value,) for value in values])


@contextmanager
def configured(spark, options: dict):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def ranking_columns_by(spark, plan: str):
    """Force the ``counted`` or ``sliced`` plan for a wide table with few rows, or keep the default ``whole`` plan."""
    overrides = {} if plan == "whole" else {settings.WHOLE_GROUP_ROWS.key: 1}
    with configured(spark, overrides), patch.object(
        column_ranks, "_MOST_UNSEEN", 1 if plan == "counted" else -1
    ):
        yield


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its file scans output, before row-level filtering."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def stopping_before_commit(version: int | None = None):
    """Inject a failure after all of a transaction's data is written but before it is committed."""
    return _fail_on_publish(version, after=False)


def stopping_after_commit(version: int | None = None):
    """Inject a failure immediately after a transaction is committed."""
    return _fail_on_publish(version, after=True)


def _fail_on_publish(version: int | None, after: bool):
    original_publish = Location.publish_as

    def publish_with_failure(source, target):
        should_fail = target.path.endswith(
            ".json" if version is None else f"{version:010d}.json"
        )
        if after or not should_fail:
            original_publish(source, target)
        if should_fail:
            raise InterruptedError("stopped for the test")

    return patch.object(Location, "publish_as", publish_with_failure)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *[[_plain(cell) for cell in col.to_pylist()] for col in arrow_table.columns]
    )
    return sorted(rows, key=_cell_sort_key)


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    if isinstance(expected, pa.Table):
        assert (
            result.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
        expected = collect_sorted_rows(expected)
    computed = [name in COMPUTED_COLUMNS for name in result.columns]

    def exact_cells_first(row):
        return _cell_sort_key(
            [
                cell
                for _, cell in sorted(
                    zip(computed, row, strict=True), key=lambda pair: pair[0]
                )
            ]
        )

    actual = sorted(collect_sorted_rows(result), key=exact_cells_first)
    expected = sorted(expected, key=exact_cells_first)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_cells_equal, actual_row, expected_row, computed)
        ), f"{result.columns}: {actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _plain(cell):
    return cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell


def _cell_sort_key(cell):
    if isinstance(cell, (list, tuple)):
        return (1, [_cell_sort_key(item) for item in cell])
    if cell is None:
        return (0,)
    return (2,) if cell != cell else (1, cell)


def _cells_equal(got, wanted, computed: bool) -> bool:
    if computed and isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return _cell_sort_key(got) == _cell_sort_key(wanted)
