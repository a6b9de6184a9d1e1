import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nthwise.operators.cells import unpivot_cells, unreadable_cells
from nthwise.sources.exports import (
    read_sorted,
    sort_rows,
    write_key_shards,
    write_sorted,
)
from nthwise.sources.lines import load_lines
from nthwise.sources.tables import read_declared
from tests.helpers import assert_rows, configured, collect_sorted_rows, table

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxRecordsPerFile": 300,
}


def read_in_filename_order(directory):
    files = sorted(directory.glob("*.parquet"))
    return len(files), [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


@pytest.fixture
def pairs(spark):
    key = F.when(F.col("id") % 2 == 0, 13).otherwise(F.col("id") % 41 - 20)
    return spark.range(4000, numPartitions=4).select(
        key.alias("key"), (F.col("id") % 7 / 2).alias("value")
    )


def test_declared_schema_keeps_dates_as_strings(spark, tmp_path):
    dates = ["5/20/2015", "2/30/2015", "", None]
    pq.write_table(
        pa.table({"extra": [1, 2, 3, 4], "applied": dates}), tmp_path / "forms.parquet"
    )
    forms = read_declared(spark, str(tmp_path), "applied string, referee string")
    assert_rows(forms, [(date, None) for date in dates])
    with pytest.raises(
        TypeError, match="'APPLIED' is declared date but stored as string"
    ):
        read_declared(spark, str(tmp_path), "APPLIED date")


def test_table_without_files_has_declared_schema(spark, tmp_path):
    empty_df = read_declared(spark, str(tmp_path), "applied string")
    assert (
        empty_df.schema == StructType.fromDDL("applied string") and empty_df.isEmpty()
    )


def test_lines_are_loaded_or_quarantined_unchanged(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = table(
        spark,
        "id int, line string",
        enumerate([" 7 , 1e3\r", "key,value", None, "1,2,3"]),
    )
    assert load_lines(lines, "line", str(tmp_path / "lines")).count() == 4
    assert collect_sorted_rows(pq.read_table(tmp_path / "lines" / "accepted=true")) == [
        (0, 7, 1000.0, None)
    ]
    quarantined = pq.read_table(
        tmp_path / "lines" / "accepted=false", columns=["id", "line"]
    )
    assert collect_sorted_rows(quarantined) == [
        (1, "key,value"),
        (2, None),
        (3, "1,2,3"),
    ]


def test_unparseable_cells_are_reported_by_id_and_column(spark):
    forms = table(
        spark,
        "id int, size int, distance string",
        [(1, 2, "3"), (2, 2, "3 km"), (3, 2, None), (4, 2, "")],
    )
    invalid_cells = unreadable_cells(forms, ["size", "distance"], keep="id")
    assert_rows(invalid_cells, [(2, 2, "distance", "3 km"), (4, 2, "distance", "")])


def test_floats_convert_to_shortest_decimal_at_all_magnitudes(spark):
    random_bits = np.random.default_rng(3).integers(
        0, 0x7F800000, 30_000, dtype=np.uint32
    )
    powers_of_two = np.arange(1, 255, dtype=np.uint32) << 23
    subnormals = np.arange(100, dtype=np.uint32)
    floats = np.concatenate(
        [random_bits, random_bits & 0xFFFFF000, powers_of_two, subnormals]
    ).view(np.float32)
    df = spark.createDataFrame(
        pa.table({"cell": -floats, "shortest": -floats.astype(str).astype(float)})
    )
    assert_rows(
        unpivot_cells(df, ["cell"], keep="shortest", keep_nulls=True).filter(
            "NOT value <=> shortest"
        ),
        [],
    )


def test_sort_rows_orders_globally_across_partitions(pairs):
    sorted_df = sort_rows(pairs, ["key", "value"], num_partitions=5)
    assert (
        sorted_df.rdd.getNumPartitions() == 5
        and sorted_df.collect() == collect_sorted_rows(pairs)
    )


def test_write_sorted_orders_globally_across_files(spark, pairs, tmp_path):
    with configured(spark, MANY_FILES_CONF):
        write_sorted(pairs, str(tmp_path / "out"), ["key", "value"])
    file_count, rows = read_in_filename_order(tmp_path / "out")
    assert file_count > 8 and rows == collect_sorted_rows(pairs)
    assert_rows(
        read_sorted(spark, str(tmp_path / "out")),
        [(position, *row) for position, row in enumerate(rows, 1)],
    )


def test_each_shard_is_sorted_across_files(spark, pairs, tmp_path):
    with configured(spark, MANY_FILES_CONF):
        write_key_shards(pairs, str(tmp_path / "out"), "key", ["value"], shards=3)
    for shard in range(3):
        file_count, rows = read_in_filename_order(tmp_path / "out" / f"shard={shard}")
        assert file_count > 1 and rows == [
            row for row in collect_sorted_rows(pairs) if abs(row[0]) % 3 == shard
        ]


def test_exports_reject_invalid_shard_counts_and_existing_paths(pairs, tmp_path):
    with pytest.raises(ValueError, match="shards"):
        write_key_shards(pairs, str(tmp_path / "out"), "key", ["value"], shards=0)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_sorted(pairs, str(tmp_path), ["key"])
