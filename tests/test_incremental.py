from datetime import UTC, date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nthwise.incremental import CorrectedTable, CountStore, PeriodReport, periods
from nthwise.sources.store import TableStore
from tests.helpers import assert_rows, count_scanned_rows, stopping_before_commit, table

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def test_transaction_is_visible_to_readers_only_after_commit(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    with writer.transaction():
        writer.append("numbers", spark.range(3), F.lit(0))
        assert writer.read("numbers").count() == 3
        reader = TableStore(spark, str(tmp_path))
        assert "numbers" not in reader
    reader.refresh()
    assert reader.read("numbers").count() == 3


def test_rejects_conflicting_concurrent_commit(spark, tmp_path):
    slow_writer = TableStore(spark, str(tmp_path))
    fast_writer = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow_writer.transaction():
        slow_writer.append("numbers", spark.range(3), F.lit(0))
        with fast_writer.transaction():
            fast_writer.append("numbers", spark.range(5), F.lit(0))
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 5


def test_merges_rows_with_null_partition_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in (1, 2):
        with store.transaction():
            store.merge(
                "rows",
                table(spark, "day date, n int", [(None, i)]),
                F.col("day"),
                lambda df: df,
            )
    assert_rows(store.read("rows"), [(None, 1), (None, 2)])


def test_compacts_partition_after_many_appends(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(18):
        with store.transaction():
            store.append("numbers", spark.range(i, i + 1, numPartitions=1), F.lit(0))
    assert_rows(store.read("numbers"), [(i,) for i in range(18)])
    assert len(store.read("numbers").inputFiles()) == 2
    assert len(store.superseded_folders()) == 17


def test_counts_each_batch_exactly_once_after_interrupted_commit(spark, tmp_path):
    def open_count_store():
        return CountStore(TableStore(spark, str(tmp_path)), "key")

    def merge(rows):
        batch_df = table(spark, "upload long, key int, v double, copies long", rows)
        open_count_store().merge(batch_df, batch="upload", value="v", weight="copies")

    first_batch = [(1, 7, 0.0, 2), (1, 7, -0.0, 3)]
    second_batch = [(2, 7, 0.0, 2**40), (2, 7, 4.0, 1)]
    merge(first_batch)
    with stopping_before_commit(), pytest.raises(InterruptedError):
        merge(second_batch)
    assert_rows(open_count_store().counts(), [(7, 0.0, 5, 1)])
    merge(first_batch + second_batch)
    assert_rows(open_count_store().counts(), [(7, 0.0, 2**40 + 5, 2), (7, 4.0, 1, 1)])
    assert_rows(open_count_store().rank_statistics([2**40 + 6]), [(7, 2**40 + 6, 4.0)])


def test_applies_highest_fix_id_regardless_of_arrival_order(spark, tmp_path):
    def open_table():
        return CorrectedTable(TableStore(spark, str(tmp_path)), "id", "v")

    def make_corrections(*rows):
        return table(spark, "fix_id long, id long, v double", rows)

    original_df = table(
        spark, "id long, v double", [(1, 1.0), (1, 1.0), (2, 2.0), (3, None), (4, 4.0)]
    )
    open_table().insert(original_df)
    open_table().apply(
        make_corrections((10, 1, 1.5), (11, 2, None), (12, 3, 3.5), (13, 99, 9.0))
    )
    with stopping_before_commit(), pytest.raises(InterruptedError):
        open_table().apply(make_corrections((20, 4, 0.0)))
    open_table().apply(make_corrections((5, 1, -1.0), (6, 2, -2.0), (10, 1, 1.5)))
    open_table().insert(original_df)
    assert_rows(
        open_table().current(),
        [(1, 1.5, 10), (2, None, 11), (3, 3.5, 12), (4, 4.0, None)],
    )


def test_load_rewrites_only_day_partitions_with_new_rows(spark, tmp_path):
    def open_daily_report():
        store = TableStore(spark, str(tmp_path))
        return PeriodReport(
            store, id_column="id", period="day", value="v", percents={"median": 50}
        )

    def load_and_list_files(*rows):
        open_daily_report().load(table(spark, "id long, day date, v double", rows))
        return set(open_daily_report().report().inputFiles())

    files_before = load_and_list_files((1, MONDAY, 5.0), (2, TUESDAY, 7.0))
    late_rows = [(1, MONDAY, 5.0), (3, MONDAY, 1.0), (4, MONDAY, 2.0)]
    with stopping_before_commit(), pytest.raises(InterruptedError):
        load_and_list_files(*late_rows)
    files_after = load_and_list_files(*late_rows)
    assert [str(TUESDAY) in file for file in files_before & files_after] == [True]
    assert load_and_list_files(*late_rows) == files_after
    assert_rows(open_daily_report().report(), [(MONDAY, 3, 2.0), (TUESDAY, 1, 7.0)])


def row_counts_by_file(directory) -> dict:
    return {
        file: pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    }


def test_small_load_writes_only_changed_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=3)
    count_store = CountStore(store, "key")
    corrected_table = CorrectedTable(store, "id", "v")
    initial_df = spark.range(10_000).selectExpr(
        "id", "0 AS key", "double(id) AS v", "1 AS copies", "1 AS upload"
    )
    count_store.merge(initial_df, batch="upload", value="v", weight="copies")
    corrected_table.insert(initial_df)
    files_before = {
        name: row_counts_by_file(tmp_path / "data" / name)
        for name in ("counts", "current")
    }

    updates_df = initial_df.filter("id < 20")
    count_store.merge(
        updates_df.withColumn("upload", F.lit(2)),
        batch="upload",
        value="v",
        weight="copies",
    )
    corrected_table.apply(updates_df.selectExpr("id AS fix_id", "id", "-1.0D AS v"))
    for name, files in files_before.items():
        assert (
            len(files) == 3
            and sum(row_counts_by_file(tmp_path / "data" / name).values()) == 10_020
        )
    assert store.superseded_folders() == []
    assert_rows(
        count_store.counts().groupBy("n", "batches").count(), [(1, 1, 9980), (2, 2, 20)]
    )
    assert_rows(
        corrected_table.current().groupBy(F.col("v") < 0).count(),
        [(False, 9980), (True, 20)],
    )


def test_compacts_small_upserts_without_rewriting_large_base_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=1)
    for i in range(18):
        with store.transaction():
            store.upsert(
                "rows",
                spark.range(2 if i else 50_000).withColumn("v", F.lit(i)),
                ["id"],
            )
    assert_rows(store.read("rows").groupBy("v").count(), [(0, 49_998), (17, 2)])
    assert len(store.read("rows").inputFiles()) == 3
    assert not any("/0000000001-" in folder for folder in store.superseded_folders())


def test_late_arriving_row_rescans_only_affected_hour(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    hourly_report = PeriodReport(
        store, id_column="id", period="hour", value="v", percents={"highest": 100}
    )
    df = spark.range(480_001).selectExpr(
        "id", "timestamp_seconds(id % 24 * 3600) AS hour", "double(id) AS v"
    )
    hourly_report.load(df.filter("id < 480000"))
    with patch.object(periods, "summarize", wraps=periods.summarize) as summarize_spy:
        hourly_report.load(
            table(
                spark,
                df.schema.toDDL(),
                [(480_000, datetime(1970, 1, 1, tzinfo=UTC), 1e9)],
            )
        )
    assert 20_000 < count_scanned_rows(summarize_spy.call_args.args[0]) < 50_000
    assert_rows(
        hourly_report.report().filter("n != 20000").select("n", "highest"),
        [(20_001, 1e9)],
    )
