"""Tests for the query plan properties that let the operators scale to large and skewed inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from nthwise import rank_statistics, rank_statistics_by_key, settings
from nthwise.ml import BernoulliNB
from nthwise.ml.bayes import BayesCounts
from nthwise.ml.scoring import with_prediction
from nthwise.operators.ordering import sorted_positions, value_spans
from nthwise.operators.ranks import leaderboards
from nthwise.operators.sketches import estimate_medians_by_key
from nthwise.operators.targets import Targets
from nthwise.plans.search import with_bisection
from nthwise.plans.sizing import estimate_size_bytes
from nthwise.plans.skew import (
    broadcast_join,
    find_hot_keys,
    range_partition,
    join_lookup,
)
from nthwise.plans.slicing import is_tied, slice_groups
from nthwise.plans.workspace import materialize, scratch_scope, shared_folder
from tests.helpers import assert_rows, configured, table

ROWS = 900_000


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed DataFrame: key 0 has two thirds of the rows, and half of those share one value."""
    row_id = F.col("id")
    key = F.when(row_id % 3 < 2, 0).otherwise(row_id % 50_000 + 1)
    value = F.when(row_id % 3 == 0, 450_000.5).otherwise(row_id.cast("double"))
    return spark.range(ROWS, numPartitions=8).select(
        key.alias("key"), value.alias("value"), F.lit(1).alias("n")
    )


def test_slices_that_need_sorting_are_small(skewed):
    groups = slice_groups(skewed, ["key"], ["n"])
    max_slice_rows = (
        groups.rows.filter(~is_tied())
        .groupBy(*groups.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < ROWS / 200
    assert groups.index.filter(is_tied()).agg(F.max("n")).first()[0] == ROWS / 3


def test_slice_index_size_is_bounded_by_max_slices(spark, skewed):
    with configured(spark, {settings.MAX_SLICES.key: 50}):
        assert slice_groups(skewed, ["key"], ["n"]).index.count() <= 3 * 50


def test_targeted_rank_lookup_sorts_few_rows(skewed):
    spans = value_spans(
        skewed.filter("key = 0"), ["key"], focus=Targets.ranks([8, 100_000, 500_000])
    )
    span_count, row_count = spans.agg(F.count("*"), F.sum("n")).first()
    assert row_count == 2 * ROWS / 3
    assert span_count < ROWS / 100


def test_duplicate_values_get_consecutive_positions(skewed):
    positions = sorted_positions(skewed, ["key"]).filter("value = 450000.5")
    assert_rows(
        positions.agg(
            F.min("position"),
            F.max("position"),
            F.count("*"),
            F.count_distinct("position"),
        ),
        [(150_001, 450_000, 300_000, 300_000)],
    )


def test_range_partition_spreads_duplicate_rows(skewed):
    partition_sizes = (
        range_partition(skewed, ["key", "value"], 12)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < ROWS / 6


def test_large_lookup_table_is_broadcast_for_hot_keys_only(spark, skewed):
    lookup = spark.range(0, 50_000, 2).select(
        F.col("id").alias("key"), F.lit(1).alias("known")
    )
    assert_rows(find_hot_keys(skewed, ["key"]).table, [(0,)])
    with configured(
        spark,
        {
            settings.MAX_BROADCAST_BYTES.key: 2400,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = join_lookup(skewed, lookup, ["key"], "left")
        assert "SortMergeJoin" in explain_plan(joined)
        agg_exprs = [F.count("*"), F.sum("known")]
        assert (
            joined.agg(*agg_exprs).first()
            == skewed.join(lookup, "key", "left").agg(*agg_exprs).first()
        )


def test_broadcast_join_handles_key_hash_collisions(spark):
    lookup = table(
        spark, "a int, b int, label string", [(None, 1, "first"), (1, None, "second")]
    )
    df = table(spark, "a long, b long", [(None, 1), (1, None), (None, None)])
    assert_rows(
        broadcast_join(df, lookup, ["a", "b"]),
        [(None, 1, "first"), (1, None, "second"), (None, None, None)],
    )


@pytest.mark.parametrize("size", [0, 1, 7, 8, 1000])
def test_bisection_counts_leading_indexes_matching_predicate(spark, size):
    result = with_bisection(
        spark.range(size + 1), "found", size, lambda index: index < F.col("id")
    )
    assert_rows(result, [(i, i) for i in range(size + 1)])


def test_ranking_prunes_columns_and_avoids_python_udfs(spark, data_root, any_scale):
    animals = spark.read.parquet(str(data_root / "sf0.001" / "animals.parquet"))
    plan = explain_plan(
        rank_statistics(animals, [8, 300], ["weight_kg", "softness"], num_partitions=5)
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<weight_kg:double,softness:double>"
    }
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == ["5"]
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan)


def test_small_ranks_apply_group_limit_before_shuffle(skewed):
    assert re.search(
        r"row_number\(\), 3, Partial",
        explain_plan(rank_statistics_by_key(skewed, "key", "value", [1, 3])),
    )


def test_classification_does_not_shuffle(spark, data_root):
    sheets = spark.read.parquet(str(data_root / "sf0.001" / "trait_sheets.parquet"))
    assert "Exchange" not in explain_plan(
        BernoulliNB(numFeatures=32, handleInvalid="skip").fit(sheets).transform(sheets)
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(shared_folder(spark)).path) and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_shared_folder_does_not_set_checkpoint_dir_in_local_mode(spark):
    local_session = Mock(
        **{
            "sparkContext.master": "local[2]",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    local_session.conf.get.return_value = None
    assert Path(urlparse(shared_folder(local_session)).path).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_not_called()


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    wide_df = spark.range(10).select(
        "id", F.array_repeat(F.struct(F.repeat(F.lit("é"), 50)), 100).alias("list")
    )
    assert 100_000 < estimate_size_bytes(wide_df) < 120_000
    for limit, join_strategy in (
        (120_000, "BroadcastHashJoin"),
        (100_000, "SortMergeJoin"),
    ):
        with configured(
            spark,
            {
                settings.MAX_BROADCAST_BYTES.key: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            assert join_strategy in explain_plan(
                join_lookup(spark.range(5), wide_df, ["id"])
            )


def test_low_cardinality_columns_are_preaggregated_instead_of_sliced(spark, tmp_path):
    spark.range(200_000).selectExpr("id % 10 AS few", "id * 2 AS many").write.parquet(
        str(tmp_path / "rows")
    )
    result = rank_statistics(
        spark.read.parquet(str(tmp_path / "rows")), [20_001], with_spans=True
    )
    assert_rows(
        result,
        [
            (0, "few", 20_001, 1, 20_001, 40_000),
            (1, "many", 20_001, 40_000, 20_001, 20_001),
        ],
    )
    schemas = set(re.findall(r"ReadSchema: (\S+)", explain_plan(result)))
    assert schemas == {
        "struct<many:bigint>",
        "struct<col_index:int,value:double,n:bigint>",
    }


def test_leaderboards_support_large_top_n(spark, any_scale):
    df = spark.range(4000).selectExpr("id", "int(id < 10) AS key", "id DIV 2 AS v")
    large_group = [
        (0, rank, 3998 - (rank - 1) // 2 * 2 + (rank - 1) % 2)
        for rank in range(1, 1501)
    ]
    small_group = [
        (1, rank, row_id)
        for rank, row_id in enumerate([8, 9, 6, 7, 4, 5, 2, 3, 0, 1], 1)
    ]
    assert_rows(
        leaderboards(df, "key", "id", ["v"], places=1500).select("key", "rank", "id"),
        large_group + small_group,
    )


def test_hot_key_sketches_are_merged_in_two_stages(skewed):
    medians = estimate_medians_by_key(skewed, "key", "value")
    assert re.search(r"hashpartitioning\(key#\w+, _lane", explain_plan(medians))
    assert_rows(medians.filter("key = 0"), [(0, 600_000, 450_000.5)])


def test_high_dimensional_multiclass_model_scores_without_shuffle(spark):
    examples = table(
        spark,
        "label double, active array<int>",
        [(label, [label << 24]) for label in range(40)],
    )
    predictions = with_prediction(examples, BayesCounts.fit(examples, 1 << 30))
    assert (
        "Exchange" not in explain_plan(predictions)
        and predictions.filter("prediction = label").count() == 40
    )
