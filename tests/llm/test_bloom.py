import pytest
from pyspark.sql import functions as F

from nthwise.llm.bloom import join_on_hash, apply_bloom_filter
from tests.helpers import assert_rows, table
from tests.llm.corpora import assert_jvm_only_plan


def make_hashed_keys(spark, num_rows: int):
    return spark.range(num_rows).withColumn("key", F.xxhash64("id"))


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(1 << 21, 1000), (500, 40_000), (1, 100_000)]
)
def test_no_false_negatives_at_any_filter_size(spark, max_words, most_strangers):
    filtered_df = apply_bloom_filter(
        make_hashed_keys(spark, 110_000),
        make_hashed_keys(spark, 10_000),
        "key",
        max_words,
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives <= most_strangers
    assert_jvm_only_plan(filtered_df)


def test_join_is_exact_with_skewed_duplicate_and_null_keys(spark, any_scale):
    keys = [0, -1, 1, -(2**63), 2**63 - 1, None]
    left_rows = list(zip([*keys, *[1] * 300, *range(2, 200)], range(1000)))
    right_rows = [(key, name) for key in keys for name in "aab"]
    left = table(spark, "key bigint, id int", left_rows)
    right = table(spark, "key bigint, name string", right_rows)
    expected = [
        (*row, name)
        for row in left_rows
        for key, name in right_rows
        if key is not None and key == row[0]
    ]
    assert_rows(join_on_hash(left, right, "key"), expected)


def test_empty_filter_rejects_all_rows(spark):
    assert apply_bloom_filter(
        make_hashed_keys(spark, 100), make_hashed_keys(spark, 0), "key"
    ).isEmpty()
