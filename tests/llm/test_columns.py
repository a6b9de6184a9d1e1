from itertools import accumulate

from pyspark.sql import functions as F

from nthwise.llm.columns import cumulative_sums, substrings
from tests.helpers import column, table


def test_cumulative_sums(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 7, 8, 9, 1000)]
    totals = (
        column(spark, arrays, "array<int>")
        .select(cumulative_sums(F.col("v")))
        .collect()
    )
    assert [row[0] for row in totals] == [list(accumulate(array)) for array in arrays]


def test_substrings_count_code_points_across_chunks(spark):
    text = "a😀\né" * 1024
    spans = [(0, 0), (0, 4096), (1023, 1025), (1024, 2048), (4095, 4096), (4096, 4096)]
    df = table(
        spark,
        "text string, spans array<struct<start:bigint,end:bigint>>",
        [(text, spans), ("", [(0, 0)])],
    )
    rows = df.select(substrings(F.col("text"), F.col("spans"))).collect()
    assert [row[0] for row in rows] == [[text[start:end] for start, end in spans], [""]]
