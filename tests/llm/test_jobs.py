"""Tests for the corpus jobs, run against the sample tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nthwise.llm import jobs, jobs_sql
from nthwise.sources.tables import read_table
from tests.helpers import assert_rows, run_sql, table


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_verdicts, jobs_sql.TEXT_COUNTS),
        (jobs.passages_removed, jobs_sql.PASSAGES_REMOVED),
        (jobs.license_labels, jobs_sql.BASE_LICENSE_PHRASES),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_root, job, sql):
    expected = run_sql(data_root / "sf0.01", sql)
    assert_rows(
        job(spark, str(data_root / "sf0.01")).select(*expected.column_names), expected
    )


def test_secret_assignment_span_starts_at_key_and_is_validated_by_value(
    spark, tmp_path
):
    # These credentials are synthetic test data.
    cases = [
        ('😀 Token = "0123456789abcdef"', (1, 0, 1), "assign:2:27,hex:11:27", ""),
        ("API_KEY:AKIA" + "Z" * 14, (1, 1, 0), "assign:0:26,access:8:26", ""),
        (f"passwd={'x' * 11} secret={'x' * 12}", (1, 0, 0), "assign:19:38", ""),
        (
            f"token={'x' * 12} Bearer {'x' * 24}",
            (1, 0, 0),
            "assign:0:18",
            ",bearer:26:50",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    docs = table(
        spark, "doc_id bigint, text string", enumerate(text for text, *_ in cases)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]
    assert_rows(jobs.secret_spans(spark, str(tmp_path)), expected)


def test_quality_scores_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = (
        jobs.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = held_out.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert [recall >= 0.98 for _, recall in recalls.collect()] == [True, True]


def test_line_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    evaluated_df = jobs.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = evaluated_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99


def test_packed_sequence_count_is_near_optimal(spark, data_root):
    packed = jobs.packed_pieces(spark, str(data_root / "sf0.01"))
    n_tokens, n_sequences, n_docs = packed.agg(
        F.sum("length"), F.count_distinct("sequence_id"), F.count_distinct("doc_id")
    ).first()
    assert n_docs == 1000 and n_sequences <= 1.01 * n_tokens / jobs.SEQUENCE_TOKENS + 1
