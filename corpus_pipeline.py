"""Turn raw documents into packed training sequences: clean, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Stages read only ``doc_id``
and ``text``, never truncate long text, and treat null text as empty. All but the last preserve every input column,
regardless of its name and including its nulls; ``n_chars`` is updated when the text changes. Rows with null or
duplicate ids get no special handling, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.llm.decontamination import decontaminate
from nthwise.llm.jobs import SEQUENCE_TOKENS, VOCABULARY
from nthwise.llm.packing import PackingConfig, pack_documents
from nthwise.llm.quality_rules import clean_and_filter_documents
from nthwise.llm.secret_scan import redact_secrets
from nthwise.llm.simhash import drop_near_duplicates
from nthwise.llm.token_pieces import resolve_tokenizer_path
from nthwise.plans.workspace import scratch_folder, scratch_scope
from nthwise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including all empty documents. Does not deduplicate."""
    return clean_and_filter_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id (nulls last) and then by text hash.

    Exact duplicates belong to the same cluster, as do all documents that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts and items never match. Does not deduplicate."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence.

    Empty text yields one chunk containing only the end-of-document token. Duplicate rows each get their own chunks.
    """
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY), PackingConfig(SEQUENCE_TOKENS)
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared scratch storage and kept until the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir is not None:
            previous_dir.release()
        docs = spark.read.schema(result_df.schema).parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs
