"""Jobs that run each operator on a full corpus table and summarize the output as counts and digests.

The data directory contains the Parquet tables ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nthwise.llm.chat_layouts import normalize_conversations, records_from_rows
from nthwise.llm.chat_template import ChatTemplate, format_chats
from nthwise.llm.columns import WORD, matches
from nthwise.llm.decontamination import flag_contaminated
from nthwise.llm.license_scan import BASE_PHRASES, find_licenses
from nthwise.llm.packing import PackingConfig, pack_pieces
from nthwise.llm.quality_classifier import fit_quality_model, score_quality
from nthwise.llm.quality_rules import evaluate_quality_rules
from nthwise.llm.secret_scan import BASE_RULES, SECRET_RULES, find_secrets
from nthwise.llm.simhash import near_duplicate_groups
from nthwise.llm.substring_dedup import remove_repeated_passages
from nthwise.llm.token_pieces import token_pieces, resolve_tokenizer_path
from nthwise.llm.warc import read_records, write_archive
from nthwise.plans.search import evaluate_once
from nthwise.plans.workspace import materialize, scratch_folder
from nthwise.sources.tables import read_table

GOOD_SCORE = 0.7
SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 25% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    Base rule spans cover the full match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in SECRET_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a packed training sequence, with a checksum of its token IDs."""
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY),
        SEQUENCE_TOKENS,
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(materialize(with_checksums), PackingConfig(SEQUENCE_TOKENS))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest notice score and base phrase positions."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice.template < len(BASE_PHRASES)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.zeroifnull(F.array_max("notices.score")).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``out_dir`` (a scratch directory by default) and read each record back by URL."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = out_dir or f"{scratch_folder(spark).path}/archive"
    write_archive(pages, archive_dir, min_revisit_bytes=100)
    return read_records(pages, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept after line-level cleaning, and the characters removed."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, returning each document's removed word count and remaining text digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    digest = F.sha2(F.array_join(matches(F.col("text"), WORD), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with substituted numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_digests(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format a table of turns as conversations, then hash the turns and loss span text parsed from the output."""
    chats = format_chats(normalize_conversations(records_from_rows(df)), template)
    formatted = F.col("formatted")
    chats = evaluate_once(chats, "turns", template.read_turns(formatted))
    chats = evaluate_once(
        chats,
        "learned",
        F.array_join(template.read_learned(formatted, F.col("loss_spans")), ""),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
