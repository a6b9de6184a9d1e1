"""Rule-based quality filtering: remove lines that violate a rule, then reject documents that lost too much text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.functions.text import lower_case
from nthwise.llm.columns import WORD, let
from nthwise.llm.corpus import replace_document_text, texts
from nthwise.llm.repetition import repeated_words
from nthwise.plans.search import evaluate_once

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"
# Punctuation that ends a sentence or clause, and the closing quotes and brackets that may follow it.
_SENTENCE_TERMINATORS = ".!?:;…؟।"
_FULLWIDTH_SENTENCE_TERMINATORS = "。！？"
_CLOSING_PUNCTUATION = r"\"'”’»)\]"
# Separators between menu or breadcrumb entries.
_MENU_SEPARATORS = "|•·›▸"
# Navigation links that often appear on their own line.
_MENU_ENTRIES = (
    *(
        "home",
        "menu",
        "next",
        "previous",
        "share",
        "search",
        "log in",
        "sign in",
        "sign up",
    ),
    *("read more", "back to top", "skip to content", "contact us"),
)
# Common phrases in cookie banners, legal footers and placeholder text.
_BOILERPLATE = (
    *(
        "all rights reserved",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "terms of use",
    ),
    *(
        "terms of service",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    ),
)
# Maximum boilerplate line length. Longer lines are assumed to be prose that discusses the phrase.
_BOILERPLATE_CHARS = 160
_REPEAT_WINDOW = 5

LineRule = Callable[[Column], Column]


def breaks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence ending or is over 10% punctuation runs such as ``!!`` and ``###``."""
    has_sentence = line.rlike(
        rf"[{_SENTENCE_TERMINATORS}][{_CLOSING_PUNCTUATION}]*+(?!\S)"
    ) | line.rlike(f"[{_FULLWIDTH_SENTENCE_TERMINATORS}]")
    n_run_chars = F.length(line) - F.length(
        F.regexp_replace(line, f"[!?{SYMBOLS}]{{2,}}", "")
    )
    return ~has_sentence | (n_run_chars > F.greatest(F.length(line) / 10, F.lit(3)))


def is_navigation(line: Column) -> Column:
    """Check whether the line is a standalone navigation link or a delimited list of at least three short entries."""
    n_separators = F.regexp_count(line, F.lit(f"[{_MENU_SEPARATORS}]"))
    is_standalone_link = line.rlike(rf"(?i)^\W*+(?:{'|'.join(_MENU_ENTRIES)})\W*+$")
    return is_standalone_link | (
        n_separators >= F.greatest(F.length(line) / 40, F.lit(2))
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a website boilerplate phrase."""
    phrases = F.array(*map(F.lit, _BOILERPLATE))
    has_phrase = let(
        lower_case(line),
        lambda lowercased: F.exists(
            phrases, lambda phrase: lowercased.contains(phrase)
        ),
    )
    return (F.length(line) <= _BOILERPLATE_CHARS) & has_phrase


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": breaks_punctuation,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Document-level quality thresholds. ``max_repeated`` and ``max_lost`` are percentages."""

    min_words: int = 10
    max_repeated: int = 20
    max_lost: int = 50


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Clean each document line by line and flag whether to keep it, in one scan with no shuffle.

    Words are split on ASCII whitespace and lines on ``\\n``. Blank lines are exempt from the rules.
    In addition to ``doc_id`` and ``document`` (the input row), the result contains:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by a duplicate
      5-gram), all computed on the original text;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``cleaned_text``, ``lost_chars`` and ``removed_lines`` (counts by rule). Each removed line is attributed to the
      first rule it violates;
    - ``kept``: the text passed the base checks and did not lose too many characters during cleaning.

    Null or empty text has zero counts and is rejected. Rows are evaluated independently of IDs and duplicates.
    """
    text = F.col("text")
    lines = F.col("lines")
    violations = F.col("broken")

    def find_first_violation(line: Column) -> Column:
        rule_names = [F.when(rule(line), name) for name, rule in rules.items()]
        return F.when(
            line.rlike(WORD), F.coalesce(*rule_names, F.lit(None).cast("string"))
        )

    with_counts = texts(docs).select(
        "*", _make_word_counts_udf()(text.cast("binary")).alias("counts")
    )
    with_violations = evaluate_once(
        with_counts.withColumn("lines", F.split(text, "\n")),
        "broken",
        F.transform(lines, find_first_violation),
    )

    nonblank_lines = F.filter(lines, lambda line: line.rlike(WORD))
    valid_lines = F.zip_with(
        lines, violations, lambda line, violation: F.when(violation.isNull(), line)
    )
    violation_counts = [
        F.size(violations) - F.size(F.array_remove(violations, name)) for name in rules
    ]
    cleaned = with_violations.select(
        "doc_id",
        "counts.*",
        let(nonblank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("bigint")
        .alias("n_dup_lines"),
        F.map_from_arrays(
            F.array(*map(F.lit, rules)), F.array(*violation_counts)
        ).alias("removed_lines"),
        F.array_join(valid_lines, "\n").alias("cleaned_text"),
        F.length(text).cast("bigint").alias("n_chars"),
        "document",
    )

    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    lost_chars = n_chars - F.length("cleaned_text")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated * n_words
    )
    should_keep = ~base_failed & (100 * lost_chars <= limits.max_lost * n_chars)
    return cleaned.withColumns(
        {"lost_chars": lost_chars, "base_failed": base_failed, "kept": should_keep}
    )


def clean_and_filter_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return documents that pass :func:`evaluate_quality_rules`, preserving all columns and removing failing lines."""
    return replace_document_text(
        evaluate_quality_rules(docs, rules, limits).filter("kept"),
        F.col("cleaned_text"),
    )


def _make_word_counts_udf() -> Callable[[Column], Column]:
    field_names = ("n_words", "word_chars", "n_symbols", "n_repeat_words")

    def compute_counts(text: bytes) -> tuple[int, ...]:
        words = text.split()
        n_symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
        return (
            len(words),
            len(b"".join(words).decode(errors="replace")),
            n_symbols,
            repeated_words(words, _REPEAT_WINDOW),
        )

    def word_counts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [compute_counts(text.as_py()) for text in batch],
            pa.struct([(name, pa.int64()) for name in field_names]),
        )

    return F.arrow_udf(word_counts, ", ".join(f"{name} bigint" for name in field_names))
