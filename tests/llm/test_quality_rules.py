from collections import Counter

from pyspark.sql import functions as F

from nthwise.llm.quality_rules import (
    QualityThresholds,
    evaluate_quality_rules,
    clean_and_filter_documents,
)
from tests.helpers import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words_of,
)

# Synthetic low-quality lines, each mapped to the rule it violates.
JUNK_LINES = {
    "Home | News | Sport | About.": "navigation",
    "« Back to top »": "navigation",
    "This site USES COOKIES to improve your visit.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "some### words$$$ here.*** more&&&": "punctuation",
}
CLEAN_LINES = [
    'He said: "Stop!"',
    "It cost $5 & more. And then it broke off",
    "Really?!",
    "",
    "  ",
    "它结束了。好",
]


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK_LINES,
        "a a a a a a",
        generate_prose(1, 40) + " v w x y z" * 2,
        generate_prose(2, 39) + " v w x y z" * 2,
    ]
    texts += [(generate_prose(3, 30) + "\n") * 20_000, "x" * 1_000_000]
    evaluated_df = evaluate_quality_rules(documents(spark, texts))
    actual = collect_by_id(
        evaluated_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert actual == dict(enumerate(map(plain_counts, texts)))
    assert evaluated_df.filter("base_failed AND kept").isEmpty()


def test_removes_failing_lines_and_preserves_others(spark):
    text = "\n".join([generate_prose(1, 100), *JUNK_LINES, *CLEAN_LINES])
    result = evaluate_quality_rules(documents(spark, [text])).first()
    assert result.cleaned_text == "\n".join([generate_prose(1, 100), *CLEAN_LINES])
    assert result.removed_lines == Counter(JUNK_LINES.values())
    assert result.kept and result.lost_chars == sum(
        len(line) + 1 for line in JUNK_LINES
    )


def test_rejects_document_when_removed_text_exceeds_threshold(spark):
    clean_text = generate_prose(1, 20)
    docs = documents(
        spark,
        [
            f"{clean_text}\n{'x' * junk_length}"
            for junk_length in (len(clean_text) - 1, len(clean_text))
        ],
    )
    assert collect_by_id(evaluate_quality_rules(docs), "base_failed", "kept") == {
        0: (False, True),
        1: (False, False),
    }
    assert collect_by_id(
        evaluate_quality_rules(docs, limits=QualityThresholds(max_lost=10)), "kept"
    ) == {0: False, 1: False}
    assert collect_by_id(
        evaluate_quality_rules(docs, {"long": lambda line: F.length(line) > 10_000}),
        "kept",
    ) == {0: True, 1: True}


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    clean_text = generate_prose(1, 50)
    rows = [
        (1, f"Menu\n{clean_text}"),
        (1, f"Menu\n{clean_text}"),
        (None, clean_text),
        (2, None),
        (3, "too short."),
    ]
    filtered_df = clean_and_filter_documents(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    )
    assert_rows(
        filtered_df,
        [
            (doc_id, clean_text, *CONFLICTING_COLUMNS, len(clean_text))
            for doc_id in (1, 1, None)
        ],
    )


def test_empty_input(spark):
    assert (
        evaluate_quality_rules(documents(spark, [])).collect()
        == clean_and_filter_documents(documents(spark, [])).collect()
        == []
    )
