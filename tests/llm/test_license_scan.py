import random
import re
import string
import sys
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from nthwise.llm import license_scan
from nthwise.llm.license_scan import (
    BASE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
    find_licenses,
)
from tests.helpers import assert_rows, configured, table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

# A synthetic 20-word license notice.
NOTICE = [f"w{i}" for i in range(20)]


def plain_places(text: str | None, templates=BASE_PHRASES) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = list(
        enumerate((template.words, template.label) for template in templates)
    )
    matches = [
        (start, start + len(phrase), template_id, label, 1.0)
        for start in range(len(words))
        for template_id, (phrase, label) in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), matches


def text_scan_query(docs):
    """Return the intermediate DataFrame that scans the texts and emits template alignment votes."""
    with patch.object(
        license_scan, "materialize", wraps=license_scan.materialize
    ) as materialize_spy:
        find_licenses(docs)
    return materialize_spy.call_args.args[0]


def test_finds_all_exact_phrase_occurrences(spark, any_scale):
    rng = random.Random(4)
    fragments = [
        "CC",
        "by",
        "General Public",
        "LICENSE",
        "all rights",
        "reserved.",
        *"-  \n_é2İ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "cc",
        "cc by cc-BY cc",
        *(" ".join(rng.choices(fragments, k=40)) for _ in range(200)),
    ]
    texts += [
        "cc by ",
        generate_prose(1, 100_000) + " All rights reserved",
        "cc by " * 5000,
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, texts), BASE_PHRASES), "n_words", "notices"
    )
    assert actual == dict(enumerate(map(plain_places, texts)))


def test_fuzzy_matching_tolerates_only_small_edits(spark):
    variants = [
        NOTICE,
        [*NOTICE[:7], "new", *NOTICE[7:]],
        [*NOTICE[:7], *NOTICE[9:]],
        [*NOTICE[:5], "x", NOTICE[6], "y", *NOTICE[8:14], "new", *NOTICE[14:]],
        [*NOTICE[:10], *["filler"] * 30, *NOTICE[10:]],
        [*NOTICE[10:], *NOTICE[:10]],
        NOTICE[:14],
        NOTICE * 2,
    ]
    docs = documents(
        spark, [" ".join(["Two", "words", *variant, "end"]) for variant in variants]
    )
    actual = collect_by_id(
        find_licenses(docs, [LicenseTemplate("test", " ".join(NOTICE))]), "notices"
    )
    spans = [
        [
            (notice.start, notice.end, pytest.approx(notice.score))
            for notice in actual[doc_id]
        ]
        for doc_id in sorted(actual)
    ]
    assert spans[:4] == [[(2, 22, 1)], [(2, 23, 0.95)], [(2, 20, 0.9)], [(2, 23, 0.85)]]
    assert spans[4:] == [[], [], [], [(2, 22, 1), (22, 42, 1)]]


def test_each_template_matches_its_own_text_but_not_prose(spark):
    texts = [
        f"{generate_prose(1, 20)}\n// {template.text.upper()}"
        for template in LICENSE_TEMPLATES
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, [*texts, generate_prose(2, 500)])), "notices"
    )
    assert all(
        (i, 1.0) in [(notice.template, notice.score) for notice in actual[i]]
        for i in range(len(texts))
    )
    assert actual[len(texts)] == []


def test_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(
        spark, [(1, "cc by"), (1, "cc by"), (1, "none at all"), (None, "a cc by")]
    )
    expected = [(1, 2, [0]), (1, 2, [0]), (1, 3, []), (None, 3, [1])]
    assert_rows(
        find_licenses(docs).select("doc_id", "n_words", "notices.start"), expected
    )
    assert find_licenses(documents(spark, [])).collect() == []


def test_non_alphanumeric_ascii_characters_separate_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{chr(code)}cc{chr(code)}by{chr(code)}" for code in range(384)),
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, texts), BASE_PHRASES), "n_words", "notices"
    )
    assert actual == dict(enumerate(map(plain_places, texts)))


def test_word_regex_avoids_per_character_range_checks(spark):
    plan = (
        text_scan_query(documents(spark, ["cc by"]))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    (separators,) = re.findall(r"regexp_extract_all\(.*\[\^(\S+)\]\+", plan)
    assert "-" not in separators


def test_ngrams_are_prefiltered_by_leading_words_before_join(spark):
    votes = text_scan_query(
        documents(
            spark,
            [
                f"{generate_prose(1, 2000)} the {generate_prose(2, 2000)} All rights reserved"
            ],
        )
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        non_adaptive_df = votes.select("*")
        assert sorted(vote.place for vote in non_adaptive_df.collect()) == [-1, 4001]
    node = non_adaptive_df._jdf.queryExecution().executedPlan()
    while "Join" not in node.nodeName():
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() < 10


def test_finds_phrases_of_any_length_through_end_of_text(spark, any_scale):
    templates = [
        LicenseTemplate(text, text, 1.0) for text in ("a", "a b", "a b c", "b c a b")
    ]
    rng = random.Random(6)
    texts = [
        None,
        "",
        *(" ".join(rng.choices("abcx", k=rng.randint(1, 6))) for _ in range(300)),
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, texts), templates), "n_words", "notices"
    )
    assert actual == {
        doc_id: plain_places(text, templates) for doc_id, text in enumerate(texts)
    }


def test_uses_builtin_lower_for_ascii_templates(spark):
    plan = (
        text_scan_query(documents(spark, ["cc by"]))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "lower(" in plan


@pytest.mark.parametrize("letters", [string.ascii_lowercase, "kiéÉσςΣİ"])
def test_only_ascii_letters_match_case_insensitively(spark, letters):
    templates = [LicenseTemplate(letter, letter, 1.0) for letter in letters]
    uppercase_letters = [
        letter
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter != letter.lower()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{letter} {letter.lower()} K I" for letter in uppercase_letters),
    ]
    actual = collect_by_id(
        find_licenses(documents(spark, texts), templates), "n_words", "notices"
    )
    assert actual == {
        doc_id: plain_places(text, templates) for doc_id, text in enumerate(texts)
    }


def test_invalid_utf8_bytes_are_treated_as_letters(spark):
    # Synthetic texts containing invalid UTF-8.
    malformed_texts = [
        b"\xff CC BY",
        b"CC\xc3 BY",
        b"\xe2\x84 CC BY \xf0\x9f",
        b"\xc3CC BY cc by",
        b"\xed\xa0\x80 \x80 CC-BY",
    ]
    docs = table(spark, "doc_id bigint, text binary", enumerate(malformed_texts))
    actual = collect_by_id(
        find_licenses(docs.withColumn("text", F.col("text").cast("string"))),
        "n_words",
        "notices",
    )
    assert actual == {
        doc_id: plain_places(text.decode(errors="replace"))
        for doc_id, text in enumerate(malformed_texts)
    }
