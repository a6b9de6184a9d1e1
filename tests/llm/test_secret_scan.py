"""All credentials in this module are synthetic test data."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from nthwise.llm.secret_scan import (
    SECRET_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from nthwise.llm.trigrams import MATCH_ALL, search_index, trigram_index, trigram_query
from nthwise.plans.workspace import materialize
from tests.helpers import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    collect_by_id,
    documents,
    generate_prose,
)

EXAMPLES = {
    "assign": "😀 Api_Key' : 'made-up.value/1'",
    "access": "xAKIA" + "Z" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 24,
    "url_password": "postgres://user:madeup@db.example.com",
}


def plain_spans(text: str | None, rules=SECRET_RULES) -> list[tuple]:
    matches = [
        (match.start(rule.group), rule_index, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def test_spans_match_full_scan(spark, any_scale):
    rng = random.Random(3)
    fragments = [
        *EXAMPLES.values(),
        "TOKEN",
        "secret",
        "paſſword",
        *'=" \né😀',
        " = ",
        "AKIA",
        "abc123",
        "9" * 8,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EXAMPLES.values(),
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    texts += [
        "token=secret = " + "x" * 12,
        generate_prose(1, 100_000) + EXAMPLES["assign"],
        "é 0123456789abcdef " * 20_000,
    ]
    result = find_secrets(documents(spark, texts))
    assert collect_by_id(result, "spans") == dict(enumerate(map(plain_spans, texts)))
    assert all(
        kind in {span[0] for span in plain_spans(text)}
        for kind, text in EXAMPLES.items()
    )
    assert_jvm_only_plan(result)


def test_trigram_query_extracts_required_trigrams():
    query = trigram_query("(?i)(Secret|api_?key)=[0-9]+")
    assert [
        matches_query(query, text)
        for text in ("secret=", "apikey=", "api_key=", "secret", "api key=")
    ] == [1, 1, 1, 0, 0]
    assert [
        rule.kind for rule in SECRET_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|.",
        "(abc)?",
        "[^a]bc",
        r"\p{L}abc",
        "[a[bc]]de",
        r"\0101bc",
        "(?x)a b c",
    ):
        assert trigram_query(pattern) == MATCH_ALL


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    atoms = st.sampled_from(
        ["a", "B", "abc", "cab", "é", "[ab]", "[a-c]", "[^a]", ".", r"\d"]
    )

    def extend_patterns(inner):
        quantified = st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{0,2}", "{0}", "+?"]),
        )
        return (
            quantified
            | st.builds("({}|{})".format, inner, inner)
            | st.builds("{}{}{}".format, inner, inner, inner)
        )

    pattern = data.draw(st.recursive(atoms, extend_patterns, max_leaves=8))
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_materialized_index_returns_only_candidates_with_required_trigrams(spark):
    docs = documents(spark, ["a TOKEN", "tok oke ken", "toke", "secret", None])
    index = materialize(trigram_index(docs, shard_docs=2))
    assert_jvm_only_plan(trigram_index(docs))
    candidates = search_index(
        index, [trigram_query("token"), MATCH_ALL, trigram_query("secret|ken")]
    )
    assert sorted(sorted(row.queries) for row in candidates.collect()) == [
        [0, 2],
        [0, 2],
        [2],
    ]
    actual = collect_by_id(
        find_secrets(docs, [SecretRule("word", "TOKEN")], index), "spans"
    )
    assert actual == {0: [("word", 2, 7)], 1: [], 2: [], 3: [], 4: []}


def test_redaction_masks_overlapping_secrets_once_and_keeps_every_row(spark):
    hex_secret = EXAMPLES["hex"]
    rows = [(1, f'é token = "x{hex_secret}y" and {hex_secret}')] * 2 + [
        (1, "clean"),
        (None, hex_secret),
        (2, None),
    ]
    expected = [(1, 'é token = "#" and #')] * 2 + [(1, "clean"), (None, "#"), (2, None)]
    assert_rows(
        redact_secrets(documents(spark, rows), mask="#"),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_rules_without_trigrams_and_empty_input(spark):
    assert collect_by_id(
        find_secrets(documents(spark, ["a 123"]), [SecretRule("n", r"\d+")]), "spans"
    ) == {0: [("n", 2, 5)]}
    assert find_secrets(documents(spark, [])).collect() == []
