"""Detect and redact credentials, using a trigram index to prefilter candidate documents for each rule's regex."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.llm.columns import let, matches, cumulative_sums, substrings
from nthwise.llm.corpus import replace_document_text, texts
from nthwise.llm.trigrams import MATCH_ALL, search_index, trigram_index, trigram_query
from nthwise.plans.search import evaluate_once
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. ``pattern`` is a Java regex that must not match an empty string.

    ``group`` is the capture group containing the secret and must extend to the end of the match. Leftmost,
    non-overlapping matches are found first, then secrets shorter than ``min_length`` characters are discarded. A span
    covers the secret, or the entire match (such as a variable name and its value) if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
SECRET_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer ([A-Za-z0-9+/_.=~-]+)", group=1, min_length=24),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", group=1, min_length=3
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Find secrets, returning ``doc_id``, ``text``, ``document`` (the input row) and ``spans`` for every row.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans are sorted by start, then
    by rule order, and spans from different rules may overlap. Null or empty text has no spans.

    Rules with required trigrams run only on documents containing them, as looked up in ``index`` (built on demand if
    omitted). All other rules scan every document. Spans are computed from each row's own text, so null or duplicate
    IDs do not affect the result.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = [trigram_query(rule.pattern) for rule in rules]
    keyed_docs = texts(docs).withColumn("posting", F.xxhash64("doc_key"))
    if any(query != MATCH_ALL for query in queries):
        candidates = search_index(
            trigram_index(docs) if index is None else index, queries
        )
        keyed_docs = keyed_docs.join(
            broadcast_if_small(materialize(candidates)), "posting", "left"
        )

    spans_by_rule = []
    for rule_index, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        is_candidate = (
            F.lit(True)
            if query == MATCH_ALL
            else F.array_contains("queries", rule_index)
        )
        spans_by_rule.append(
            F.when(is_candidate, _match_spans(F.col("text"), rule, rule_index))
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return evaluate_once(keyed_docs, "spans", spans).select(
        "doc_id", "text", "document", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret or run of overlapping secrets with a single ``mask``, preserving all rows and columns."""
    text, spans = F.col("text"), F.col("spans")
    # With starts and ends sorted independently, each gap between spans runs from the n-th end to the (n+1)-th start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint"))
    gap_ends = F.array_append(
        F.sort_array(spans["start"]), F.length(text).cast("bigint")
    )
    candidate_gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )
    redacted = F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(substrings(text, gaps), mask)
    )
    return replace_document_text(find_secrets(docs, rules), redacted)


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans, or null if nothing matches. End offsets are cumulative sums of gap and match lengths."""

    def build_span(hit: Column) -> Column:
        end = hit["end"]
        start = (end - F.length(hit["match" if rule.whole_match else "secret"])).alias(
            "start"
        )
        return F.struct(
            start,
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        ends = cumulative_sums(
            F.zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = (
            matches(text, rule.pattern, rule.group) if rule.group else full_matches
        )
        hits = F.arrays_zip(
            full_matches.alias("match"), secrets.alias("secret"), ends.alias("end")
        )
        valid_hits = F.filter(
            hits, lambda hit: F.length(hit["secret"]) >= rule.min_length
        )
        return F.when(F.size(full_matches) > 0, F.transform(valid_hits, build_span))

    return let(matches(text, rule.pattern), locate_matches)
