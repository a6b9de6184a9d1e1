"""Trigram inverted index, searched with Boolean queries derived from regular expressions.

Any text that matches ``secret|token`` contains either ``sec``, ``ecr``, ``cre`` and ``ret``, or ``tok``, ``oke`` and
``ken``. Intersections and unions of those trigrams' posting lists yield a small set of candidate documents. See Cox,
"Regular expression matching with a trigram index" (2012). Trigrams are lowercase printable ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.functions.text import lower_case
from nthwise.llm.columns import window_starts
from nthwise.llm.corpus import texts

# Maximum size of the set of exact matches tracked for a subpattern.
_MAX_STRINGS = 16
# Constructs that Python's parser accepts but interprets differently from the JVM: nested and intersected character
# classes, octal escapes, and the flags for comments and for Unicode case.
_JVM_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\(\?[a-zA-Z-]*[xuU]")


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple[str | Query, ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or :data:`MATCH_ALL` if no required trigram is known."""
    if _JVM_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigram_index(docs: DataFrame, shard_docs: int = 2048) -> DataFrame:
    """Build the index: ``shard``, ``trigram`` and ``postings`` (``doc_key`` hashes of the texts with that trigram).

    Documents are hashed into shards of about ``shard_docs``, which keeps posting lists short even for common trigrams.
    The index can be saved for later searches. Otherwise, Spark computes only the postings that a search reads.
    """
    n_shards = max(
        docs.count() // shard_docs, 4 * settings.parallelism(docs.sparkSession)
    )
    printable = lower_case(F.regexp_replace("text", "[^ -~]+", "\n")).cast("binary")
    normalized = texts(docs).select(
        F.xxhash64("doc_key").alias("posting"), printable.alias("bytes")
    )
    positions = normalized.select(
        "*", F.explode(window_starts(F.length("bytes"), 3)).alias("place")
    )
    trigram = F.substr("bytes", F.col("place") + 1, F.lit(3)).cast("string")
    pairs = positions.select(
        F.pmod("posting", F.lit(n_shards)).alias("shard"),
        trigram.alias("trigram"),
        "posting",
    )
    return (
        pairs.distinct()
        .groupBy("shard", "trigram")
        .agg(F.collect_list("posting").alias("postings"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``posting`` and ``queries`` (indices of the matched queries) for each document that matches any query.

    At least one query must contain a trigram; :data:`MATCH_ALL` queries are skipped.
    """
    query_trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    postings_map = F.map_from_entries(F.collect_list(F.struct("trigram", "postings")))
    shards = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("shard")
        .agg(postings_map.alias("lists"))
    )
    query_postings = [
        F.lit(None) if query == MATCH_ALL else _postings(query, F.col("lists"))
        for query in queries
    ]
    matches = shards.select(
        F.posexplode(F.array(*query_postings)).alias("query", "postings")
    )
    pairs = matches.select("query", F.explode("postings").alias("posting"))
    return pairs.groupBy("posting").agg(F.collect_list("query").alias("queries"))


def _postings(query: str | Query, index: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(index[query], F.array())
    return reduce(
        F.array_intersect if query.needs_all else F.array_union,
        (_postings(p, index) for p in query.parts),
    )


def _all(parts: Iterable[str | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any(
        _all(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact matches of a node sequence if there are few, or else a query that every match satisfies."""
    exact, required = {""}, []
    for opcode, argument in nodes:
        node_result = _analyze_node(opcode, argument)
        if isinstance(node_result, Query):
            required += [_as_query(exact), node_result]
            exact = {""}
        elif len(exact) * len(node_result) > _MAX_STRINGS:
            required.append(_as_query(exact))
            exact = node_result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in node_result}
    return _all([*required, _as_query(exact)]) if required else exact


def _analyze_alternation(branches: Sequence[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact := set().union(*branches)) <= _MAX_STRINGS
    ):
        return exact
    return _any(map(_as_query, branches))


def _analyze_node(opcode: object, argument: tuple | list | int) -> set[str] | Query:
    match opcode, argument:
        case syntax.LITERAL, code if " " <= chr(code) <= "~":
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_STRINGS // 2:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, inner):
            return _analyze_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_reps,
            max_reps,
            inner,
        ):
            if max_reps == 1:
                return (
                    _analyze_sequence(inner)
                    if min_reps
                    else _analyze_alternation([{""}, _analyze_sequence(inner)])
                )
            return _as_query(_analyze_sequence(list(inner) * min(min_reps, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL
