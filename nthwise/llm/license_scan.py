"""Detect exact and approximate license notices using n-gram seeding and diagonal voting.

Each word n-gram in a document is hashed and joined to its positions in the templates. Each hit votes for a diagonal:
its document position minus its template position. An exact match puts all its votes on one diagonal, and each word
insertion or deletion shifts the remaining votes to an adjacent one. Bands of adjacent diagonals with enough votes
yield candidate spans, which are verified by word-level edit distance to the template.

Documents are scanned once and their full text is never shuffled: each vote carries a few words of trailing context,
from which spans are reconstructed. N-grams whose leading words are outside the template vocabulary cannot match and
are filtered out before hashing.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nthwise.arguments import require_positive
from nthwise.functions.columns import literal_array
from nthwise.functions.text import lower_case
from nthwise.llm.columns import matches
from nthwise.llm.corpus import texts
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.workspace import materialize

# Enumerate the characters: Java regex uses one lookup table for single characters, but a separate call for each range.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).isdigit() or chr(code).islower())
)
# Matches digits, lowercase letters and all non-ASCII characters.
_WORD = f"[^{_SEPARATORS}]+"
# Within a span, words further than this from any vote count as edits without being compared.
_CONTEXT_WORDS = 8
# Each distinct template word is encoded as one private-use character to compute word-level edit distance.
_FIRST_SYMBOL = 0xF0000


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text of a notice. A span matches if ``1 - edits / template word count`` is at least ``min_score``."""

    label: str
    text: str
    min_score: float = 0.75

    @property
    def words(self) -> list[str]:
        return re.findall(_WORD, self.text.encode().lower().decode())


# Phrases that require an exact word-level match.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", 1.0),
    LicenseTemplate("gpl", "General Public License", 1.0),
    LicenseTemplate("reserved", "All rights reserved", 1.0),
)
# Names of common licenses, and the opening words of their standard notices.
LICENSE_TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 1.0),
    LicenseTemplate("agpl", "Affero General Public License", 1.0),
    LicenseTemplate("lgpl", "Lesser General Public License", 1.0),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", 0.85
    ),
    LicenseTemplate("mit", "the MIT License", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Find license notices, returning ``doc_id``, ``n_words`` and ``notices`` for every input row.

    ASCII letters are lowercased, and words are runs of digits, letters and non-ASCII characters. Each notice has
    ``start`` and exclusive ``end`` (zero-based word offsets), ``template`` (an index into ``templates``), ``label``
    and ``score``, and notices are sorted by those fields. Every exact match is reported. An approximate match is
    suppressed if the same template has a better match on a nearby diagonal. Null or empty text has no words or notices.
    """
    require_positive("gram_words", gram_words)
    if not templates or not all(
        template.words and 0 < template.min_score <= 1 for template in templates
    ):
        raise ValueError(
            "templates are needed, each with a word and with a min_score above 0 and up to 1"
        )
    template_table = _build_template_table(docs.sparkSession, templates, gram_words)
    ngram_sizes = sorted(
        {min(gram_words, len(template.words)) for template in templates}
    )
    vocabulary = sorted({word for template in templates for word in template.words})

    hits = materialize(_find_ngram_hits(docs, template_table, ngram_sizes, vocabulary))
    notices = _verify_candidates(
        _find_candidate_bands(
            hits.filter(F.isnotnull("template")), broadcast_if_small(template_table)
        )
    )
    notice = F.struct("start", "end", "template", "label", "score")
    notices_by_doc = notices.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(notice)).alias("notices")
    )
    all_docs = hits.filter(F.isnull("template")).join(notices_by_doc, "doc_key", "left")
    return all_docs.select(
        "doc_key.doc_id", "n_words", F.coalesce("notices", F.array()).alias("notices")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    rows = []
    for template_index, template in enumerate(templates):
        words = template.words
        rows.append(
            {
                "template": template_index,
                "label": template.label,
                "wording": words,
                "size": min(gram_words, len(words)),
                "max_edits": int(round(len(words) * (1 - template.min_score), 9)),
                "symbols": {
                    word: chr(_FIRST_SYMBOL + index)
                    for index, word in enumerate(dict.fromkeys(words))
                },
            }
        )
    fields = "template:int,label:string,wording:array<string>,size:int,max_edits:int,symbols:map<string,string>"
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{fields}>"))
    )


def _ngram_hash(words: str, start_col: str, max_size: int) -> Column:
    """Hash ``size`` words starting at ``start_col``. Shorter n-grams are padded with nulls, which xxhash64 ignores."""
    return F.xxhash64(
        *(
            F.when(F.col("size") > i, F.get(words, F.col(start_col) + i))
            for i in range(max_size)
        )
    )


def _lowercase_for_matching(text: Column, vocabulary: Sequence[str]) -> Column:
    """Lowercase ASCII letters, using the much cheaper full lowercasing when it cannot affect matches."""
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if not all(word.isascii() for word in vocabulary):
        return ascii_lowercased
    # The Kelvin sign is the only non-ASCII character that lowercases to pure ASCII.
    return F.when(text.contains("\N{KELVIN SIGN}"), ascii_lowercased).otherwise(
        lower_case(text)
    )


def _find_ngram_hits(
    docs: DataFrame,
    template_table: DataFrame,
    ngram_sizes: Sequence[int],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Return one row per n-gram hit, plus a sentinel row per document with a null template at position -1."""
    size, position = F.col("size"), F.col("place")
    template_ngrams = template_table.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("wording") - size))
    ).select(
        _ngram_hash("wording", "at", ngram_sizes[-1]).alias("hash"),
        F.slice("wording", F.col("at") + 1, size).alias("gram"),
        "template",
        "at",
    )
    lowercased = _lowercase_for_matching(F.col("text"), vocabulary)
    tokenized = texts(docs).select(
        "doc_key", F.explode(F.array(matches(lowercased, _WORD))).alias("words")
    )
    starts = tokenized.withColumn(
        "place", F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    )
    for offset in range(ngram_sizes[0]):
        starts = starts.filter(
            (position < 0) | F.get("words", position + offset).isin(*vocabulary)
        )
    ngrams = starts.withColumn("size", F.explode(F.lit(list(ngram_sizes))))
    hashed = ngrams.filter(
        F.when(position < 0, size == ngram_sizes[0]).otherwise(
            position + size <= F.size("words")
        )
    ).select(
        "doc_key",
        "place",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(position >= 0, _ngram_hash("words", "place", ngram_sizes[-1])).alias(
            "hash"
        ),
        F.when(
            position >= 0, F.slice("words", position + 1, size + _CONTEXT_WORDS)
        ).alias("context"),
    )
    words_match = F.isnotnull("gram") & (
        F.slice("context", 1, F.size("gram")) == F.col("gram")
    )
    hits = hashed.join(broadcast_if_small(template_ngrams), "hash", "left").filter(
        (position < 0) | words_match
    )
    return hits.select(
        "doc_key",
        "n_words",
        "template",
        (position - F.col("at")).alias("diagonal"),
        "place",
        "context",
    )


def _find_candidate_bands(hits: DataFrame, template_table: DataFrame) -> DataFrame:
    """Group votes into bands of diagonals ``[d, d + max_edits]`` and keep bands with enough votes for a match."""
    vote = F.struct("place", "context")
    diagonals = hits.groupBy("doc_key", "template", "diagonal").agg(
        F.collect_set(vote).alias("votes")
    )
    with_templates = diagonals.repartition("doc_key").join(template_table, "template")
    # Replicate each diagonal's votes to every band containing it; keep only bands that start at a diagonal with votes.
    band = F.explode(F.sequence(F.col("diagonal") - F.col("max_edits"), "diagonal"))
    band_votes = (
        with_templates.withColumn("band", band)
        .groupBy("doc_key", "template", "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
            F.min("diagonal").alias("lowest"),
        )
    )
    bands = band_votes.filter(F.col("lowest") == F.col("band")).join(
        template_table, "template"
    )
    # Count filter (q-gram lemma): each edit invalidates at most `size` n-grams.
    return bands.filter(
        F.size("votes")
        >= F.size("wording") + 1 - F.col("size") * (F.col("max_edits") + 1)
    )


def _verify_candidates(bands: DataFrame) -> DataFrame:
    votes = F.col("votes")

    def slice_to_next_vote(vote: Column, index: Column) -> Column:
        length = F.coalesce(F.get(votes, index + 1)["place"] - vote["place"], "size")
        return F.slice(
            F.concat(vote["context"], F.array_repeat(F.lit(""), length)), 1, length
        )

    def encode_words(words: Column) -> Column:
        return F.array_join(
            F.transform(words, lambda word: F.col("symbols")[word]), "", "?"
        )

    edit_distance = F.levenshtein(
        encode_words(F.flatten(F.transform(votes, slice_to_next_vote))),
        encode_words(F.col("wording")),
    )
    spans = bands.withColumns(
        {
            "start": votes[0]["place"].cast("bigint"),
            "end": (F.element_at(votes, -1)["place"] + F.col("size")).cast("bigint"),
            "edits": edit_distance,
        }
    ).filter(F.col("edits") <= F.col("max_edits"))

    window = Window.partitionBy("doc_key", "template").orderBy("band")
    edits = F.col("edits")
    band = F.col("band")
    max_edits = F.col("max_edits")
    suppressed = [
        (band - F.lag(band).over(window) <= max_edits)
        & (F.lag(edits).over(window) <= edits),
        (F.lead(band).over(window) - band <= max_edits)
        & (F.lead(edits).over(window) < edits),
    ]
    best_spans = spans.withColumn(
        "beaten", F.coalesce(suppressed[0] | suppressed[1], F.lit(False))
    ).filter("edits = 0 OR NOT beaten")
    return best_spans.withColumn("score", 1 - edits / F.size("wording"))
