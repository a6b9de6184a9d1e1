"""Detect benchmark items in documents, either verbatim or with substituted numbers, names and units.

Both sides are normalized to templates with typed placeholders: "Ann walks 3 km" and "Bob walks 12 miles" both become
"<name> walks <number> <unit>". Sliding windows (n-grams) of the templates are joined by hash. Hits at the same offset
form an alignment, whose substitutions must be consistent: each name or unit in the item always maps to the same word,
and distinct names map to distinct words. Numbers are unconstrained, since two quantities are often equal by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.functions.text import lower_case
from nthwise.llm.bloom import join_on_hash
from nthwise.llm.columns import matches, window_starts
from nthwise.llm.corpus import texts, without
from nthwise.plans.search import evaluate_once
from nthwise.plans.workspace import materialize

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[$€£¥](?= ?[0-9])|(?<=[0-9] ?)[$€£¥%]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion""".split()
# Units of length, mass, volume, time and currency. _UNIT_NOUNS also match with a plural "s".
_UNIT_SIGNS = "mm cm m km ft foot feet inch inches mph mg g kg lb lbs oz ml percent % $ € £ ¥ yen".split()
_UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ton
    ounce pound liter litre cup gallon second minute hour day week month year cent dollar euro degree""".split()
# Common English sentence starters, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """the an this that these those there it he she they we you his her their if when what which who why how
    where in on at for to of by with from after before then each every and but is are was do does find calculate
    compute solve suppose given let""".split()


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Text is compared in windows of ``window`` words. A match requires ``min_words`` verbatim words, or that many
    consistently aligned words that also cover ``min_share`` of the item. Items shorter than ``min_words`` must match
    in full, and items shorter than one window never match. Windows that are more than half placeholders are too
    generic and only match verbatim.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``doc_key``, ``item_id``, ``item_words``, ``matched_words``, ``verbatim_words`` and
    ``reparameterised``. Matching ignores case, punctuation and whitespace. Null and empty texts never match, and
    duplicate rows count once. Documents are scanned once and only hits are shuffled, plus a few Bloom filter false
    positives if the benchmark is too large to broadcast.
    """
    size = config.window
    item_words = F.col("item_words")
    templated = _with_templates(texts(docs).select("doc_key", "text"))
    windows = templated.withColumn(
        "place", F.explode(window_starts(F.size("words"), size))
    ).select(
        "doc_key",
        "place",
        _window_key("template", size).alias("key"),
        _slice_window("words", size).alias("found"),
    )
    hits = join_on_hash(
        windows, materialize(_build_benchmark_windows(benchmark, size)), "key"
    )

    aligned_words = hits.select(
        *("doc_key", "item_key", "item_words", "at"),
        (F.col("place") - F.col("at")).alias("offset"),
        (F.col("wanted") == F.col("found")).alias("verbatim"),
        F.posexplode(F.arrays_zip("kind", "wanted", "found")).alias("step", "word"),
    ).filter(
        F.col("word.kind").isin(_NUMBER, _NAME, _UNIT)
        | (F.col("word.wanted") == F.col("word.found"))
    )
    item_position = F.col("at") + F.col("step")
    alignments = aligned_words.groupBy("doc_key", "item_key", item_words, "offset").agg(
        F.collect_set(item_position).alias("matched"),
        F.collect_set(F.when(F.col("verbatim"), item_position)).alias("verbatim"),
        _is_consistent_alignment().alias("consistent"),
    )

    def count_unique(positions: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_set(F.sort_array(positions))))
        ).cast("bigint")

    matched = F.col("matched_words")
    verbatim = F.col("verbatim_words")
    pairs = alignments.groupBy("doc_key", "item_key", item_words).agg(
        count_unique(
            F.when(F.col("consistent"), F.col("matched")).otherwise(F.col("verbatim"))
        ).alias("matched_words"),
        count_unique(F.col("verbatim")).alias("verbatim_words"),
    )
    min_words = F.least(F.lit(config.min_words), item_words)
    leaks = pairs.filter(
        (verbatim >= min_words)
        | (matched >= F.greatest(min_words, config.min_share * item_words))
    )
    return leaks.select(
        *(
            "doc_key.doc_id",
            "doc_key",
            F.col("item_key.doc_id").alias("item_id"),
            item_words,
            matched,
            verbatim,
        ),
        (matched > verbatim).alias("reparameterised"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``n_reparameterised`` and ``matched_words`` for every row."""
    metrics = {
        "n_items": F.count("*"),
        "n_reparameterised": F.count_if("reparameterised"),
        "matched_words": F.sum("matched_words"),
    }
    leaks = (
        find_contamination(docs, benchmark, config)
        .groupBy("doc_key")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return (
        texts(docs)
        .join(leaks, "doc_key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            *(F.zeroifnull(name).alias(name) for name in metrics),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the remaining rows and all columns unchanged."""
    return without(docs, find_contamination(docs, benchmark, config))


def _with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased ``words`` and a ``template`` array with one entry per word."""
    units = [*_UNIT_SIGNS, *_UNIT_NOUNS, *(noun + "s" for noun in _UNIT_NOUNS)]

    def mask_token(token: Column, word: Column) -> Column:
        return (
            F.when(word.isin(units), _UNIT)
            .when(word.between("0", ":") | word.isin(_NUMBER_WORDS), _NUMBER)
            .when(
                (token != word)
                & ~word.isin(_SENTENCE_STARTERS)
                & token.rlike(_CAPITALISED),
                _NAME,
            )
            .otherwise(word)
        )

    tokenized = evaluate_once(df, "tokens", matches(F.col("text"), _TOKEN)).filter(
        F.size("tokens") > 0
    )
    lowercased = evaluate_once(
        tokenized, "words", F.split(lower_case(F.array_join("tokens", " ")), " ")
    )
    return evaluate_once(
        lowercased, "template", F.zip_with("tokens", "words", mask_token)
    ).drop("text", "tokens")


def _slice_window(column: str, size: int) -> Column:
    return F.slice(column, F.col("place") + 1, size)


def _window_key(template_col: str, size: int) -> Column:
    entries, words = (
        [F.get(name, F.col("place") + i) for i in range(size)]
        for name in (template_col, "words")
    )
    n_placeholders = reduce(
        add, (entry.startswith("<").cast("int") for entry in entries)
    )
    return F.when(2 * n_placeholders > size, F.xxhash64(*words)).otherwise(
        F.xxhash64(*entries)
    )


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Explode items into windows, with a row per join key to match original-case, single-case and title-case text."""
    items = texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    templated = _with_templates(
        items.select(F.col("doc_key").alias("item_key"), "text").distinct()
    )
    names_unmasked = F.zip_with(
        "template",
        "words",
        lambda entry, word: F.when(entry == _NAME, word).otherwise(entry),
    )
    with_variants = evaluate_once(templated, "nameless", names_unmasked)
    keys = F.array_distinct(
        F.array(
            *(_window_key(column, size) for column in ("template", "nameless", "words"))
        )
    )
    return with_variants.withColumn(
        "place", F.explode(window_starts(F.size("words"), size))
    ).select(
        F.explode(keys).alias("key"),
        "item_key",
        F.size("words").cast("bigint").alias("item_words"),
        F.col("place").alias("at"),
        _slice_window("words", size).alias("wanted"),
        _slice_window("template", size).alias("kind"),
    )


def _is_consistent_alignment() -> Column:
    """Build an aggregate over aligned words that checks names map one-to-one and each unit maps to a single word."""

    def count_distinct(kind: str, *fields: str) -> Column:
        words = [F.col(f"word.{field}") for field in fields]
        normalized = (
            [F.regexp_replace(word, "s$", "") for word in words]
            if kind == _UNIT
            else words
        )
        return F.size(
            F.collect_set(
                F.when(F.col("word.kind") == kind, F.concat_ws(" ", *normalized))
            )
        )

    n_name_pairs = count_distinct(_NAME, "wanted", "found")
    one_to_one = (n_name_pairs == count_distinct(_NAME, "wanted")) & (
        n_name_pairs == count_distinct(_NAME, "found")
    )
    return one_to_one & (
        count_distinct(_UNIT, "wanted", "found") == count_distinct(_UNIT, "wanted")
    )
