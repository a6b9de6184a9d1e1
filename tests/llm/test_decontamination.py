"""All questions in this module are synthetic test data."""

import re

from nthwise.llm.decontamination import (
    decontaminate,
    find_contamination,
    flag_contaminated,
)
from nthwise.sources.tables import read_table
from tests.helpers import assert_rows, table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    collect_by_id,
    documents,
    generate_prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the old market and pays {} for a basket of pears. {} meets {} on the way home and carries "
    "the basket for {} {}. How far does {} carry the basket alone?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Ann", "3", "miles", "$4.50", "Bob", "Ann", "one", "mile", "Ann"
)
SHORT = "which river runs through the old town of bruges"


def make_benchmark(spark):
    return table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, ORIGINAL),
            (1, ORIGINAL),
            (2, SHORT),
            (3, None),
            (4, ""),
            (None, "too short"),
        ],
    )


def test_detects_copies_with_consistent_slot_substitutions(spark, any_scale):
    cases = {
        ORIGINAL: False,
        f"{generate_prose(1, 100_000)} {ORIGINAL}": False,
        ORIGINAL.upper().replace(" ", "!!\n"): False,
        ORIGINAL.lower(): False,
        ORIGINAL.title(): False,
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200", "km", "€7", "Carl", "Zoë", "12", "km", "Zoë"
        ): True,
        QUESTION_TEMPLATE.format(
            "Zoë", "9", "km", "€7", "Carl", "Dan", "12", "km", "Eve"
        ): None,
        QUESTION_TEMPLATE.format(
            "Zoë", "9", "km", "€7", "Zoë", "Zoë", "12", "km", "Zoë"
        ): None,
        QUESTION_TEMPLATE.format(
            "Zoë", "9", "km", "€7", "Carl", "Zoë", "12", "hours", "Zoë"
        ): None,
        " ".join(ORIGINAL.split()[15:27]): None,
        generate_prose(2, 500): None,
    }
    matches = find_contamination(documents(spark, cases), make_benchmark(spark))
    expected = {
        doc_id: (1, reparameterised)
        for doc_id, reparameterised in enumerate(cases.values())
        if reparameterised is not None
    }
    assert collect_by_id(matches, "item_id", "reparameterised") == expected
    assert_jvm_only_plan(matches)


def test_partial_and_edited_copies_match_by_verbatim_word_count(spark):
    words = generate_prose(3, 60).split()
    variants = [
        words[10:23],
        words[10:22],
        [*words[:9], "new", *words[9:18]],
        SHORT.split(),
        SHORT.split()[1:],
    ]
    benchmark = table(spark, ITEMS_SCHEMA, [(1, " ".join(words)), (2, SHORT)])
    matches = find_contamination(
        documents(spark, [" ".join(variant) for variant in variants]), benchmark
    )
    assert collect_by_id(matches, "item_id", "verbatim_words") == {
        0: (1, 13),
        2: (1, 18),
        3: (2, 9),
    }


def test_numeric_sequence_matches_only_itself(spark):
    primes = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
    other_numbers = " ".join(map(str, range(100)))
    matches = find_contamination(
        documents(spark, [primes, other_numbers]),
        table(spark, ITEMS_SCHEMA, [(1, primes)]),
    )
    assert collect_by_id(matches, "item_id") == {0: 1}


def test_sample_corpus_flags_are_consistent_with_naive_ngram_search(spark, data_root):
    docs, benchmark = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "benchmark")
    )

    def extract_ngrams(text: str, size: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(size))))

    def find_overlapping_doc_ids(size: int) -> set:
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text, size) for item in benchmark.collect())
        )
        return {
            row.doc_id
            for row in docs.collect()
            if extract_ngrams(row.text, size) & benchmark_ngrams
        }

    flagged_ids = {
        doc_id
        for doc_id, flag in collect_by_id(
            flag_contaminated(docs, benchmark), "contaminated"
        ).items()
        if flag
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(8)
    )


def test_edge_case_rows_and_empty_inputs(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "clean"), (None, "clean")]
    contaminated_rows = [(20, SHORT), (20, SHORT), (None, ORIGINAL)]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark = make_benchmark(spark)
    expected_flags = [(doc_id, False, 0) for doc_id, _ in clean_rows] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_rows
    ]
    assert_rows(
        flag_contaminated(docs, benchmark).select("doc_id", "contaminated", "n_items"),
        expected_flags,
    )
    assert_rows(
        decontaminate(docs, benchmark),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )
    assert decontaminate(docs, benchmark.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
