import random

import numpy as np
import pyarrow as pa
import pytest

from nthwise.llm import superkmers
from nthwise.llm.substring_dedup import remove_repeated_passages
from nthwise.llm.superkmers import FREQUENT_BITS, Partitioning, Words
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words_of,
)


def reference_remove_passages(texts, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for index, word in enumerate(words) if index not in removed],
        )
    return results


def corpus() -> list[str | None]:
    rng = random.Random(6)
    passages = [generate_prose(100 + size, size) for size in (5, 19, 20, 21, 60, 60)]
    mixed_texts = [
        rng.choice([" ", "\n", " \t"]).join(
            rng.choice([*passages, generate_prose(seed, 15)]) for _ in range(4)
        )
        for seed in range(120)
    ]
    small_vocab_texts = [" ".join(rng.choices("ab", k=2000)) for _ in range(3)]
    return [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *small_vocab_texts,
        "x " * 100,
        passages[-1].upper(),
        *[generate_prose(7, 80)] * 60,
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 2 << 20), (20, 2000), (3, 2000), (1, 2 << 20)]
)
def test_passage_removal_matches_reference(spark, window, bucket_bytes):
    texts = corpus()
    result_df = remove_repeated_passages(
        documents(spark, texts, 8), window, bucket_bytes
    )
    actual = collect_by_id(result_df, "n_words", "n_removed", "text")
    assert {
        doc_id: (*row[:2], words_of(row[2])) for doc_id, row in actual.items()
    } == reference_remove_passages(texts, window)


def test_scans_entire_long_text_and_preserves_whitespace(spark, any_scale):
    long_text = generate_prose(1, 400_000)
    passage = generate_prose(2, 20)
    docs_df = documents(
        spark, [f"{long_text}\n{passage}", f" a\tb\n{passage}\n\nc  d\n"]
    )
    assert collect_by_id(remove_repeated_passages(docs_df), "text") == {
        0: f"{long_text}\n{passage}",
        1: " a\tb\nc  d\n",
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text_a = generate_prose(1, 30)
    text_b = generate_prose(2, 30)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (9, text_a),
        (9, text_a),
        (5, f"{text_b} a"),
        (5, f"{text_b} b"),
        (6, None),
    ]
    expected = [(None, 30), (4, 0), (4, 0), (9, 30), (9, 30), (5, 0), (5, 30), (6, 0)]
    for num_partitions in (1, 8):
        result_df = remove_repeated_passages(documents(spark, rows, num_partitions))
        assert_rows(result_df.select("doc_id", "n_removed"), expected)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_distinguishes_windows_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        superkmers,
        "rolling_hashes",
        lambda hashes, size: np.zeros(len(hashes), np.uint64),
    )
    words = Words.of(pa.array(["a b c a b d a b c"]))
    starts = words.starts(3)
    assert np.flatnonzero(words.repeats(starts, 3, starts)).tolist() == [6]


def test_packs_windows_into_superkmers_and_salts_frequent_windows():
    def get_buckets(text: str, doc_id: int, frequent_mask: int) -> list[int]:
        partitioning = Partitioning(
            20,
            4,
            10**9,
            np.full(FREQUENT_BITS // 64, frequent_mask).view(np.uint64),
            b"",
        )
        batch = pa.record_batch({"order": [doc_id], "text_hash": [1], "text": [text]})
        return partitioning.pack(batch)["bucket"].to_pylist()

    assert len(get_buckets(generate_prose(1, 2000), 0, frequent_mask=0)) < 2000 / 7
    assert (
        len(
            {
                get_buckets(generate_prose(1, 20), doc_id, frequent_mask=0)[0]
                for doc_id in range(32)
            }
        )
        == 1
    )
    assert (
        len(
            {
                get_buckets(generate_prose(1, 20), doc_id, frequent_mask=-1)[0]
                for doc_id in range(32)
            }
        )
        == 32
    )
