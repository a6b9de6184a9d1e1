import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from nthwise.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from nthwise.llm.token_pieces import (
    ID_TYPE,
    Encoder,
    token_pieces,
    resolve_tokenizer_path,
)
from tests.helpers import assert_rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def validated_sequence_lengths(packed, capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for row in packed.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return sorted(sum(length for _, length in pieces) for pieces in sequences.values())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_pieces_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(5)
    fragments = [
        *"aAΣσİ'sé1,!😀́  \x1f\x85 \n\t\x0b",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30_000), "a " * 63, "a " * 64]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        pieces = enumerate(np.split(ids, range(64, len(ids), 64)))
        expected += [
            (doc_id, index, 64 * index, len(piece), piece.tobytes())
            for index, piece in pieces
        ]
    assert_rows(
        token_pieces(documents(spark, rows), resolve_tokenizer_path(vocabulary), 64),
        expected,
    )


@pytest.mark.parametrize("cache_bytes", [0, 1000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(cache_bytes):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encoder = Encoder(tokenizer.to_str(), cache_bytes)
    for texts in (
        [""],
        [generate_prose(1, 200)],
        EDGE_CASE_TEXTS[1:],
        [generate_prose(2, 9000), generate_prose(1, 200)],
        [generate_prose(1, 200)],
        [" "],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        for text_type in (pa.string(), pa.large_string()):
            encoded = encoder.encode(pa.array(texts, text_type))
            assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected


def test_assigns_piece_to_best_fit_bin(spark):
    pieces = table(spark, "length bigint", [(6,), (8,), (2,), (3,), (1,)]).coalesce(1)
    assert validated_sequence_lengths(
        pack_pieces(pieces, PackingConfig(10, slack=0)), 10
    ) == [10, 10]


def test_underfilled_bins_are_merged_hierarchically_across_partitions(spark, any_scale):
    pieces = spark.range(40, numPartitions=40).selectExpr("id", "5 AS length")
    assert (
        len(
            validated_sequence_lengths(
                pack_pieces(pieces, PackingConfig(100, slack=0)), 100
            )
        )
        == 2
    )
    assert (
        len(
            validated_sequence_lengths(
                pack_pieces(
                    pieces, PackingConfig(200, slack=0, group_items=8, fan_in=2)
                ),
                200,
            )
        )
        == 1
    )


@pytest.mark.parametrize(("shortest", "longest"), [(1, 100), (51, 60)])
def test_each_piece_is_packed_exactly_once_with_small_groups(spark, shortest, longest):
    rng = random.Random(2)
    rows = [
        (i // 2 or None, rng.randint(shortest, longest), "row", -1) for i in range(2000)
    ]
    pieces = table(
        spark, "`a.b` bigint, length bigint, row string, offset int", rows
    ).repartition(5)
    packed = pack_pieces(pieces, PackingConfig(100, slack=1, group_items=128, fan_in=4))
    assert_rows(packed.drop("sequence_id", "offset"), [row[:3] for row in rows])
    lower_bound = max(
        sum(row[1] for row in rows) / 100, sum(row[1] > 50 for row in rows)
    )
    assert len(validated_sequence_lengths(packed, 100)) <= 1.08 * lower_bound


def test_assembled_sequences_unpack_to_original_pieces(spark):
    docs = documents(spark, [generate_prose(n, 3 * n) for n in range(30)])
    pieces = token_pieces(docs, resolve_tokenizer_path("word_bpe_49k.json"), 50)
    unpacked = []
    for sequence in assemble_sequences(
        pack_pieces(pieces, PackingConfig(50, slack=0))
    ).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, ID_TYPE),
            list(accumulate(sequence.lengths))[:-1],
        )
        unpacked += [
            (doc_id, part.tobytes())
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    assert_rows(pieces.select("doc_id", "ids"), unpacked)


def test_documents_are_tokenized_and_packed_in_one_step(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 3000),
                *(generate_prose(n, n) for n in range(30)),
            ]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    docs = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    packed = pack_documents(docs, tokenizer_path, PackingConfig(50, slack=0))
    assert_rows(
        packed.drop("sequence_id", "offset"),
        token_pieces(docs, tokenizer_path, 50).toArrow(),
    )
    sequence_lengths = validated_sequence_lengths(packed, 50)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 50 + 3
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="every length must be from 1 to 10"):
        pack_pieces(table(spark, "length bigint", [(length,)]), PackingConfig(10))


def test_empty_input(spark):
    assert (
        pack_pieces(
            token_pieces(
                documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
            )
        ).collect()
        == []
    )
