"""Test each pipeline stage on edge cases, and the full run on known cases. All texts and credentials are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nthwise.llm.jobs import VOCABULARY
from nthwise.llm.token_pieces import ID_TYPE, resolve_tokenizer_path
from tests.helpers import assert_rows, table
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, generate_prose

ITEM = generate_prose(90, 30)
CLEAN = generate_prose(1, 60)
LONG = generate_prose(2, 40_000)
COPIED = generate_prose(3, 200)
ANONYMOUS = generate_prose(4, 60)
LEAKED = f"{generate_prose(5, 40)} {ITEM} {generate_prose(6, 40)}"
SECRET, MASKED = (
    f"{generate_prose(7, 40)} password={value} {generate_prose(8, 40)}"
    for value in ("MadeUpForThisTest1", "[REDACTED]")
)
WITH_MENU = f"Home | About | Contact\n{generate_prose(9, 60)}"

ROWS = [
    *(
        (1, CLEAN),
        (1, CLEAN),
        (2, LONG),
        (4, COPIED.replace(" ", "  ")),
        (3, COPIED),
        (5, LEAKED),
        (6, SECRET),
    ),
    *((7, WITH_MENU), (8, None), (9, ""), (None, ANONYMOUS)),
]


def expected_rows(
    dropped_ids: set = frozenset(), rewritten: dict | None = None
) -> list[tuple]:
    return [
        (doc_id, (rewritten or {}).get(doc_id, text))
        for doc_id, text in ROWS
        if doc_id not in dropped_ids
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    items = [(1, ITEM), (1, ITEM), (2, None), (None, "")]
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.quality_rules,
            expected_rows({8, 9}, {7: generate_prose(9, 60)}),
        ),
        (corpus_pipeline.near_dedup, expected_rows({4, 9})[1:]),
        (corpus_pipeline.decontamination, expected_rows({5})),
        (corpus_pipeline.secret_scan, expected_rows(rewritten={6: MASKED})),
    ],
    ids=lambda value: getattr(value, "__name__", "rows"),
)
def test_stage_preserves_schema_and_changes_only_targeted_rows(
    spark, corpus_dir, stage, expected
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = stage(spark, docs, corpus_dir)
    assert result.dtypes == docs.dtypes
    assert_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_packing_emits_pieces_for_every_row(spark, corpus_dir):
    packed = corpus_pipeline.packing(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert_rows(
        packed.filter("piece = 0").select("doc_id"), [(doc_id,) for doc_id, _ in ROWS]
    )
    assert_rows(
        packed.filter("doc_id IN (8, 9)").select("length", "ids"), [(1, bytes(4))] * 2
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = documents(spark, [])
    assert [
        stage(spark, empty_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_packed_token_ids_match_cleaned_texts(spark, corpus_dir):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    cleaned_rows = expected_rows({4, 5, 8, 9}, {6: MASKED, 7: generate_prose(9, 60)})
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in cleaned_rows
    }
