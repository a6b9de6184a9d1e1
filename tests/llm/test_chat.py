"""All conversations in this module are synthetic test data."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from nthwise.llm.chat_layouts import LAYOUTS, FieldTurn, Layout, normalize_conversations
from nthwise.llm.chat_template import ChatTemplate, format_chats
from nthwise.llm.jobs import chat_digests
from tests.helpers import assert_rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_jvm_only_plan

RECORDS_SCHEMA = "conv_id bigint, record string, turns string, layout string"
CHATS_SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>"
TURN_ROWS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, record string"
)
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def convert_records(spark, records, layouts=LAYOUTS):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    records_df = table(
        spark,
        RECORDS_SCHEMA,
        [(conv_id, text, "clash", "clash") for conv_id, text in enumerate(texts)],
    )
    return normalize_conversations(records_df, layouts).orderBy("conv_id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    def text_parts(*texts: str) -> list[dict]:
        return [{"type": "text", "text": text} for text in texts]

    records = {
        "messages": {
            "id": 7,
            "messages": [
                {"role": role, "content": text, "name": "x"} for role, text in EXCHANGE
            ],
        },
        "message_parts": {
            "messages": [
                {"role": role, "content": text_parts(text, "")}
                for role, text in EXCHANGE
            ]
        },
        "contents": {
            "contents": [
                {"role": "user", "parts": text_parts("Q")},
                {"role": "model", "parts": text_parts("A")},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "instruction_output": {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "system": None,
        },
        "instruction_response": {"instruction": "Q", "response": "A"},
        "prompt_completion": {
            "completion": "A",
            "prompt": "Q",
            "meta": {"question": "nested, so of no layout"},
        },
        "prompt_response": {"prompt": "Q", "response": "A"},
        "question_answer": {"question": "Q", "answer": "A"},
    }
    assert [
        (row.layout, row.turns) for row in convert_records(spark, records.values())
    ] == [(name, EXCHANGE) for name in records]


def test_optional_fields_and_nulls(spark):
    (row,) = convert_records(
        spark, [{"system": "S", "instruction": "Q", "input": "I", "output": None}]
    )
    assert row.turns == [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")]


def test_unrecognized_records_are_preserved_and_parse_with_custom_layout(spark):
    records = [
        {"data": {"ask": "Q", "tell": "A"}, "tags": [["x"]]},
        None,
        "",
        "{broken",
        "[1]",
        {"prompt": "Q"},
    ]
    rows = convert_records(spark, records)
    assert [(row.layout, row.turns) for row in rows] == [(None, None)] * len(records)
    assert rows[0].paths == ["data.ask", "data.tell", "tags[][]"]
    custom_layout = Layout(
        "own",
        (FieldTurn("user", ("data.ask",)), FieldTurn("assistant", ("data.tell",))),
    )
    assert (
        convert_records(spark, records, [*LAYOUTS, custom_layout])[0].turns == EXCHANGE
    )
    with pytest.raises(ValueError, match="two layouts"):
        convert_records(
            spark, records, [custom_layout, Layout("twin", custom_layout.parts)]
        )


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    chats = table(
        spark,
        CHATS_SCHEMA,
        [(1, [("user", "😀</s>"), ("assistant", "a\\b")]), (2, []), (3, None)],
    )
    expected_text = "<s>user<|text|>😀<\\/s></s><s>assistant<|text|>a\\\\b</s>"
    rows = format_chats(chats).orderBy("conv_id").collect()
    assert rows == [(1, expected_text, [(45, 49)]), (2, "", []), (3, None, None)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(8)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        *"\\\\<>[/s$\n😀",
        "<\\/s>",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    formatted = F.col("formatted")
    result = format_chats(
        table(spark, CHATS_SCHEMA, list(enumerate(chats))), template
    ).select(
        "conv_id",
        formatted,
        template.read_turns(formatted),
        template.read_learned(formatted, F.col("loss_spans")),
    )
    for conv_id, text, turns, loss_texts in result.collect():
        assert turns == chats[conv_id] and loss_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert [text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError, match="must not overlap"):
        ChatTemplate(opening="<<", closing=">>")


def test_chat_digests_handles_edge_case_rows(spark):
    chats = {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        2: [
            ("", "no role"),
            ("assistant", "a"),
            ("assistant", "a"),
            ("user", "b"),
            ("user", "unnumbered"),
        ],
        3: [("assistant", "é" * 3_000_000)],
        4: [("assistant", f"turn {turn}") for turn in range(20_000)],
        None: [("user", "stray")],
    }
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "unnumbered"),
        (2, 5, "user", "b"),
        (2, -1, None, "no role"),
    ]
    rows += [(2, 5, "assistant", "a")] * 2
    rows += [
        (conv_id, turn, *message)
        for conv_id in (3, 4, None)
        for turn, message in enumerate(chats[conv_id])
    ]

    def expected_digests(conv_id, turns) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return conv_id, len(turns), full_digest, len(loss_text), loss_digest

    result = chat_digests(
        table(spark, TURN_ROWS_SCHEMA, [(*row, "clash") for row in rows]).repartition(4)
    )
    assert_rows(
        result.drop("formatted_chars"),
        [expected_digests(*chat) for chat in chats.items()],
    )
    assert_jvm_only_plan(result)
    assert chat_digests(table(spark, TURN_ROWS_SCHEMA, [])).collect() == []
