"""Normalize chat data in mixed layouts to canonical turns, an array of ``role`` and ``text`` structs.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. The fingerprint selects a
declarative layout that maps fields to turns. Fields not referenced by any layout are excluded from the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.plans.search import evaluate_once

# Maps dataset-specific role names to canonical roles.
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _text(value: Column, path: str) -> Column:
    """Extract the string at ``path``, concatenating the elements for array paths such as ``parts[].text``."""
    array_path, separator, element_path = path.partition("[].")
    if not separator:
        return _get_variant_field(value, path)
    return F.array_join(
        F.transform(
            _get_variant_field(value, array_path, "array<variant>"),
            lambda part: _text(part, element_path),
        ),
        "",
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class FieldTurn:
    """A fixed-role turn built from fields joined by blank lines. Omitted if all fields are optional and empty."""

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        field_texts = [
            F.nullif(_text(record, path), F.lit(""))
            for path in self.required + self.optional
        ]
        turns = F.array(_turn(F.lit(self.role), F.concat_ws("\n\n", *field_texts)))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class ListTurns:
    """One turn per array element. If ``rename`` is set, role aliases are mapped to canonical roles."""

    array: str
    role: str
    text: str
    rename: bool = False
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    def turns(self, record: Column) -> Column:
        role_map = F.create_map(*map(F.lit, chain(*_ROLE_ALIASES.items())))

        def parse_turn(element: Column) -> Column:
            role = _get_variant_field(element, self.role)
            return _turn(
                F.coalesce(role_map[role], role) if self.rename else role,
                _text(element, self.text),
            )

        return F.transform(
            _get_variant_field(record, self.array, "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A named conversation schema, with its parts listed in turn order."""

    name: str
    parts: tuple[FieldTurn | ListTurns, ...]

    def shapes(self) -> list[list[str]]:
        """Return every valid combination of field paths for this layout, each as a sorted list."""
        required = {path for part in self.parts for path in part.required}
        optional = {path for part in self.parts for path in part.optional}
        optional_subsets = chain.from_iterable(
            combinations(optional, count) for count in range(len(optional) + 1)
        )
        return [sorted(required.union(subset)) for subset in optional_subsets]


def _single_exchange_layout(
    name: str, question: str, answer: str, *context: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM,
            FieldTurn("user", (question,), context),
            FieldTurn("assistant", (answer,)),
        ),
    )


_SYSTEM = FieldTurn("system", optional=("system", "system_prompt"))
LAYOUTS = (
    Layout("messages", (_SYSTEM, ListTurns("messages", "role", "content"))),
    Layout("message_parts", (_SYSTEM, ListTurns("messages", "role", "content[].text"))),
    Layout(
        "contents",
        (_SYSTEM, ListTurns("contents", "role", "parts[].text", rename=True)),
    ),
    Layout(
        "speakers", (_SYSTEM, ListTurns("conversations", "from", "value", rename=True))
    ),
    _single_exchange_layout("instruction_output", "instruction", "output", "input"),
    _single_exchange_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    _single_exchange_layout("prompt_completion", "prompt", "completion"),
    _single_exchange_layout("prompt_response", "prompt", "response"),
    _single_exchange_layout("question_answer", "question", "answer", "context"),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` into ``paths``, ``fingerprint``, ``layout`` and ``turns``, keeping its ``conv_id``.

    The conversion is row-wise and needs no shuffle. Null roles and texts become empty strings. Null, malformed and
    unrecognized records are kept with null ``layout`` and ``turns``; use their ``paths`` to see which layout to add.
    """
    layout_map: dict[str, str] = {}
    for layout in layouts:
        for shape in layout.shapes():
            if (
                layout_map.setdefault(
                    hashlib.sha256("\n".join(shape).encode()).hexdigest(), layout.name
                )
                != layout.name
            ):
                raise ValueError(f"two layouts have the fields {shape}")
    known_paths = sorted(
        {path for layout in layouts for shape in layout.shapes() for path in shape}
    )
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1

    parsed = evaluate_once(
        records.select("conv_id", "record"), "parsed", F.try_parse_json("record")
    )
    with_paths = evaluate_once(parsed, "paths", _leaf_paths(F.col("parsed"), max_depth))
    fingerprint = F.sha2(
        F.array_join(F.array_intersect(F.lit(known_paths), "paths"), "\n"), 256
    )
    layout_name = F.create_map(*map(F.lit, chain(*layout_map.items())))[
        F.col("fingerprint")
    ]
    with_layout = evaluate_once(
        with_paths.withColumn("fingerprint", fingerprint), "layout", layout_name
    )
    conversions = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(F.col("parsed")) for part in layout.parts)),
        )
        for layout in layouts
    ]
    converted = evaluate_once(with_layout, "turns", F.coalesce(*conversions))
    return converted.select("conv_id", "paths", "fingerprint", "layout", "turns")


def records_from_rows(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ``record`` per ``conv_id``, in the messages layout.

    Every row becomes a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then role and text.
    Rows with a null ``conv_id`` are grouped only with their exact duplicates, not into a single conversation. Like a
    document, a conversation must fit in one string.
    """
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        F.col("text").alias("content"),
    )
    keyed = df.select(
        "conv_id",
        message.alias("message"),
        F.when(F.isnull("conv_id"), message).alias("stray"),
    )
    grouped = keyed.groupBy("conv_id", "stray").agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    messages = F.transform(
        "messages", lambda msg: msg.dropFields("unnumbered", "turn")
    ).alias("messages")
    return grouped.select(
        "conv_id",
        F.to_json(F.struct(messages), {"ignoreNullFields": "false"}).alias("record"),
    )


def _leaf_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted, distinct paths to a record's scalar values, truncated to ``max_depth`` levels."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(value.try_cast("map<string,variant>"))
        return F.coalesce(
            F.transform(
                fields,
                lambda field: make_node(
                    F.concat_ws(".", path, field["key"]), field["value"]
                ),
            ),
            F.transform(
                value.try_cast("array<variant>"),
                lambda item: make_node(F.concat(path, F.lit("[]")), item),
            ),
            F.array(parent),
        )

    def descend(nodes: Column, _: Column) -> Column:
        return F.flatten(F.transform(nodes, expand_node))

    leaves = F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        F.array(make_node(F.lit(None).cast("string"), record)),
        descend,
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))
