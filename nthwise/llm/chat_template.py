"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.llm.columns import let, cumulative_sums, substrings
from nthwise.plans.search import evaluate_once


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    These delimiters and the ``reserved`` strings are control strings. Roles and texts are escaped by inserting a
    backslash after the first character of each control string and after every backslash. Escaping is lossless and
    prevents text from injecting a turn.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for (i, control), (j, other) in product(enumerate(self.controls), repeat=2):
            overlaps = any(
                other.startswith(control[start:]) for start in range(1, len(control))
            )
            if (
                len(control) < 2
                or "\\" in control
                or overlaps
                or (i != j and control in other)
            ):
                raise ValueError(
                    "control strings need two characters and no backslash, and must not overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        rendered_turns = F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), "")
        return F.transform(
            rendered_turns,
            lambda turn: let(F.split(turn, rf"\Q{self.separator}\E"), parse_turn),
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return F.transform(
            substrings(formatted, loss_spans), lambda text: self.unescape(text)
        )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Render each conversation's canonical ``turns``, returning ``conv_id``, ``formatted`` and ``loss_spans``.

    Each ``target_role`` turn gets a span (``start`` and exclusive ``end``, in code points) covering its text without
    delimiters. Null roles and texts are treated as empty. Empty ``turns`` yield empty text; null ``turns`` yield nulls.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[name], F.lit("")))
            for name in ("role", "text")
        )
        header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
        return F.struct(
            header.alias("head"),
            text.alias("text"),
            (turn["role"] == target_role).alias("learned"),
        )

    def get_loss_span(part: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        return F.when(
            part["learned"],
            F.struct((end - F.length(part["text"])).alias("start"), end.alias("end")),
        )

    with_parts = evaluate_once(
        chats.select("conv_id", "turns"), "parts", F.transform("turns", render_turn)
    )
    rendered_turns = F.transform(
        "parts",
        lambda part: F.concat(part["head"], part["text"], F.lit(template.closing)),
    )
    turn_ends = cumulative_sums(
        F.transform(rendered_turns, lambda turn: F.length(turn))
    )
    spans = F.array_compact(F.zip_with("parts", turn_ends, get_loss_span))
    return with_parts.select(
        "conv_id",
        F.array_join(rendered_turns, "").alias("formatted"),
        spans.alias("loss_spans"),
    )
