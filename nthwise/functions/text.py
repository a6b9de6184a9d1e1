"""Text tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def lower_case(text: Column) -> Column:
    """Lowercase text using full Unicode case mapping. Unlike plain ``lower``, this never depends on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("binary").cast("string")


def tokenize(text: Column) -> Column:
    """Lowercase text and split it on each ASCII whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped, but an empty string yields one empty
    token. This matches Spark ML's ``Tokenizer``, except that null input returns null instead of raising an error.
    """
    trimmed = F.rtrim(text, F.lit(_ASCII_WHITE_SPACE))
    is_whitespace_only = (trimmed == "") & (text != "")
    return F.when(is_whitespace_only, F.array()).otherwise(
        F.split(lower_case(trimmed), f"[{_ASCII_WHITE_SPACE}]")
    )
