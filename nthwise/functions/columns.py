"""Helpers for building column references and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
