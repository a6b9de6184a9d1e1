"""Argument validation. Checks inspect only Python values and schemas, so they run before any data is read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from numbers import Integral

ColumnNames = str | Sequence[str]


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_positive(name: str, value: int) -> int:
    """Validate that ``value`` is a positive integer and return it."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, got {value!r}")
    return int(value)


def validate_num_partitions(num_partitions: int | None) -> None:
    """Validate that the partition count is a positive integer, or None to let Spark choose."""
    if num_partitions is not None:
        require_positive("num_partitions", num_partitions)


def require_unreserved(names: Iterable[str], reserved: Iterable[str]) -> None:
    """Raise ``ValueError`` if an input column name collides with a reserved result column name, ignoring case."""
    reserved_lower = {name.lower() for name in reserved}
    collisions = [name for name in names if name.lower() in reserved_lower]
    if collisions:
        raise ValueError(
            f"the names {collisions} are used by result columns; rename these columns first"
        )
