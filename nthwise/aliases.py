"""Support for arbitrary column names by temporarily aliasing them while an operator runs."""

from __future__ import annotations

import functools
import inspect
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from nthwise.arguments import as_name_list, require_unreserved

# Names that operators use for intermediate columns.
_INTERNAL_COLUMN_NAMES = {
    *(
        "value",
        "n",
        "n_before",
        "n_tied",
        "n_total",
        "rank",
        "mark",
        "position",
        "col_index",
    ),
    *("own", "new", "old", "median", "sketch", "part"),
}


class ColumnAliases:
    """Temporary aliases for column names that need quoting or could collide with an operator's internal columns."""

    def __init__(self, names: Iterable[str]):
        unsafe_names = [
            name
            for name in names
            if name.lower() in _INTERNAL_COLUMN_NAMES
            or not re.fullmatch(r"\w+", name, re.ASCII)
        ]
        self._plain = {
            name: f"_named{index}" for index, name in enumerate(unsafe_names)
        }

    def of(self, names: Iterable[str]) -> list[str]:
        return [self._plain.get(name, name) for name in names]

    def hide(self, df: DataFrame) -> DataFrame:
        """Rename unsafe columns to their aliases."""
        return df.toDF(*self.of(df.columns)) if self._plain else df

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original column names. Raise ``ValueError`` if one collides with a result column."""
        if not self._plain:
            return df
        original_names = {
            alias: name for name, alias in self._plain.items() if alias in df.columns
        }
        require_unreserved(original_names.values(), df.columns)
        return df.toDF(*[original_names.get(name, name) for name in df.columns])


def with_column_aliases(*column_params: str) -> Callable:
    """Decorate an operator so that the columns named in these of its parameters may be called anything."""

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        signature = inspect.signature(operator)

        @functools.wraps(operator)
        def wrapper(*args, **kwargs) -> DataFrame:
            bound_args = signature.bind(*args, **kwargs).arguments
            aliases = ColumnAliases(
                name
                for param in column_params
                for name in as_name_list(bound_args.get(param, ()))
            )
            for param, argument in bound_args.items():
                if isinstance(argument, DataFrame):
                    bound_args[param] = aliases.hide(argument)
                elif (
                    param in (*column_params, "value", "weight")
                    and argument is not None
                ):
                    aliased_names = aliases.of(as_name_list(argument))
                    bound_args[param] = (
                        aliased_names[0] if isinstance(argument, str) else aliased_names
                    )
            return aliases.restore(operator(**bound_args))

        return wrapper

    return decorator
