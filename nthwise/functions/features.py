"""Accessors for binary features in arrays, sparse structs and Spark ML vectors. Sparse input is never densified."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType


class FeatureAccessor:
    """Common interface to a feature column, independent of its representation.

    ``active`` holds the 0-based indices of the active features in ascending order, and is valid only for
    rows where :meth:`defect` is null.
    """

    width: Column
    active: Column
    _values: Column

    def defect(self, expected_width: int) -> Column:
        """Return the first error of ``missing``, ``wrong_width``, ``bad_indices``, ``not_binary``; null if valid."""
        non_binary_values = F.array_remove(F.array_remove(self._values, 0.0), 1.0)
        return (
            F.when(_has_null(non_binary_values) | self._lacks_indices(), "missing")
            .when(self.width != expected_width, "wrong_width")
            .when(self._has_bad_indices(), "bad_indices")
            .when(F.array_size(non_binary_values) > 0, "not_binary")
        )

    def _lacks_indices(self) -> Column:
        return F.lit(False)

    def _has_bad_indices(self) -> Column:
        return F.lit(False)


def read_features(column: Column, data_type: DataType) -> FeatureAccessor:
    """Return an accessor for a numeric array, a ``(size, indices, values)`` struct or a Spark ML vector."""
    if isinstance(data_type, VectorUDT):
        return _VectorFeatures(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _ArrayFeatures(column)
    if isinstance(data_type, StructType) and {"size", "indices", "values"} <= set(
        data_type.names
    ):
        return _SparseStructFeatures(column)
    raise TypeError(
        f"features must be a numeric array, a sparse struct or a vector, not {data_type.simpleString()}"
    )


class _ArrayFeatures(FeatureAccessor):
    def __init__(self, values: Column):
        self._values = values.cast("array<double>")
        self.width = F.array_size(values)
        self.active = _dense_active_indices(self._values)


class _SparseStructFeatures(FeatureAccessor):
    def __init__(self, vector: Column):
        self._indices = vector["indices"]
        self._values = vector["values"].cast("array<double>")
        self.width = vector["size"]
        self.active = _sparse_active_indices(self._indices, self._values).cast(
            "array<int>"
        )

    def _lacks_indices(self) -> Column:
        return self.width.isNull() | _has_null(self._indices)

    def _has_bad_indices(self) -> Column:
        indices = self._indices
        return (
            (F.array_size(indices) != F.array_size(self._values))
            | (indices != F.sort_array(F.array_distinct(indices)))
            | (F.array_min(indices) < 0)
            | (F.array_max(indices) >= self.width)
        )


class _VectorFeatures(FeatureAccessor):
    """Accessor for ML vectors. Dense vectors have null size and indices; sparse ones validate indices on creation."""

    def __init__(self, vector: Column):
        fields = F.unwrap_udt(vector)
        indices = fields["indices"]
        self._values = fields["values"]
        self.width = F.coalesce(fields["size"], F.array_size(self._values))
        sparse_active = _sparse_active_indices(indices, self._values)
        self.active = F.when(
            indices.isNull(), _dense_active_indices(self._values)
        ).otherwise(sparse_active)


def _has_null(values: Column) -> Column:
    # When the search value is absent, array_contains returns null if and only if the array is null or contains a null.
    return F.array_contains(F.array_remove(values, 0), 0).isNull()


def _dense_active_indices(values: Column) -> Column:
    return F.array_remove(
        F.transform(values, lambda value, i: F.when(value == 1, i).otherwise(-1)), -1
    )


def _sparse_active_indices(indices: Column, values: Column) -> Column:
    active_indices = F.filter(indices, lambda _, i: F.get(values, i) == 1)
    return F.when(F.array_contains(values, 0.0), active_indices).otherwise(indices)
