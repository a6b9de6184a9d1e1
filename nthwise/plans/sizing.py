"""DataFrame size estimation for deciding whether to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from nthwise import settings
from nthwise.functions.columns import named

# Fixed size of a row, field or array element in Spark's row format, excluding variable-length data.
_SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes. Variable-length columns are scanned; fixed-width ones are only counted."""
    row = F.struct(*[named(name) for name in df.columns])
    return df.agg(F.sum(_estimate_value_bytes(row, df.schema))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.nthwise.maxBroadcastBytes``."""
    return estimate_size_bytes(df) <= settings.MAX_BROADCAST_BYTES.get(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    return slot_bytes
