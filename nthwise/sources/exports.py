"""Sorted Parquet exports, for readers that scan files once in filename order."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from nthwise import settings
from nthwise.arguments import validate_num_partitions, require_positive
from nthwise.plans.skew import broadcast_join, range_partition

# Part file numbers are padded to five digits, so filenames sort correctly only up to this many files.
_MAX_ORDERED_PARTS = 100_000


def sort_rows(
    df: DataFrame, sort_cols: Sequence[str], *, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally in ascending order, keeping partitions balanced even with many duplicates.

    When sorted by key and then value, each key's values are contiguous but may span partitions.
    """
    validate_num_partitions(num_partitions)
    if (
        num_partitions is None
        and settings.parallelism(df.sparkSession) > _MAX_ORDERED_PARTS
    ):
        num_partitions = _MAX_ORDERED_PARTS
    return range_partition(df, sort_cols, num_partitions).sortWithinPartitions(
        *sort_cols
    )


def write_sorted(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write a new directory of Parquet files that, read in filename order, are sorted ascending by ``sort_cols``."""
    sort_rows(df, sort_cols).write.parquet(path)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_sorted` and add each row's 1-based global ``position`` without sorting."""
    stored_df = spark.read.parquet(path)
    df = stored_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    # This collects only one row per file, like the file listing that the driver already holds.
    file_counts = df.groupBy("_file").count().toArrow().sort_by("_file")
    offsets = pc.subtract(pc.cumulative_sum(file_counts["count"]), file_counts["count"])
    offsets_df = spark.createDataFrame(
        file_counts.select(["_file"]).append_column("_earlier", offsets)
    )
    return broadcast_join(df, offsets_df, ["_file"]).select(
        F.expr("_earlier + _row + 1 AS position"), *stored_df.columns
    )


def write_key_shards(
    df: DataFrame, path: str, key: str, sort_cols: Sequence[str], *, shards: int = 10
) -> DataFrame:
    """Write each key's rows contiguously, sorted by ``sort_cols``, to the partition ``shard=abs(key) % shards``.

    A shard's files, read in filename order, are sorted by the integer key and then by ``sort_cols``. A large shard
    or key is spread over many files and tasks. Returns the written rows with their ``shard``.
    """
    require_positive("shards", shards)
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise TypeError(f"the shard key {key!r} must be an integer column")
    sharded_df = df.withColumn("shard", F.abs(F.col(key) % shards).cast("int"))
    sort_rows(sharded_df, ["shard", key, *sort_cols]).write.partitionBy(
        "shard"
    ).parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
