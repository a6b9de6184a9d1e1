"""Joins and shuffles that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.plans.search import evaluate_once
from nthwise.plans.sizing import broadcast_if_small, fits_broadcast

_SAMPLES_PER_HOT_KEY = 32
_SEED = 20_250_106


def broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join ``small_df``, whose size must be bounded by construction.

    The join is null-safe: null keys match, as in ``groupBy``. Without keys, ``small_df`` must have at most one row.
    """
    if not keys:
        rows, small_df = (
            evaluate_once(df, "_whole", F.lit(0)) for df in (rows, small_df)
        )
        return broadcast_join(rows, small_df, ["_whole"], how).drop("_whole")
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    # Spark looks up a single long several times faster than any other join key. Join on the hash of the keys,
    # and rule out collisions with predicates that Spark won't extract as additional equi-join keys.
    cast_keys = [
        F.col(alias).try_cast(rows.schema[key].dataType)
        for key, alias in key_aliases.items()
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*cast_keys)
    key_conditions = [
        F.coalesce(
            F.col(key).between(F.col(alias), F.col(alias)),
            F.isnull(key) & F.isnull(alias),
        )
        for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)),
        [hash_condition, *key_conditions],
        how,
    )
    return joined_df.drop(*key_aliases.values())


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each overload a shuffle task. There are at most a few per task, regardless of input size."""

    table: DataFrame

    def only(self, rows: DataFrame) -> DataFrame:
        return broadcast_join(rows, self.table, self.table.columns, "semi")

    def without(self, rows: DataFrame) -> DataFrame:
        return broadcast_join(rows, self.table, self.table.columns, "anti")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling ``rows``. Return None if there are none."""
    spark = rows.sparkSession
    row_count = rows.count()
    hot_key_threshold = max(
        row_count / (4 * settings.parallelism(spark)),
        settings.WHOLE_GROUP_ROWS.get(spark),
    )
    if row_count <= hot_key_threshold:
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    sample_counts_df = (
        rows.select(*keys)
        .sample(fraction, _SEED)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("_sampled") > fraction * hot_key_threshold
    ).select(*keys)
    arrow_table = hot_keys_df.toArrow()
    return (
        HotKeys(spark.createDataFrame(arrow_table, hot_keys_df.schema))
        if arrow_table.num_rows
        else None
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table of any size that has one or a few rows per key.

    A small table is broadcast in full. For a larger one, only the entries for the hot keys of ``rows`` are
    broadcast, so those rows skip the shuffle join used for the remaining keys. Both sides may be
    scanned more than once; pass stored or materialized tables.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(table, keys, how)
    hot_joined_df = hot_keys.only(rows).join(
        broadcast_if_small(hot_keys.only(table)), keys, how
    )
    return hot_joined_df.unionByName(hot_keys.without(rows).join(table, keys, how))


def range_partition(
    rows: DataFrame, sort_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows, breaking ties by input partition ID so that equal rows can span multiple partitions."""
    salted_df = rows.withColumn("_reader", F.spark_partition_id())
    return salted_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_cols, "_reader"
    ).drop("_reader")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input would leave at least half of them idle; otherwise leave it as is."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )
