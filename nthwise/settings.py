"""Tuning settings read from the Spark session. They affect how work is distributed, but never the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``spark.conf.set(key, ...)`` or ``--conf``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A group of up to about this many rows is sorted by one task; splitting it would cost more than it saves.
WHOLE_GROUP_ROWS = Setting("spark.nthwise.wholeGroupRows", 1 << 16)

# Maximum number of slices per input, which also bounds every table of cut points or slice counts.
MAX_SLICES = Setting("spark.nthwise.maxSlices", 1 << 17)

# Target rows per task when computing trends. Each row is sorted once per bit of its rank.
TREND_TASK_ROWS = Setting("spark.nthwise.trendTaskRows", 1 << 17)

# Broadcast threshold in bytes for tables that grow with the input. Their size is measured before the join.
MAX_BROADCAST_BYTES = Setting("spark.nthwise.maxBroadcastBytes", 16 << 20)

# A classifier is shipped to tasks only if it has at most this many (class, feature) pairs.
MAX_INLINE_WEIGHTS = Setting("spark.nthwise.maxInlineWeights", 1 << 22)


def parallelism(spark: SparkSession) -> int:
    """Return the shuffle parallelism: the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
