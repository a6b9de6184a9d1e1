"""SparkSession builder with the recommended configuration for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Ranked rows are narrow, so even a small shuffle partition is expensive to sort and worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a Python call site for every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with these defaults. The library itself works in any session with ANSI mode and AQE enabled."""
    return SparkSession.builder.appName("nthwise").config(map=_DEFAULTS)
