"""Read stored tables as streams, for backfills and incremental ingestion of new files."""

from __future__ import annotations

import hashlib
import math
import time
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nthwise.arguments import require_positive
from nthwise.plans.skew import range_partition
from nthwise.sources.files import Location
from nthwise.sources.tables import read_declared

# A Parquet footer holds the sizes and statistics of every row group, so this many trailing bytes identify a file.
_FOOTER_BYTES = 1 << 16


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    arrival: str,
    staging_path: str,
    *,
    batches: int = 3,
    batch_bytes: int = 8 << 30,
) -> DataFrame:
    """Stream a Parquet table with a declared schema. On restart, the stream picks up newly added files.

    Each micro-batch holds about ``1 / batches`` of the table's bytes, capped at ``batch_bytes`` unless it is a
    single file. A directory is streamed in place regardless of its file count. A single-file table cannot be split
    across batches, so it is copied to ``staging_path``, range-partitioned by ``arrival``. That stream keeps using the
    staged copy even if the table becomes a directory, and raises if a copied source file was modified or deleted.
    """
    require_positive("batches", batches)
    require_positive("batch_bytes", batch_bytes)
    df = read_declared(spark, path, schema)
    source = Location(spark, path)
    staging_dir = Location(spark, staging_path)
    if source.is_file() or staging_dir.exists():
        _copy_new_files(df, arrival, staging_dir, batches, batch_bytes)
        source, path = staging_dir, f"{staging_path}/*"
    bytes_per_trigger = min(math.ceil(source.size() / batches), batch_bytes)
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", max(bytes_per_trigger, 1))
        .parquet(path)
    )


def _copy_new_files(
    df: DataFrame, arrival: str, folder: Location, batches: int, batch_bytes: int
) -> None:
    """Stage each new source file in a subfolder named by its content fingerprint, so moved files are recognized."""
    spark = folder.spark
    fingerprint_counts = Counter()
    files = {}
    for file in (Location.of_uri(spark, uri) for uri in sorted(df.inputFiles())):
        fingerprint = f"{file.size()}-{hashlib.sha256(file.read_end(_FOOTER_BYTES)).hexdigest()[:32]}"
        fingerprint_counts[fingerprint] += 1
        files[f"{fingerprint}-{fingerprint_counts[fingerprint]}"] = file
    staged_names = set(folder.names())
    if not staged_names <= set(files):
        raise RuntimeError(
            f"a file copied to {folder.path} has changed or gone; a stream can follow only added files"
        )
    for name, file in files.items():
        if name not in staged_names:
            temp_dir = Location(spark, f"{folder.path}-drafts/{uuid.uuid4().hex}")
            num_partitions = max(batches, math.ceil(file.size() / batch_bytes))
            range_partition(
                spark.read.schema(df.schema).parquet(file.path),
                [arrival],
                num_partitions,
            ).write.parquet(temp_dir.path)
            # The file stream source processes files in order of modification time.
            now_ms = int(time.time() * 1000)
            for age_seconds, part_file in enumerate(reversed(temp_dir.names())):
                (temp_dir / part_file).set_modified(now_ms - 1000 * age_seconds)
            temp_dir.publish_as(folder / name)
