"""Intermediate tables stored in the cluster's shared directory, where they survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from nthwise.sources.files import ScratchFolder

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset. It then works in the folder that Spark
    itself keeps for the application, and removes with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/nthwise/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, lasting: bool = False) -> ScratchFolder:
    """Create a directory that is deleted on application exit or, unless ``lasting``, on :func:`scratch_scope` exit."""
    folder = ScratchFolder(spark, new_path(spark, "scratch"))
    scope = _scoped_folders.get()
    if scope is not None and not lasting:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in a long-running application."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write rows to a scratch table and read them back, so that they are computed only once.

    This truncates lineage and makes shuffled rows cheap to scan repeatedly. A ``lasting``
    table outlives any enclosing :func:`scratch_scope`.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, lasting).path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Collect rows to the driver and return them as a constant DataFrame. The size must be bounded by construction."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)
