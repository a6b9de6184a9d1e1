"""Partitioned Parquet tables with atomic multi-table transactions for incremental jobs."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nthwise.arguments import require_positive
from nthwise.functions.columns import named
from nthwise.plans.sizing import broadcast_if_small
from nthwise.sources.files import Location

Combine = Callable[[DataFrame], DataFrame]

_MAX_FOLDERS = 16
_VERSION = "_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """A directory of named, versioned tables that supports one writer at a time.

    Writes only add new folders under ``data``. A transaction commits by publishing a small manifest
    under ``commits`` that lists the current folders of every partition. Until then, other readers see
    the previous snapshot, so a job that fails midway leaves the store consistent. Data is never deleted;
    see :meth:`superseded_folders`.

    A ``partition`` is a date or integer column expression, such as a day or :meth:`bucket_of`. The number
    of ``buckets`` is fixed by the first commit.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark = spark
        self._root = Location(spark, path)
        self._state = {
            "version": 0,
            "batch": -1,
            "buckets": require_positive("buckets", buckets),
            "tables": {},
        }
        commits = (self._root / "commits").names()
        if commits:
            self._state = json.loads(
                (self._root / f"commits/{commits[-1]}").read_text()
            )

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._state["version"]

    @property
    def last_batch(self) -> int:
        """The highest committed micro-batch ID, or -1 if there is none."""
        return self._state["batch"]

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def refresh(self) -> None:
        """Advance to the latest committed version."""
        while self._commit_file(self.version + 1).exists():
            self._state = self.as_of(self.version + 1)._state

    def as_of(self, version: int) -> TableStore:
        """Return a snapshot of the store at the given version."""
        snapshot = copy.copy(self)
        snapshot._state = json.loads(self._commit_file(version).read_text())
        return snapshot

    @contextmanager
    def transaction(self, batch: int | None = None) -> Iterator[None]:
        """Commit the block's writes atomically. Reads through this instance see them before the commit."""
        self.refresh()
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            self._state["version"] += 1
            self._state["batch"] = self.last_batch if batch is None else batch
            temp_file = self._root / f"commits/_{uuid.uuid4().hex}"
            temp_file.write_text(json.dumps(self._state))
            temp_file.publish_as(self._commit_file(self.version))
        except BaseException:
            self._state = previous_state
            raise

    def bucket_of(self, keys: Sequence[str]) -> Column:
        """Return a partition expression that hashes the key columns into buckets."""
        return F.pmod(F.xxhash64(*map(named, keys)), F.lit(self._state["buckets"]))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to the given partitions."""
        return self._read(table, partitions, lambda df: df)

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df``. The table must be bucketed by the columns of ``keys_df``."""
        lookup_df = broadcast_if_small(keys_df)
        schema = self.read(table, []).schema
        cast_df = keys_df.select(
            *[
                named(key).try_cast(schema[key].dataType).alias(key)
                for key in keys_df.columns
            ]
        )
        buckets = distinct_partitions(cast_df, self.bucket_of(keys_df.columns))
        return self._read(
            table, buckets, lambda df: _join_on_keys(df, lookup_df, "semi")
        )

    def replace(self, table: str, df: DataFrame, partition: Column) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the written rows, read back from storage."""
        return self._write(table, df, partition, keep_stored=False)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        combine: Combine | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows to their partitions and return them, read back from storage.

        Files are sorted by the ``order`` columns to enable data skipping. Once a partition has too many folders,
        its newer, smaller folders are compacted into one, applying ``combine`` if given.
        """
        written_df = self._write(table, df, partition, keep_stored=True, order=order)
        folders_to_compact = []
        for folders in self._state["tables"][table]["partitions"].values():
            if len(folders) > _MAX_FOLDERS:
                num_retained = self._settled(folders)
                folders_to_compact += folders[num_retained:]
                del folders[num_retained:]
        if folders_to_compact:
            rewrite_df = self._read_folders(folders_to_compact, df.schema)
            self._write(
                table,
                combine(rewrite_df) if combine else rewrite_df,
                partition,
                keep_stored=True,
                order=order,
            )
        return written_df

    def append_new(
        self, table: str, df: DataFrame, id_column: str, partition: Column
    ) -> DataFrame:
        """Append rows, deduplicating by ID. Rows with the same ID must be identical, so they share a partition."""
        new_df = df.distinct()
        if table in self:
            new_df = exclude_stored_ids(
                new_df,
                self.read(table, distinct_partitions(df, partition)),
                df.select(named(id_column)),
            )
        return self.append(table, new_df, partition)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows with the same non-null keys. Call at most once per transaction.

        Uses merge-on-read: only the new rows are written, and they shadow older versions until both are compacted.
        """
        versioned_df = df.withColumn(_VERSION, F.lit(self.version + 1))
        self.append(
            table,
            versioned_df,
            self.bucket_of(keys),
            lambda rows: _latest_per_key(rows, keys),
            keys,
        )
        self._state["tables"][table]["keys"] = list(keys)

    def merge(
        self, table: str, df: DataFrame, partition: Column, combine: Combine
    ) -> DataFrame:
        """Union ``df`` with the stored rows of its partitions, apply ``combine`` and overwrite those partitions."""
        if table in self:
            df = df.unionByName(
                self.read(table, distinct_partitions(df, partition)).select(*df.columns)
            )
        return self.replace(table, combine(df), partition)

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions or interrupted jobs.

        They are safe to delete when no writer is active and no reader is using an earlier version.
        """
        self.refresh()
        entries = self._state["tables"].values()
        referenced = {
            folder
            for entry in entries
            for folders in entry["partitions"].values()
            for folder in folders
        }
        paths = ["data"]
        for _level in ("table", "write", "partition"):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in (self._root / parent).names()
            ]
        return [f"{self.path}/{folder}" for folder in paths if folder not in referenced]

    def _read(
        self, table: str, partitions: Iterable[str] | None, row_filter: Combine
    ) -> DataFrame:
        if table not in self:
            raise LookupError(f"the store at {self.path} has no table {table!r} yet")
        entry = self._state["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        folder_map = entry["partitions"]
        folder_lists = [
            folder_map.get(name, [])
            for name in (folder_map if partitions is None else partitions)
        ]
        if "keys" not in entry or all(len(folders) < 2 for folders in folder_lists):
            return row_filter(self._read_folders(chain(*folder_lists), schema)).drop(
                _VERSION
            )
        # A partition's oldest folder is by far the largest and has one version per key, so it skips deduplication.
        base_df = self._read_folders(
            chain(*[folders[:1] for folders in folder_lists]), schema
        )
        delta_df = self._read_folders(
            chain(*[folders[1:] for folders in folder_lists]), schema
        )
        unchanged_df = _join_on_keys(
            row_filter(base_df),
            broadcast_if_small(delta_df.select(*map(named, entry["keys"]))),
            "anti",
        )
        return unchanged_df.union(
            _latest_per_key(row_filter(delta_df), entry["keys"])
        ).drop(_VERSION)

    def _settled(self, folders: Sequence[str]) -> int:
        """Count the oldest folders to exclude from compaction: each is larger than all newer folders combined."""
        sizes = [(self._root / folder).size() for folder in folders]
        return len(
            list(
                takewhile(
                    lambda i: sizes[i] > sum(sizes[i + 1 :]), range(_MAX_FOLDERS // 2)
                )
            )
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        keep_stored: bool,
        order: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"data/{table}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = df.withColumn("part", partition).hint("rebalance", "part")
        sorted_df = rebalanced_df.sortWithinPartitions("part", *map(named, order))
        sorted_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        new_folders = {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in (self._root / folder).names()
        }

        entry = self._state["tables"].setdefault(
            table, {"schema": df.schema.jsonValue(), "partitions": {}}
        )
        for name, location in new_folders.items():
            existing_folders = entry["partitions"].get(name, []) if keep_stored else []
            entry["partitions"][name] = [*existing_folders, location]
        return self._read_folders(new_folders.values(), df.schema)

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:010d}.json"


def distinct_partitions(df: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition names in ``df``. Days and buckets have low cardinality, so collecting is safe."""
    return [
        _NULL_PARTITION if name is None else str(name)
        for (name,) in df.select(partition).distinct().collect()
    ]


def exclude_stored_ids(
    df: DataFrame, stored_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Return the rows whose ID is not in ``stored_df``. Avoids shuffling ``stored_df`` when ``ids_df`` is small."""
    return _join_on_keys(
        df,
        _join_on_keys(
            stored_df.select(*map(named, ids_df.columns)),
            broadcast_if_small(ids_df),
            "semi",
        ),
        "anti",
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return df.join(keys_df, keys_df.columns, how).select(*map(named, df.columns))


def _latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = F.rank().over(
        Window.partitionBy(*map(named, keys)).orderBy(F.desc(_VERSION))
    )
    return df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
