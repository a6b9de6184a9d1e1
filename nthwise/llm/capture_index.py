"""A two-level index that maps URLs to record locations in web archives.

Captures are sorted by a reversed-host key, which keeps a site and its subdomains adjacent, and written as gzip blocks
of CDXJ lines. A sparse directory holds the first and last key of each block. The directory is stored in pages, and a
lookup broadcasts only the page table. It binary-searches that table, then a page, then a block, and reads nothing
else. No step holds more than one page or block in memory, regardless of how many captures a URL has.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nthwise.functions.text import lower_case
from nthwise.llm.gzip_members import MemberWriter, read_members
from nthwise.plans.sizing import fits_broadcast
from nthwise.plans.skew import range_partition

# Extracts host, port and path with query. Scheme, user info, "www.", default ports and fragment are ignored.
_URL_PARTS = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)/?([^#]*)"
_MAX_KEY_CHARS = 512
_BATCH_ROWS = 4096
_LOCATION_SCHEMA = "url_key string, file string, offset bigint, length bigint"
_KEY_RANGE_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``http://www.Example.org:80/a?b#c`` gives ``org,example)/a?b``.

    A null URL has the key of an empty one. A very long key is cut and ends in a digest of the whole.
    """
    normalized = F.regexp_replace(
        lower_case(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path_and_query = (
        F.regexp_extract(normalized, _URL_PARTS, group) for group in (1, 2, 3)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        path_and_query,
    )
    truncated_key = F.concat(F.left(key, F.lit(_MAX_KEY_CHARS - 64)), F.sha2(key, 256))
    return F.when(F.length(key) > _MAX_KEY_CHARS, truncated_key).otherwise(key)


def write_index(
    captures: DataFrame, index_dir: str, block_lines: int = 1024, page_lines: int = 8192
) -> None:
    """Index a materialized table of ``url``, ``file``, ``offset`` and ``length`` into a new directory."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, pages = (
            MemberWriter(f"{index_dir}/{level}", ".cdxj.gz")
            for level in ("blocks", "directory")
        )
        with blocks, pages:
            entries = ((row.pop("url_key"), row) for row in _rows(batches))
            page_entries = _write_index_level(
                _write_index_level(entries, block_lines, blocks), page_lines, pages
            )
            yield from _to_record_batches(
                {"first_key": key, **fields} for key, fields in page_entries
            )

    keyed = captures.select(
        url_key(F.col("url")).alias("url_key"), "file", "offset", "length"
    )
    sorted_df = range_partition(keyed, keyed.columns[:3]).sortWithinPartitions(
        *keyed.columns[:3]
    )
    sorted_df.mapInArrow(write_partition, _KEY_RANGE_SCHEMA).write.parquet(
        f"{index_dir}/pages"
    )


def lookup_captures(urls: DataFrame, index_dir: str) -> DataFrame:
    """Return ``url_key``, ``file``, ``offset`` and ``length`` once per capture matching the key of any ``url``."""
    spark = urls.sparkSession
    pages = spark.read.schema(_KEY_RANGE_SCHEMA).parquet(f"{index_dir}/pages")
    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    return _search_index_level(
        _search_index_level(_join_keys_to_pages(keys, pages), f"{index_dir}/directory"),
        f"{index_dir}/blocks",
    )


def partition_by_file_range(locations: DataFrame, range_bytes: int) -> DataFrame:
    """Repartition locations by file and byte range, sorting each partition so that reads only seek forward."""
    range_id = F.floor(F.col("offset") / range_bytes)
    return locations.repartition("file", range_id).sortWithinPartitions(
        "file", "offset"
    )


def _join_keys_to_pages(keys: DataFrame, pages: DataFrame, level: int = 0) -> DataFrame:
    """Range join keys to their candidate pages, recursively halving the page table if it is too large to broadcast."""
    if not fits_broadcast(pages) and pages.count() > _BATCH_ROWS:
        in_half = F.xxhash64(F.lit(level), "file", "offset") < 0
        return _join_keys_to_pages(keys, pages.filter(in_half), level + 1).union(
            _join_keys_to_pages(keys, pages.filter(~in_half), level + 1)
        )
    entries = sorted(
        (row.pop("first_key"), row.pop("last_key"), json.dumps(row))
        for row in pages.toArrow().to_pylist()
    )
    entries_bc = keys.sparkSession.sparkContext.broadcast(entries)

    def find_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chain.from_iterable(
                _find_matching_entries(entries_bc.value, row["url_key"])
                for row in _rows(batches)
            )
        )

    return keys.mapInArrow(find_pages, _LOCATION_SCHEMA)


def _search_index_level(locations: DataFrame, level_dir: str) -> DataFrame:
    """Search each key's candidate pages or blocks and return the matching entries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cached_content, entries = None, []
        for row, content in read_members(level_dir, _rows(batches)):
            if content is not cached_content:
                cached_content = content
                entries = [
                    _parse_index_line(line)
                    for line in content.decode().split("\n")[:-1]
                ]
            yield from _find_matching_entries(entries, row["url_key"])

    return partition_by_file_range(locations, 1).mapInArrow(
        lambda batches: _to_record_batches(search(batches)), _LOCATION_SCHEMA
    )


def _write_index_level(
    entries: Iterable[tuple[str, dict]], member_lines: int, writer: MemberWriter
) -> Iterator[tuple[str, dict]]:
    """Write sorted ``(key, fields)`` entries, ``member_lines`` per gzip member, and yield an index entry per member."""
    for member in batched(entries, member_lines):
        location = writer.append(
            "".join(f"{key} {json.dumps(fields)}\n" for key, fields in member).encode()
        )
        last_key, last_fields = member[-1]
        yield member[0][0], {
            "last_key": last_fields.get("last_key", last_key),
            **location,
        }


def _parse_index_line(line: str) -> tuple[str, str, str]:
    """Parse a line into its first key, last key and JSON fields. The two keys are equal for a capture."""
    key, fields = line.split(" ", 1)
    return (
        key,
        json.loads(fields)["last_key"] if fields.startswith('{"last_key"') else key,
        fields,
    )


def _find_matching_entries(
    entries: Sequence[tuple[str, str, str]], key: str
) -> Iterator[dict]:
    start = bisect_left(entries, key, key=itemgetter(1))
    stop = bisect_right(entries, key, key=itemgetter(0))
    for *_, fields in entries[start:stop]:
        location = json.loads(fields)
        yield {
            "url_key": key,
            **{name: location[name] for name in ("file", "offset", "length")},
        }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch)) for batch in batched(rows, _BATCH_ROWS)
    )
