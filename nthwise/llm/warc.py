"""Write web pages to WARC 1.1 archives with a capture index, and read records back using that index.

An archive is a directory containing ``warc`` (one gzip member per record), ``captures`` (one Parquet row per record,
which also serves as the manifest of valid files) and ``index`` (see :mod:`nthwise.llm.capture_index`).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nthwise import settings
from nthwise.llm.capture_index import lookup_captures, write_index
from nthwise.llm.corpus import split_batches_by_bytes
from nthwise.llm.gzip_members import MemberWriter, read_members
from nthwise.plans.sizing import broadcast_if_small
from nthwise.plans.skew import join_lookup
from nthwise.plans.workspace import materialize
from nthwise.sources.files import Location

_SLICE_BYTES = 4 << 20
# Files are divided into splits of this size; records that start in the same split are read by the same task.
_STRETCH_BYTES = 1 << 20
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **{
            "page_id": pa.int64(),
            "url": pa.string(),
            "record_type": pa.string(),
            "payload": pa.binary(),
        },
        **{"payload_bytes": pa.int64(), "payload_digest": pa.string()},
        **{"refers_to": pa.int64(), "refers_to_url": pa.string()},
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory shared by all executors.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id gets a response record and the rest get revisit records. Null ids sort
    last, ties go to the smaller URL, and exact duplicate rows produce identical records. Characters not allowed in a
    URL are percent-encoded. ``captured_at`` defaults to the current time.
    """
    target = Location(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    path, date = (
        target.uri,
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(F.isnull("page_id").alias("anonymous"), page_id, "url")
    df = pages.select(
        page.alias("page"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with MemberWriter(f"{path}/warc", ".warc.gz") as writer:
            for batch in split_batches_by_bytes(batches, "payload", _SLICE_BYTES):
                captures = [
                    {**row["page"], **writer.append(_serialize_record(date, **row))}
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    revisits = _find_revisits(df.where(F.length("payload") >= min_revisit_bytes))
    joined = df.join(broadcast_if_small(revisits), ["page", "digest"], "left")
    joined.mapInArrow(
        write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    ).write.parquet(f"{path}/captures")
    write_index(pages.sparkSession.read.parquet(f"{path}/captures"), f"{path}/index")


def read_records(urls: DataFrame, path: str) -> DataFrame:
    """Read each record whose URL key matches an input ``url`` once, using range reads at the indexed offsets.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (SHA-256). Responses also
    have ``payload``, verified against its digest; revisits have the original response's id and URL in
    ``refers_to`` and ``refers_to_url``. A null URL matches pages without a URL, and an unknown URL matches nothing.
    """
    spark = urls.sparkSession
    path = Location(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for _, content in read_members(
            f"{path}/warc", chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            records.append(_parse_record(content))
            buffered_bytes += len(content)
            if buffered_bytes >= _SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Index rows are much smaller than the records they point to, so their partitions must not be coalesced by size.
    split_id = F.floor(F.col("offset") / _STRETCH_BYTES)
    captures = lookup_captures(urls, f"{path}/index").repartition(
        settings.parallelism(spark), "file", split_id
    )
    return captures.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(urls: DataFrame, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for matching records, resolving revisits to their original payloads."""
    records = materialize(read_records(urls, path))
    revisits, responses = (
        records.where(F.col("record_type") == kind) for kind in ("revisit", "response")
    )
    originals = read_records(
        revisits.select(F.col("refers_to_url").alias("url")), path
    ).where(F.isnotnull("payload"))
    payloads = materialize(
        originals.select("payload_digest", "payload").dropDuplicates(["payload_digest"])
    )
    resolved = join_lookup(
        revisits.drop("payload"), payloads, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return ``page``, ``digest`` and the ``original`` page for each page that duplicates an earlier payload."""
    digests = materialize(df.select("page", "digest"))
    groups = digests.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    originals = materialize(groups.where(F.col("n") > 1).drop("n"))
    return materialize(
        join_lookup(digests, originals, ["digest"])
        .where(F.col("page") != F.col("original"))
        .distinct()
    )


def _serialize_record(
    date: str, page: dict, digest: str, payload: bytes, original: dict | None
) -> bytes:
    def encode_uri(target: dict) -> str:
        return quote(target["url"] or _PLACEHOLDER_URL, _URL_CHARACTERS)

    def make_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{encode_uri(target)} {date} {digest} {target['page_id']}').urn}>"

    block = _HTTP_HEADER.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    *headers, body = record.split(b"\r\n\r\n", 2)
    fields, http = (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        for header in headers
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = (
        body.removesuffix(b"\r\n\r\n") if fields["WARC-Type"] == "response" else None
    )
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    ids = {
        name: int(fields[name])
        for name in ("Page-ID", "Refers-To-Page-ID")
        if name in fields
    }
    urls = {
        name: url
        for name, url in fields.items()
        if name.endswith("Target-URI") and url != _PLACEHOLDER_URL
    }
    return {
        "page_id": ids.get("Page-ID"),
        "url": urls.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": payload,
        "payload_bytes": (
            int(http["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": ids.get("Refers-To-Page-ID"),
        "refers_to_url": urls.get("WARC-Refers-To-Target-URI"),
    }
