"""Files of gzip members that tasks append one by one, and read back by offset and length.

Folders are opened through PyArrow, so they may be on a mounted disk, HDFS, S3 or any other store that it knows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(folder, safe=":/@"))


class MemberWriter:
    """Writes the files of one task attempt, starting another whenever one has reached ``file_bytes``.

    No two attempts share a file name. Files count only through the locations that a committed task has returned, so
    what a lost or outrun attempt leaves behind is never read.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: int = 1 << 30, level: int = 4
    ):
        self.store, self.folder = _resolve_filesystem(folder)
        self.suffix = suffix
        self.file_bytes = file_bytes
        self.level = level
        self.name, self.stream, self.written = "", None, 0

    def __enter__(self) -> MemberWriter:
        return self

    def __exit__(self, *_: object) -> None:
        if self.stream is not None:
            self.stream.close()

    def append(self, content: bytes) -> dict:
        """Write one member, and return its ``file``, ``offset`` and ``length``."""
        if self.stream is None or self.written >= self.file_bytes:
            self.__exit__()
            self.name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{self.suffix}"
            self.store.create_dir(self.folder)
            self.stream = self.store.open_output_stream(
                f"{self.folder}/{self.name}", None, buffer_size=1 << 20
            )
            self.written = 0
        length = self.stream.write(zlib.compress(content, self.level, _GZIP_WBITS))
        self.written += length
        return {"file": self.name, "offset": self.written - length, "length": length}


def read_members(
    folder: str, locations: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Each location with the content there. In sorted locations, each file is opened and each member read once."""
    store, path = _resolve_filesystem(folder)
    for name, in_file in groupby(locations, itemgetter("file")):
        with store.open_input_file(f"{path}/{name}") as file:
            for (length, offset), same in groupby(
                in_file, itemgetter("length", "offset")
            ):
                content = zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
                for location in same:
                    yield location, content
