"""File operations missing from the DataFrame API, for any file system that the session can access."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme, for non-Spark readers."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this directory's entry names in sorted order, excluding hidden ones that Spark's readers ignore."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        return self.read_end(self.size()).decode()

    def read_end(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of this file, or the whole file if it is shorter."""
        stream = self._fs.open(self._path)
        try:
            stream.seek(max(self.size() - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file with the given text; it must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def publish_as(self, target: Location) -> None:
        """Publish this file or directory with a single rename to ``target``, which must not already exist.

        This is safe against concurrent writers only where rename is atomic and exclusive, as on HDFS.
        """
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)


class ScratchFolder(Location):
    """A temporary directory that is deleted when released, or at the latest when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def release(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
