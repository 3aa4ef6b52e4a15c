"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_OUTPUT_MARKER_FILE = "_ridetrace.json"
_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class Location:
    """A file or directory at ``path`` on any Hadoop file system available to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{str(self).rstrip('/')}/{name}")

    def __str__(self) -> str:
        return str(self.path)

    @property
    def name(self) -> str:
        """The final path component."""
        return str(self).rstrip("/").rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list["Location"]:
        """List directory entries sorted by name, skipping hidden entries as Spark does."""
        fs, path = self._resolve()
        if not fs.isDirectory(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def first_file(self) -> "Location | None":
        """Return the first non-empty data file found at or under this path, if any."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            status = entries.next()
            entry = Location(self.spark, status.getPath().toString())
            if entry.name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                if data_file := entry.first_file():
                    return data_file
            elif status.getLen():
                return entry
        return None

    def first_line(self) -> str:
        """Read the first line of this text file, decompressing it if needed."""
        fs, path = self._resolve()
        jvm = self.spark._jvm
        stream = fs.open(path)
        try:
            codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                fs.getConf()
            )
            codec = codec_factory.getCodec(path)
            decompressed = codec.createInputStream(stream) if codec else stream
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(decompressed, "UTF-8")
            )
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
        finally:
            stream.close()

    def read_note(self) -> dict:
        """Read a small JSON metadata file, returning ``{}`` if it is missing or truncated."""
        try:
            return json.loads(self.first_line()) if self.exists() else {}
        except json.JSONDecodeError:
            return {}
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_FILE_ERRORS:
                return {}
            raise

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON metadata file to this path."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(json.dumps(metadata, default=str) + "\n", "utf-8"))
        finally:
            stream.close()

    def claim(self) -> None:
        """Mark this directory as ridetrace output, or raise if it is unmarked and contains data.

        Partitions are only overwritten in marked directories, so a mistyped path can't destroy data.
        """
        marker = self / _OUTPUT_MARKER_FILE
        if not marker.exists():
            if self.first_file():
                raise FileExistsError(f"{self} holds files that ridetrace didn't write")
            marker.write_note({"written_by": "ridetrace"})

    def make_folder(self) -> None:
        """Create this directory if it doesn't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(f"Can't create {target}")

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a hidden staging subdirectory, deleted on success and kept for recovery on error."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        yield staging_dir
        fs, path = staging_dir._resolve()
        fs.delete(path, True)

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
