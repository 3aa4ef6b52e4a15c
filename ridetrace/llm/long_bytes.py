"""Byte sequences too large to fit in memory. They have a length and are read lazily by slicing."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, Protocol

from pyarrow import fs

# Hadoop URI schemes that Arrow can open from within a task, mapped to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_READ_BYTES = 1 << 22


class Sliceable(Protocol):
    """Interface shared by ``bytes`` and the classes here. Slices must specify start and stop."""

    def __len__(self) -> int: ...

    def __getitem__(self, span: slice, /) -> bytes: ...


class FileBytes:
    """A sliceable view of a seekable binary file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        self._file.seek(start)
        return self._file.read(stop - start)


@contextmanager
def opened(url: str) -> Iterator[FileBytes]:
    """Open the file at a percent-encoded ``url`` whose scheme is in ``ARROW_SCHEMES``."""
    scheme, _, rest = url.partition(":")
    filesystem, path = fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{rest}")
    with io.BufferedReader(filesystem.open_input_file(path), _READ_BYTES) as file:
        yield FileBytes(file)


class ReplayableStreamBytes:
    """A sliceable view of the first ``size`` bytes of a forward-only stream that can be reopened.

    ``look_back`` bytes before the latest slice stay buffered. An earlier slice restarts the stream.
    """

    def __init__(
        self, open_stream: Callable[[], Iterator[bytes]], size: int, look_back: int
    ):
        self._stream = open_stream
        self._size = size
        self._look_back = look_back
        self._restart()

    def _restart(self) -> None:
        self._parts, self._held, self._first = self._stream(), bytearray(), 0

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start < self._first:
            self._restart()
        while self._first + len(self._held) < stop:
            bytes_to_discard = min(
                max(start - self._look_back - self._first, 0), len(self._held)
            )
            del self._held[:bytes_to_discard]
            self._first += bytes_to_discard
            self._held += next(self._parts)
        return bytes(self._held[start - self._first : stop - self._first])
