"""Read and write binary files of named arrays from Spark tasks.

A file contains consecutive little-endian arrays, each aligned to 8 bytes, then a JSON footer
``{"arrays": {name: [dtype, byte offset, length]}, "facts": {...}}``, then the 8-byte footer length.
Each task attempt writes to a unique file name and records it in a manifest that Spark commits,
so orphaned files from failed or speculative attempts are never read.
"""

import json
import posixpath
import uuid
from typing import Self

import numpy as np
from pyarrow import fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


class ArrayWriter:
    """Streams arrays to a new file in ``folder_uri``, storing ``facts`` as footer metadata."""

    def __init__(self, folder_uri: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[-12:]}.bin"
        self.facts: dict[str, object] = {}
        self._arrays: dict[str, list] = {}
        filesystem, folder = _resolve(folder_uri)
        filesystem.create_dir(folder)
        self._stream = filesystem.open_output_stream(posixpath.join(folder, self.name))

    def append(self, name: str, values: np.ndarray) -> None:
        """Start a new array or append to the most recently started one."""
        if name not in self._arrays:
            self._stream.write(bytes(-self._stream.tell() % 8))
            self._arrays[name] = [values.dtype.str, self._stream.tell(), 0]
        self._stream.write(values.tobytes())
        self._arrays[name][2] += len(values)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._stream:
            if exc_type is None:
                footer = json.dumps(
                    {"arrays": self._arrays, "facts": self.facts}
                ).encode()
                self._stream.write(footer + len(footer).to_bytes(8, "little"))


class ArrayFile:
    """Reads arrays via mmap on mounted file systems, or by byte range on HDFS and object stores."""

    def __init__(self, folder_uri: str, name: str):
        filesystem, folder = _resolve(folder_uri)
        self._file = filesystem.open_input_file(posixpath.join(folder, name))
        footer_end = self._file.size() - 8
        footer_length = int.from_bytes(self._file.read_at(8, footer_end), "little")
        footer = json.loads(
            self._file.read_at(footer_length, footer_end - footer_length)
        )
        self._arrays = footer["arrays"]
        self.facts = footer["facts"]

    def read(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        dtype, offset, length = self._arrays[name]
        itemsize = np.dtype(dtype).itemsize
        stop = length if stop is None else stop
        self._file.seek(offset + start * itemsize)
        return np.frombuffer(self._file.read_buffer((stop - start) * itemsize), dtype)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()
