"""Helpers for tasks to write and memory-map binary files on shared storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow import fs


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, path = _locate(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file with memory mapping on a mounted file system, or range reads on object stores."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def read_flat(
    file: pa.NativeFile, dtype: DTypeLike, start: int, count: int
) -> np.ndarray:
    """Read ``count`` elements from index ``start``, zero-copy if the file is memory-mapped."""
    item_size = np.dtype(dtype).itemsize
    file.seek(start * item_size)
    return np.frombuffer(file.read_buffer(count * item_size), dtype, count)


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to a single uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with create(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return views of the arrays written by :func:`write_arrays`."""
    with open_mapped(uri) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch("(?:file:)?/*(/.*)", uri):
        return fs.LocalFileSystem(use_mmap=True), local_match[1]
    return fs.FileSystem.from_uri(uri)
