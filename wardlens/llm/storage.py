"""File I/O from within Spark tasks, for mounted directories, HDFS, S3 and Google Cloud Storage."""

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within that filesystem."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompressing it."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_stream(fs_path, compression=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or duplicate task attempts are safe."""
    filesystem, fs_path = locate(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def save_arrays(path: str, **arrays: np.ndarray | float) -> None:
    """Save named arrays and scalars in NumPy's `.npz` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with create_file(path) as file:
        file.write(buffer.getbuffer())


def load_arrays(path: str) -> dict[str, np.ndarray | float]:
    with open_file(path) as file, np.load(io.BytesIO(file.read())) as arrays:
        return {
            name: values if values.ndim else values.item()
            for name, values in arrays.items()
        }
