"""Executor-side functions that read or write one partition's files in a directory tree.

Each task function maps Arrow batches to Arrow batches. Paths are relative to the tree's ``root``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

# Bytes of file content a task buffers before yielding a batch.
_BATCH_BYTES = 16 << 20


def read_files(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read each file and append its contents as a binary ``body`` column."""
    store, base_path = open_store(root)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for num_read, file_path in enumerate(batch["file_path"].to_pylist(), start=1):
            bodies.append(_read_file_bytes(store, base_path + file_path))
            buffered_bytes += len(bodies[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                chunk = batch[num_read - len(bodies) : num_read]
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))
                bodies, buffered_bytes = [], 0


def write_files(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each ``body`` to its ``file_path`` and yield the written paths."""
    store, base_path = open_store(root)
    for batch in batches:
        paths = [base_path + file_path for file_path in batch["file_path"].to_pylist()]
        for folder in {path.rpartition("/")[0] for path in paths}:
            store.create_dir(folder)
        for path, body in zip(paths, batch["body"]):
            with store.open_output_stream(path, compression=None) as stream:
                stream.write(body.as_buffer())
        yield batch.select(["file_path"])


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a base path with a trailing slash."""
    if root.startswith("file:"):
        store = fs.LocalFileSystem()
        base_path = root.removeprefix("file:")
    else:
        store, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return store, base_path.rstrip("/") + "/"


def _read_file_bytes(store: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's bytes, or None if the file is missing but its parent directory exists."""
    try:
        with store.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        if store.get_file_info(dirname(path)).type != fs.FileType.Directory:
            raise
        return None
