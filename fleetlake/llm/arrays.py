"""Numpy arrays in the shared folder, written by one task and memory-mapped by others."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _store(uri: str) -> tuple[FileSystem, str]:
    """The file system and path that Arrow has for ``uri``. Hadoop's names for S3 are ``s3`` here."""
    scheme, colon, rest = uri.partition("://")
    try:
        return FileSystem.from_uri(f"s3{colon}{rest}" if scheme in ("s3a", "s3n") else uri)
    except pa.ArrowInvalid as error:
        raise ValueError(f"arrays can't be kept in {uri}: set spark.checkpoint.dir to a folder on a shared disk, HDFS, "
                         "S3, Google Cloud Storage or Azure") from error


def save_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write equally long arrays as one file. A repeated task replaces the file by an equal one."""
    store, path = _store(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in arrays.items()})
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as sink, pa.ipc.new_file(sink, batch.schema) as out:
        out.write_batch(batch)
    store.move(unfinished, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped. A file on a remote store is first copied to local disk.

    The copy has no name, so its space is free again once the arrays are no longer used.
    """
    store, path = _store(uri)
    if isinstance(store, LocalFileSystem):
        mapped = pa.memory_map(path)
    else:
        with tempfile.NamedTemporaryFile() as local:
            with store.open_input_stream(path) as source:
                while piece := source.read(1 << 24):
                    local.write(piece)
            local.flush()
            mapped = pa.memory_map(local.name)
    batch = pa.ipc.open_file(mapped).get_batch(0)
    return {name: batch[name].to_numpy() for name in batch.schema.names}
