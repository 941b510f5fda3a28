"""Read and write shards of a lookup table from hashed keys to count rows, stored as sorted, memory-mapped arrays.

A directory indexed by the leading key bits holds each slot's start offset, so only the remaining bits
are stored. Count rows have low cardinality, so they are dictionary-encoded.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from tallyhouse.llm.arrays import distinct, mix64

_DIRECTORY_BITS = 14


def write_shard(
    uri: str, keys: np.ndarray, key_bits: int, columns: Sequence[np.ndarray]
) -> None:
    """Write distinct, ascending keys and their counts. The write is atomic, and idempotent across task retries."""
    row_hashes = np.zeros(len(keys), np.uint64)
    for column in columns:
        row_hashes = mix64(row_hashes + column.view(np.uint64))
    _, unique_indices, codes = distinct(row_hashes)
    slots, remainders = _split_keys(keys, key_bits)
    arrays = {
        "directory": np.searchsorted(
            slots, np.arange((1 << _DIRECTORY_BITS) + 1)
        ).astype(np.uint32),
        "remainders": remainders,
        "codes": codes.astype(np.min_scalar_type(len(unique_indices))),
        **{f"counts_{i}": column[unique_indices] for i, column in enumerate(columns)},
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    fs, path = _resolve(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, path)


def lookup_counts(uri: str, keys: np.ndarray, key_bits: int) -> list[np.ndarray]:
    """Return each count column for the given keys, with zeros for keys missing from the shard."""
    with _open_memory_map(uri) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
        directory, stored_remainders, codes, *columns = (
            column.values.to_numpy() for column in batch.columns
        )
        if not len(stored_remainders):
            return [np.zeros(len(keys), np.int64) for _ in columns]
        slots, remainders = _split_keys(keys, key_bits)
        low, end = directory[slots].astype(np.int64), directory[slots + 1].astype(
            np.int64
        )
        # Vectorized binary search: find the last stored remainder in each key's slot that is <= the key's remainder.
        for bit in reversed(range(int((end - low).max(initial=0)).bit_length())):
            probe = low + (1 << bit)
            low = np.where(
                (probe < end)
                & (stored_remainders.take(probe, mode="clip") <= remainders),
                probe,
                low,
            )
        found = (low < end) & (stored_remainders.take(low, mode="clip") == remainders)
        row_indices = np.where(found, codes.take(low, mode="clip").astype(np.int64), -1)
        return [np.append(column, 0)[row_indices] for column in columns]


def _split_keys(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    remainder_bits = key_bits - _DIRECTORY_BITS
    mask = (1 << remainder_bits) - 1
    return (keys >> np.uint64(remainder_bits)).view(np.int64), (
        keys & np.uint64(mask)
    ).astype(np.min_scalar_type(mask))


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _open_memory_map(uri: str) -> pa.MemoryMappedFile:
    """Memory-map a local or mounted file in place, or a remote file via a temporary local copy."""
    fs, path = _resolve(uri)
    if isinstance(fs, LocalFileSystem):
        return pa.memory_map(path)
    with fs.open_input_stream(
        path
    ) as remote_file, tempfile.NamedTemporaryFile() as temp_file:
        shutil.copyfileobj(remote_file, temp_file)
        temp_file.flush()
        return pa.memory_map(temp_file.name)
