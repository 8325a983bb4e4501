"""Sorted arrays of 64-bit hashes: counted in Spark, stored in files, mapped by workers.

Tasks send counted, ascending hashes as compressed blocks to the shard that owns their
range. Shards add them up and write plain arrays into a shared folder.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from crease.llm.files import open_path

HALF = np.uint64(32)
BLOCK = "shard long, kind string, n long, values binary, counts binary"
BLOCKS = pa.schema([("shard", pa.int64()), ("kind", pa.string()), ("n", pa.int64()), ("values", pa.binary()), ("counts", pa.binary())])


def edges(shards: int) -> np.ndarray:
    """The smallest 64-bit value of every shard but the first."""
    return np.array([-(-(s << 32) // shards) << 32 for s in range(1, shards)], np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Ascending values, as compressed steps of their upper and lower halves."""
    halves = np.concatenate((np.diff(values >> HALF, prepend=np.uint64(0)), values & np.uint64(0xFFFFFFFF)))
    return pa.compress(halves.astype("<u4").tobytes(), "zstd", asbytes=True)


def expand(data: bytes, n: int) -> np.ndarray:
    halves = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), "<u4").astype(np.uint64)
    return np.cumsum(halves[:n], dtype=np.uint64) << HALF | halves[n:]


def add_up(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, with the sum of their counts."""
    value, count = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(value, kind="stable")
    value, count = value[order], count[order]
    first = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.zeros(0, np.int64)
    return value[first], np.add.reduceat(count, first) if len(first) else count


def blocks(kind: str, values: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[dict]:
    """Counted, ascending values cut by shard."""
    cuts = [0, *np.searchsorted(values, edges(shards)), len(values)]
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield {"shard": shard, "kind": kind, "n": b - a, "values": squeeze(values[a:b]),
                   "counts": pa.compress(counts[a:b].astype("<i8").tobytes(), "zstd", asbytes=True)}


def _numbers(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * math.prod(shape), "zstd", asbytes=True), "<i8").reshape(shape)


def gather(rows: list[dict], kind: str, width: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of one kind added up. With a ``width``, each value has so many counts."""
    own = [r for r in rows if r["kind"] == kind]
    return add_up([np.zeros(0, np.uint64)] + [expand(r["values"], r["n"]) for r in own],
                [np.zeros((0, *width), np.int64)] + [_numbers(r["counts"], (r["n"], *width)) for r in own])


def repeated_values(parts: Iterable[tuple[bytes, int]], n: int) -> np.ndarray:
    """The values found more than once in squeezed ``parts``, given with their lengths, of ``n``
    values in all; ascending. Takes little more memory than the values themselves."""
    values, at = np.empty(n, np.uint64), 0
    for data, size in parts:
        values[at:at + size] = expand(data, size)
        at += size
    values.sort()
    again = values[1:] == values[:-1]
    again[1:] &= values[2:] != values[:-2]
    return values[1:][again]


def write_array(folder: str, name: str, array: np.ndarray) -> str:
    system, root = open_path(folder)
    system.create_dir(root, recursive=True)
    path = f"{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(f"{root}/{path}", compression=None) as out:
        out.write(array.tobytes())
    return f"{folder}/{path}"


def _map(path: str, kind: str) -> np.ndarray:
    """A file as an array in mapped memory. Files that are not on a mounted file system
    are copied first; the copy has no name, so it goes when the worker ends."""
    system, inner = open_path(path)
    if system.get_file_info(inner).size == 0:
        return np.zeros(0, kind)
    if system.type_name == "local":
        return np.memmap(inner, kind, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(inner) as source:
        while data := source.read(1 << 24):
            copy.write(data)
        copy.flush()
        return np.memmap(copy, kind, "r")


_open_files: dict[str, np.ndarray] = {}


def mapped(path: str, kind: str = "<u8") -> np.ndarray:
    if path not in _open_files:
        if len(_open_files) > 20_000:
            _open_files.clear()
        _open_files[path] = _map(path, kind)
    return _open_files[path]
