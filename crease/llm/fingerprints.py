"""Bottom-k fingerprints of documents over five-word shingles.

A fingerprint holds the ``k`` smallest distinct 48-bit shingle hashes of a text and how
many distinct shingles the k-th one implies. Fingerprints of parts merge into that of the
whole. Two of them estimate how alike their texts are, how much of one is in the other,
and how many distinct shingles there are.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.llm.hashing import shingles, split, word_hashes

BYTES = 6
SPACE = 1 << 8 * BYTES


def pack(values: np.ndarray) -> str:
    """Ascending 48-bit values as text, eight characters each."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BYTES:].tobytes()).decode()


def unpack(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, BYTES)
    return np.pad(raw, ((0, 0), (8 - BYTES, 0))).view(">u8").astype(np.int64).ravel()


def smallest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` smallest distinct values, ascending."""
    if len(values) > 4 * k:
        nearest = np.unique(np.partition(values, 2 * k)[:2 * k])
        if len(nearest) >= k:
            return nearest[:k]
    return np.unique(values)[:k]


def fingerprints(k: int = 256) -> Callable[[Column], Column]:
    """A function of a text column: the fingerprint of each whole text. Null and empty
    texts, and texts of white space, have the empty fingerprint."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 500):
            values, counts = shingles(*word_hashes(texts[at:at + 500].to_pylist()))
            found += [pack(smallest(v, k)) for v in split(values >> np.uint64(64 - 8 * BYTES), counts)]
        # The workers of an executor share its memory.
        pa.default_memory_pool().release_unused()
        return pa.array(found, pa.string())

    return lambda text: fingerprint(text.cast("binary"))


def merged(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """The fingerprint of two parts taken together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int) -> float:
    """How many distinct shingles a text has: exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * SPACE / float(a[k - 1] + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """Shared part of all distinct shingles of both texts; two empty texts are alike."""
    union = merged(a, b, k)
    return float(np.isin(union, np.intersect1d(a, b, True), True).mean()) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int) -> float:
    """The part of ``a``'s distinct shingles that ``b`` has too; an empty text is contained."""
    size = distinct_shingles(a, k)
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / size) if size else 1.0


def compared(measure: Callable[[np.ndarray, np.ndarray, int], float], k: int = 256) -> Callable[[Column, Column], Column]:
    """``resemblance`` or ``containment`` as a function of two fingerprint columns."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([measure(unpack(x.as_py()), unpack(y.as_py()), k) for x, y in zip(a, b)], pa.float64())

    return compare


def merge_fingerprints(k: int = 256) -> Callable[[Column], Column]:
    """An aggregate over a fingerprint column: the fingerprint of all parts together."""

    @F.arrow_udf("string")
    def merge(parts: pa.Array) -> str:
        whole = np.zeros(0, np.int64)
        for part in parts:
            whole = merged(whole, unpack(part.as_py()), k)
        return pack(whole)

    return merge
