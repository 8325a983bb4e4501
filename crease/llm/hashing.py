"""64-bit hashes of words and word shingles, computed for many texts at once with numpy.

Words are runs of bytes other than ASCII white space, with A-Z folded to a-z. Texts are
given as UTF-8 bytes; ``None`` counts as empty. Very long texts are hashed in pieces cut
at white space, so memory does not grow with them beyond their own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time. What Arrow keeps for reuse is given back after every
    batch, as the workers of an executor share its memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BASE = 0x9E3779B97F4A7C15
PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, PIECE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[int, bytes]]:
    for i, text in enumerate(texts):
        text, at = text or b"", 0
        while len(text) - at > PIECE_BYTES and (cut := SPACE.search(text, at + PIECE_BYTES)):
            yield i, text[at:cut.start()]
            at = cut.end()
        yield i, text[at:] if at else text


def _hash_pieces(pieces: list[bytes], prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashes of whole words and one of each length of word beginnings, and how
    many words each piece has."""
    data = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
    space = np.concatenate(([True], IS_SPACE[data]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), dtype=np.uint64)))
    back = powers(pow(BASE, -1, 1 << 64), len(data))
    stops = np.stack([ends, *(np.minimum(ends, starts + n) for n in prefixes)])
    hashes = mix((sums[stops] - sums[starts]) * back[starts])
    first = np.cumsum([0] + [len(p) + 1 for p in pieces])
    return hashes, np.diff(np.searchsorted(starts, first))


def prefix_hashes(texts: list[bytes | None], prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, a row for whole words and one for the
    first so many bytes of each word; and the number of words per text."""
    counts = np.zeros(len(texts), np.int64)
    found, group, owners, size = [np.zeros((1 + len(prefixes), 0), np.uint64)], [], [], 0

    def finish() -> None:
        hashes, n = _hash_pieces(group, prefixes)
        found.append(hashes)
        np.add.at(counts, owners, n)

    for i, piece in _pieces(texts):
        group.append(piece)
        owners.append(i)
        size += len(piece)
        if size >= PIECE_BYTES:
            finish()
            group, owners, size = [], [], 0
    if group:
        finish()
    return np.concatenate(found, axis=1), counts


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and the number of words per text."""
    hashes, counts = prefix_hashes(texts, ())
    return hashes[0], counts


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on, for every position with so many."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * PLACE[0]
    for i in range(1, width):
        total = total + words[i:n + i] * PLACE[i]
    return mix(total)


def shingles(words: np.ndarray, counts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, repeats included, and how many each
    text has. A text with fewer words has one shingle, its whole sequence; a text without
    words has none."""
    ends = np.cumsum(counts)
    starts = ends - counts
    every = ngrams(words, width)
    inside = np.ones(len(every), bool)
    for back in range(1, width):
        at = ends[:-1] - back
        inside[at[(at >= 0) & (at < len(every))]] = False
    short = np.flatnonzero((counts > 0) & (counts < width))
    n = np.where(counts >= width, counts - width + 1, 0)
    if not len(short):
        return every[inside], n
    for i in short:
        inside[starts[i]:ends[i]] = False
    whole = np.array([mix((words[starts[i]:ends[i]] * PLACE[:counts[i]]).sum(dtype=np.uint64, keepdims=True)
                          + np.uint64(counts[i]))[0] for i in short], np.uint64)
    places = np.cumsum(n)[short]
    n[short] = 1
    return np.insert(every[inside], places, whole), n


def split(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The part of ``values`` that belongs to each text."""
    at = 0
    for n in counts.tolist():
        yield values[at:at + n]
        at += n
