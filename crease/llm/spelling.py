"""Group the spellings of a word: words one edit apart, led by the much more frequent form.

A word is a point whose coordinates count its letters. One inserted or deleted letter moves
that point by 1 in L1 distance, one replaced letter by 2 at most. So words one edit apart
are found by range searches in k-d trees, one pair of word lengths at a time, whose boxes
rule out most words; the letters of what is left are then compared in order.

A coarse tree per length, grown on a bounded sample, deals the words into cells. Every word
lies in one cell and also visits the cells within its search distance, where a finer tree
is searched. The sample only sets how even the cells are, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch

LATIN_WORD = "[A-Za-z\\u00C0-\\u00FF]+"
LETTERS = 26
OTHERS = 6
LEAF_WORDS = 32
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("form", pa.string())])


class Box(NamedTuple):
    """A part of a k-d tree: the extremes of its points, and either two parts or the points."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, ...]
    rows: np.ndarray | int


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as a row of code points each."""
    return np.array(words).view("<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row. Letters beyond a-z share a few counters,
    which can only bring words closer."""
    slot = np.where((codes >= 97) & (codes < 97 + LETTERS), codes - np.uint32(97), LETTERS + codes % OTHERS).astype(np.int64)
    width = LETTERS + OTHERS
    at = slot + np.arange(len(codes))[:, None] * width
    return np.bincount(at.ravel(), minlength=len(codes) * width).reshape(len(codes), width).astype(np.int32)


def _halve(points: np.ndarray) -> tuple[int, int]:
    """The counter that varies most, and the value up to which points go left."""
    axis = int(np.argmax(points.var(axis=0)))
    values = points[:, axis]
    return axis, min(int(np.median(values)), int(values.max()) - 1)


def grow(points: np.ndarray, rows: np.ndarray, most: int) -> Box:
    """A k-d tree over ``rows`` of ``points`` with up to ``most`` points in a leaf. Equal
    points stay together."""
    own = points[rows]
    low, high = own.min(axis=0), own.max(axis=0)
    if len(rows) <= most or (low == high).all():
        return Box(low, high, (), rows)
    axis, cut = _halve(own)
    left = own[:, axis] <= cut
    return Box(low, high, (grow(points, rows[left], most), grow(points, rows[~left], most)), rows)


def divide(sample: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray, numbers: Iterator[int]) -> Box:
    """A coarse tree whose leaves, numbered from ``numbers``, cover all of low to high and
    hold about equal shares of the sample."""
    if cells <= 1 or len(sample) < 2 or (sample == sample[0]).all():
        return Box(low, high, (), next(numbers))
    axis, cut = _halve(sample)
    left = sample[:, axis] <= cut
    below, above = high.copy(), low.copy()
    below[axis], above[axis] = cut, cut + 1
    share = min(max(round(cells * left.mean()), 1), cells - 1)
    return Box(low, high, (divide(sample[left], share, low, below, numbers),
                           divide(sample[~left], cells - share, above, high, numbers)), -1)


def within(box: Box, points: np.ndarray, rows: np.ndarray, distance: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves with the rows of ``points`` that are within an L1 distance of their box."""
    own = points[rows]
    away = np.maximum(box.low - own, 0).sum(axis=1) + np.maximum(own - box.high, 0).sum(axis=1)
    rows = rows[away <= distance]
    if len(rows) and not box.halves:
        yield box, rows
    elif len(rows):
        for half in box.halves:
            yield from within(half, points, rows, distance)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of code points is one replaced letter, or one letter less, away from
    the row beside it."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= width


def near_words(tree: Box, points: np.ndarray, codes: np.ndarray, asked: np.ndarray, distance: int) -> np.ndarray:
    """Pairs (asked, found) of words one edit apart; ``tree`` holds ``codes`` by ``points``."""
    mine, pairs = letter_counts(asked), [np.zeros((2, 0), np.int64)]
    for leaf, rows in within(tree, mine, np.arange(len(asked)), distance):
        for some in np.array_split(rows, -(-len(rows) * len(leaf.rows) // 250_000)):
            apart = np.abs(mine[some][:, None] - points[leaf.rows]).sum(axis=2)
            a, b = np.nonzero(apart <= distance)
            a, b = some[a], leaf.rows[b]
            pairs.append(np.stack([a, b])[:, one_edit_apart(asked[a], codes[b])])
    return np.concatenate(pairs, axis=1)


def _best(word: np.ndarray, form: np.ndarray, words: np.ndarray, n: np.ndarray) -> pa.Table:
    """Per word, how many near forms it has and the most frequent of them."""
    order = np.lexsort((words[form], -n[form], word))
    word, form = word[order], form[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.table([words[word[first]].tolist(), np.diff(first, append=len(word)), -n[form[first]],
                     words[form[first]].tolist()], FOUND)


def _search_cell(table: pa.Table) -> pa.Table:
    """Compare the words of a cell with each other and with its visitors."""
    rows = table.to_pydict()
    words, n, own = np.array(rows["word"]), np.array(rows["n"], np.int64), np.array(rows["own"])
    size = np.char.str_len(words)
    if not own.any():
        return FOUND.empty_table()
    length = int(size[own][0])
    here = np.flatnonzero(own)
    codes = code_points(words[here].tolist())
    points = letter_counts(codes)
    tree = grow(points, np.arange(len(here)), LEAF_WORDS)
    pairs = []
    for asked, distance in ((np.flatnonzero(size == length), 2), (np.flatnonzero(size < length), 1)):
        if len(asked):
            a, b = near_words(tree, points, codes, code_points(words[asked].tolist()), distance)
            pairs.append((asked[a], here[b]))
            if distance == 1:
                pairs.append((here[b], asked[a]))
    return _best(*(np.concatenate(side) for side in zip(*pairs)), words, n)


def word_counts(texts: DataFrame, text: str = "text", pattern: str = LATIN_WORD, least_letters: int = 6,
                least_count: int = 5) -> DataFrame:
    """(word, n): how often each run of letters occurs in all whole texts, A-Z as a-z. Words
    with fewer than ``least_letters`` code points or ``least_count`` occurrences are left
    out. Null texts have no words."""
    found = texts.select(F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("printed"))
    return (found.where(F.length("printed") >= least_letters).groupBy("printed").count()
            .groupBy(F.translate("printed", ascii_uppercase, ascii_lowercase).alias("word"))
            .agg(F.sum("count").alias("n")).where(F.col("n") >= least_count))


def _cells(words: DataFrame, cell_words: int, sample_words: int) -> dict[int, Box]:
    """A coarse tree for every word length, fitted on ``sample_words`` words in all."""
    sizes = {r.size: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    sample: dict[int, list[str]] = {size: [] for size in sizes}
    if any(n > cell_words for n in sizes.values()):
        for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(sample_words).toLocalIterator():
            sample[len(r.word)].append(r.word)
    numbers, width = iter(range(1 << 62)), LETTERS + OTHERS
    return {size: divide(letter_counts(code_points(sample[size])) if sample[size] else np.zeros((0, width), np.int32),
                         -(-n // cell_words), np.zeros(width, np.int32), np.full(width, size, np.int32), numbers)
            for size, n in sizes.items()}


def _deal(batches: Iterator[pa.RecordBatch], cells: dict[int, Box]) -> Iterator[pa.RecordBatch]:
    """Every word in its own cell and in those where a word one edit away can lie."""
    for batch in batches:
        size = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(size).tolist():
            group = batch.take(pa.array(np.flatnonzero(size == length)))
            points = letter_counts(code_points(group["word"].to_pylist()))
            every = np.arange(len(group))
            home = np.zeros(len(group), np.int64)
            for cell, own in within(cells[length], points, every, 0):
                home[own] = cell.rows
            for other, distance in ((length, 2), (length + 1, 1)):
                for cell, some in within(cells[other], points, every, distance) if other in cells else ():
                    visitors = group.take(pa.array(some))
                    yield pa.record_batch({"cell": np.full(len(some), cell.rows), "word": visitors["word"], "n": visitors["n"],
                                           "own": (home[some] == cell.rows) & (other == length)})


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word ends. Forms grow more frequent
    along a chain, so it has no circle; each round doubles the steps taken."""
    roots = scratch.store(forms.select("word", F.col("form").alias("root")))
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        joined = scratch.store(roots.join(later, "root", "left"))
        if joined.where("later IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("later", "root").alias("root"))


def group_spellings(words: DataFrame, ratio: int = 5, cell_words: int = 8_192, sample_words: int = 200_000) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``n_near`` counts the words exactly one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of them (ties: the first in code-point order) if it occurs
    at least ``ratio`` (2 or more) times as often as the word, else null; ``root`` is where
    following forms ends, the word itself if it has none. Words must be distinct and not
    empty; rows with a null are left out."""
    scratch = Scratch(words.sparkSession)
    words = scratch.store(words.select("word", F.col("n").cast("long")).dropna())
    cells = _cells(words, cell_words, sample_words)
    near = (words.mapInArrow(lambda batches: _deal(batches, cells), "cell long, word string, n long, own boolean")
            .groupBy("cell").applyInArrow(_search_cell, "word string, n_near long, less long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best")))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = scratch.store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = _roots(scratch, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
