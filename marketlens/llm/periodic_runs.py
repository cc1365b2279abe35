"""Stretches of a text that repeat a passage of any length at least three times in a row.

A run is a stretch of consecutive words in which every word equals the one
``period`` words before it, and which no neighbouring word extends.  Runs are
found at doubling scales.  Any run of three periods holds a whole block, of the
scale's size and place, that occurs again one period later.  So each block is
compared with all places of the window after it at once: the sums of squared
differences of word numbers come from a convolution, done exactly in integers by
number-theoretic transforms.  A sum of zero is a distance at which the block
occurs again, and such places are extended in both directions.

All texts of a batch stand in one array, parted by numbers that occur once, and
the blocks of a scale are transformed side by side.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import whole_text

#: A run has at least so many words, and at least so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words that are searched together; a longer text is searched alone.
GROUP_WORDS = 1 << 17
#: Numbers in a transform's array, as many as stay in a core's cache.
CACHED = 1 << 14
#: The blocks of the first scale, which covers all distances below twice their size.
FIRST_BLOCK = 8
#: Larger blocks than this are not needed, however long the text.
LARGEST_BLOCK = 1 << 21
#: The prime 119 * 2^23 + 1, with 3 as a primitive root, has roots of unity up to order 2^23.
PRIME, ROOT, ORDER = 998244353, 3, 1 << 23
#: Prefix hashes that bound how far a repetition extends; the words themselves decide.
HASH_PRIME, HASH_BASE = (1 << 31) - 1, 1_000_003

_P = np.uint64(PRIME)


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo PRIME, in place; dividing is faster than numpy's remainder."""
    x -= x // _P * _P
    return x


class _Transform:
    """Number-theoretic transforms of ``size`` numbers each, over the columns of an array."""

    def __init__(self, size: int):
        self.size = size
        self.roots, self.order = np.ones(1, np.uint64), np.zeros(1, np.int64)
        while len(self.order) < size:
            n = len(self.order)
            turn = np.uint64(pow(ROOT, (PRIME - 1) // (4 * n), PRIME))
            self.roots = np.concatenate([self.roots, _reduce(self.roots * turn)])
            self.order = np.concatenate([2 * self.order, 2 * self.order + 1])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Transform ``x`` in place; position k holds the value at the root of number ``order[k]``."""
        parts, half = 1, self.size // 2
        while half:
            pairs = x.reshape(parts, 2, half, -1)
            low, high = pairs[:, 0], pairs[:, 1]
            turned = _reduce(high * self.roots[:parts, None, None])
            np.subtract(low + _P, turned, out=high)
            low += turned
            parts, half = 2 * parts, half // 2
            if parts & 0x11110:  # sums have grown by one PRIME a step
                _reduce(x)
        return _reduce(x)


_TRANSFORMS: dict[int, _Transform] = {}


def _transform(size: int) -> _Transform:
    if size not in _TRANSFORMS:
        _TRANSFORMS[size] = _Transform(size)
    return _TRANSFORMS[size]


def block_matches(words: np.ndarray, starts: np.ndarray, block: int, first: int,
                  distances: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of each block that occurs again ``first`` to ``first + distances - 1`` words later.

    ``words`` are numbers, with ``first + 2 * (block + distances)`` more behind
    the last start.  The sum of squared differences is worked out modulo PRIME,
    so a rare pair found here may differ after all.
    """
    size = 1 << (block + distances - 1).bit_length()
    transform, found = _transform(size), []
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduce(words * words))])
    place = np.argsort(transform.order)
    wanted = place[(size - np.arange(block - 1, block - 1 + distances)) % size]
    for at in range(0, len(starts), max(1, CACHED // size)):
        here = starts[at:at + max(1, CACHED // size)]
        blocks = np.zeros((size, len(here)), np.uint64)
        blocks[:block] = words[here + np.arange(block - 1, -1, -1)[:, None]]
        windows = words[here + first + np.arange(size)[:, None]]
        products = _reduce(transform(blocks) * transform(windows))[place]
        crossed = transform(products)[wanted]  # size times the sum of products, per distance
        there = here + first + np.arange(distances)[:, None]
        sums = squares[here + block] - squares[here] + squares[there + block] - squares[there]
        lag, column = np.nonzero(_reduce(_reduce(sums) * np.uint64(size)) == _reduce(crossed * np.uint64(2)))
        found.append((here[column], lag + first))
    starts, lags = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    return starts[lags > 0], lags[lags > 0]


class _Repetitions:
    """How far repetitions in ``words`` extend, inside the texts that end before ``ends``."""

    def __init__(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        self.words, self.begins, self.ends = words, begins, ends
        prime = np.uint64(HASH_PRIME)
        self.powers = np.ones(1, np.uint64)
        while len(self.powers) <= len(words):
            step = np.uint64(pow(HASH_BASE, len(self.powers), HASH_PRIME))
            self.powers = np.concatenate([self.powers, self.powers * step % prime])
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words % prime * self.powers[:len(words)] % prime) % prime])

    def _equal(self, a: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the hashes of ``length`` words from ``a`` and from ``a + distance`` agree."""
        prime, b = np.uint64(HASH_PRIME), a + distance
        one = (self.prefix[a + length] + prime - self.prefix[a]) % prime * self.powers[distance] % prime
        return one == (self.prefix[b + length] + prime - self.prefix[b]) % prime

    def _reach(self, at: np.ndarray, distance: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """The most words before or from ``at`` that return after ``distance``, by binary search."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._equal(at - middle if back else at, distance, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def extend(self, at: np.ndarray, distance: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(begin, end, distance) of the runs through the words ``at`` that return after ``distance``."""
        text = np.searchsorted(self.begins, at, "right") - 1
        after = self._reach(at, distance, np.maximum(self.ends[text] - at - distance, 0), False)
        before = self._reach(at, distance, at - self.begins[text], True)
        long = (after > 0) & (before + after + distance >= np.maximum(MIN_WORDS, MIN_PERIODS * distance))
        runs = np.stack([at - before, at + after + distance, distance, text])[:, long]
        for begin, end, period, text in np.unique(runs, axis=1).T.tolist():
            if np.array_equal(self.words[begin:end - period], self.words[begin + period:end]):
                yield begin, end, period
            else:  # different words had equal hashes
                yield from self._all(self.begins[text], self.ends[text], period)

    def _all(self, begin: int, end: int, distance: int) -> Iterator[tuple[int, int, int]]:
        """All runs of a text at ``distance``, from the places where words differ."""
        wrong = begin + np.flatnonzero(self.words[begin:end - distance] != self.words[begin + distance:end])
        edges = [begin - 1, *wrong.tolist(), end - distance]
        for left, right in zip(edges, edges[1:]):
            if right - left - 1 + distance >= max(MIN_WORDS, MIN_PERIODS * distance) and right - left > 1:
                yield left + 1, right + distance, distance


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Block size, first distance and number of distances, for texts of up to ``longest`` words."""
    yield FIRST_BLOCK, 0, 2 * FIRST_BLOCK
    scale = 2 * FIRST_BLOCK
    while MIN_PERIODS * scale <= longest:
        block = min(scale, LARGEST_BLOCK)
        for first in range(scale, 2 * scale, block):
            yield block, first, block
        scale *= 2


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Per text, given as word numbers: (start, length, smallest period) of all runs, by start and period."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    begins, largest = ends - lengths, max((int(t.max()) for t in texts if len(t)), default=0)
    apart = np.arange(largest + 1, largest + 1 + len(texts), dtype=np.uint64)
    words = np.concatenate([x for text, mark in zip(texts, apart) for x in (text, [mark])]).astype(np.uint64)
    repetitions = _Repetitions(words, begins, ends)
    found: dict[tuple[int, int], int] = {}
    for block, first, distances in _scales(int(lengths.max(initial=0))):
        starts = np.arange(0, len(words), block)
        text = np.minimum(np.searchsorted(ends, starts), len(ends) - 1)
        long = lengths[text] >= max(MIN_WORDS, MIN_PERIODS * first)
        starts = starts[long & (starts + block + max(first, 1) <= ends[text])]
        padded = np.concatenate([words, np.zeros(first + 2 * (block + distances), np.uint64)])
        at, distance = block_matches(padded, starts, block, first, distances)
        # A block that returns inside a run of a shorter period is part of that run.
        known = np.array(sorted((b, e) for (b, e), period in found.items() if period <= block)).reshape(-1, 2)
        if len(known):
            reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
            new = at + distance + block > reach[np.searchsorted(known[:, 0], at, "right")]
            at, distance = at[new], distance[new]
        for begin, end, period in repetitions.extend(at, distance):
            found[begin, end] = min(period, found.get((begin, end), period))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (begin, end), period in found.items():
        text = int(np.searchsorted(ends, begin))
        runs[text].append((begin - int(begins[text]), end - begin, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run contains after its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def _searched(texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed text of each text, searched in groups of about GROUP_WORDS words."""
    group: list[list[bytes]] = []

    def search() -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
        number = defaultdict(count(1).__next__)
        numbered = [np.fromiter(map(number.__getitem__, words), np.uint64, len(words)) for words in group]
        for words, runs in zip(group, find_runs(numbered)):
            yield runs, collapse(words, runs)

    size = 0
    for text in texts:
        words = text.as_py().encode().split()
        if group and size + len(words) > GROUP_WORDS:
            yield from search()
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield from search()


def find_repeated(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its ``runs`` and its text without repetition.

    ``runs`` holds (start, length, period) in words, by start and then period; a
    word is anything between ASCII white space.  A run has at least MIN_WORDS
    words and MIN_PERIODS periods.  ``collapsed`` is the text with one space
    between words and only the first period of each run.  A NULL or empty text
    has no runs and collapses to ''.  Texts are searched whole, however long;
    rows that repeat a doc_id are searched alike, and other columns are ignored.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"

    @F.arrow_udf(f"struct<runs: array<{run}>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        offsets, parts, collapsed = [0], [], []
        for runs, text in _searched(texts):
            parts += runs
            offsets.append(len(parts))
            collapsed.append(text.decode())
        table = np.array(parts, np.int64).reshape(-1, 3).T
        rows = pa.StructArray.from_arrays([pa.array(c) for c in table], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return docs.select("doc_id", search(whole_text()).alias("found")).select("doc_id", "found.*")


def digest(repeated: DataFrame) -> DataFrame:
    """Per row: the number of runs, the run with the most periods, and checksums of runs and collapsed text.

    Of runs with equally many periods the first by start, then period, counts.
    """
    nothing = F.struct(*[F.lit(None).cast("bigint").alias(c) for c in ("start", "length", "period")])
    most = F.aggregate("runs", nothing, lambda best, run: F.when(
        best["period"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return repeated.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
