"""Benchmark items that leaked into training documents, also when edited.

One pass over the texts finds every word n-gram that a benchmark item has too.
The words around an item's n-grams are then aligned with the item, and the
Smith-Waterman alignment gives the score.

Every n-gram counts, however common: an edited copy may have kept only phrases that
occur elsewhere as well.  Passages that lack too many words of an item to reach
the score are not aligned, which spares most of the work and loses nothing.

The benchmark is handled in blocks of bounded size, since its vocabulary and
n-grams go to every task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .text import listed_rows, text_hash, whole_text

#: Words in a row that a copy must have kept to be aligned.
SEED = 3
#: An item has leaked when so much of it, or so many words, align.
SHARE, ENOUGH_WORDS = 0.5, 30
#: Fewer aligned words are a common phrase, unless they are the whole item.
PHRASE = 7
#: Items handled in one pass over the documents.
ITEMS_PER_PASS = 20_000

_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(_SPACES).split()


def words_needed(item_words: int) -> float:
    """The aligned words from which on an item of ``item_words`` words has leaked."""
    return min(max(SHARE * item_words, min(item_words, PHRASE)), ENOUGH_WORDS)


class Benchmark:
    """Items (item_id, text) as numbers for their words, from 1, with an index of their n-grams."""

    def __init__(self, items: list[tuple]):
        texts = [plain_words(text) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.words = [self.numbers(t) for t in texts]
        own = [np.unique(self.codes(w)) for w in self.words]
        codes = np.concatenate([np.empty(0, np.int64), *own])
        order = np.argsort(codes, kind="stable")
        self.seeds = codes[order]
        self.places = np.repeat(np.arange(len(own)), [len(o) for o in own])[order]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; 0 for words that no item has."""
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words))

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """One code per n-gram; -1 where a word is unknown."""
        count = max(0, len(numbers) - SEED + 1)
        code, known = np.zeros(count, np.int64), np.ones(count, bool)
        for i in range(SEED):
            part = numbers[i:i + count]
            code = code * (len(self.number) + 1) + part
            known &= part > 0
        return np.where(known, code, -1)

    def passages(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every item that shares n-grams with a text, with the words around them."""
        codes = self.codes(numbers)
        at = np.flatnonzero(codes >= 0)
        first = np.searchsorted(self.seeds, codes[at])
        count = np.searchsorted(self.seeds, codes[at], "right") - first
        # One entry for each n-gram of the text and item that has it.
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places, at = self.places[np.repeat(first, count) + nth], np.repeat(at, count)
        order = np.argsort(places, kind="stable")
        places, at = places[order], at[order]
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(places)) + 1) if len(at) else ():
            place, near = int(places[own[0]]), at[own]
            # An alignment with enough words spans no more of the text, as each word left out costs a half.
            size = len(self.words[place])
            reach = int(3 * size - 2 * words_needed(size))
            for part in np.split(near, np.flatnonzero(np.diff(near) > 2 * reach) + 1):
                yield place, numbers[max(0, part[0] - reach):part[-1] + SEED + reach]

    def leaks(self, text: str) -> list[dict]:
        """The items that leaked into ``text``, each once, with their best alignment."""
        best: dict = {}
        for place, passage in self.passages(self.numbers(plain_words(text))):
            item = self.words[place]
            needed = words_needed(len(item))
            if np.isin(item, passage).sum() < needed:  # no alignment has more words than these
                continue
            aligned = aligned_words(passage, item)
            if aligned >= needed:
                words, score = best.get(self.ids[place], (0.0, 0.0))
                best[self.ids[place]] = max(words, aligned), max(score, aligned / len(item))
        return [{"item_id": i, "aligned_words": words, "score": score} for i, (words, score) in best.items()]


def aligned_words(passage: np.ndarray, item: np.ndarray) -> float:
    """The best Smith-Waterman score of ``item`` in ``passage``, in matching words.

    A match counts 1; a changed, added or missing word costs a half.
    """
    slope = 0.5 * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = np.maximum(row - 0.5, 0)
        np.maximum(step[1:], row[:-1] + np.where(passage == word, 1, -0.5), out=step[1:])
        row = np.maximum.accumulate(step + slope) - slope  # words of the passage left out
        best = max(best, row.max())
    return float(best)


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The leaks of one block of items, written, so that the block's texts can be freed."""
    benchmark = Benchmark(items.select("item_id", whole_text().alias("text")).collect())

    @F.pandas_udf("array<struct<item_id:bigint,aligned_words:double,score:double>>")
    def leaked(texts: pd.Series) -> pd.Series:
        return pd.Series([benchmark.leaks(text) for text in texts], dtype=object)

    return docs.select("doc_id", text_hash().alias("text_hash"), F.inline(leaked(whole_text()))).checkpoint()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that leaked into it.

    Returns doc_id, text_hash, item_id, ``aligned_words`` and ``score``, their
    share of the item.  Items of fewer than ``SEED`` words, or NULL, are never
    found, nor are copies that kept no ``SEED`` words in a row.  Items of up to
    ``PHRASE`` words are found as a whole only.  A NULL text has no leaks, repeated rows give a row each, and other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.union, [_leaks(docs, benchmark.where(part == i)) for i in range(passes)])


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaked, with all their columns."""
    return listed_rows(docs, find_leaks(docs, benchmark).select("doc_id", "text_hash"), "left_anti")
