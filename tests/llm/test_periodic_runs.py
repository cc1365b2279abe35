"""Runs of repeated passages against a plain search at every period; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, period string"


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) from comparing all pairs of words at each distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i > begin and i + period - begin >= max(24, 3 * period):
                    found.setdefault((begin, i + period), period)
                begin = i + 1
    return sorted(((b, e - b, p) for (b, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, longest: int = 400) -> list[int]:
    """Numbers of few or many kinds, into which some passages are repeated."""
    n, kinds = rng.randint(0, longest), rng.choice([1, 2, 3, 50, 400])
    words = [rng.randint(1, kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 4) if n > 30 else 0):
        period, start = rng.randint(1, n // 3), rng.randrange(n)
        for i in range(start + period, min(n, start + rng.randint(period, 6 * period))):
            words[i] = words[i - period]
    return words


def check(texts: list[list[int]]) -> int:
    found = periodic_runs.find_runs([np.array(t, np.uint64) for t in texts])
    for text, runs in zip(texts, found):
        assert runs == plain_runs(text)
    return sum(map(len, found))


def test_all_runs_are_found():
    rng = random.Random(3)
    assert check([repetitive(rng) for _ in range(600)]) > 200


def test_equal_hashes_of_different_words(monkeypatch):
    monkeypatch.setattr(periodic_runs, "HASH_PRIME", 13)
    rng = random.Random(4)
    assert check([repetitive(rng, 150) for _ in range(150)]) > 30


def test_blocks_smaller_than_the_period(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LARGEST_BLOCK", 16)
    rng = random.Random(5)
    assert check([repetitive(rng) for _ in range(200)]) > 60


@pytest.mark.parametrize("size", [2, 8, 64, 1 << 13])
def test_transform_multiplies_polynomials(size):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, periodic_runs.PRIME, (size, 2), dtype=np.uint64) for _ in range(2))
    transform = periodic_runs._transform(size)
    place = np.argsort(transform.order)
    product = transform(a.copy()) * transform(b.copy()) % np.uint64(periodic_runs.PRIME)
    back = transform(product[place])[place[-np.arange(size) % size]]
    first = sum(int(a[i, 1]) * int(b[-i % size, 1]) for i in range(size))
    assert int(back[0, 1]) == first * size % periodic_runs.PRIME


def test_documents(spark):
    rng = random.Random(6)
    names = ["été", "the", "<0x0A>", "a\x0bb", "\xa0", "x"]
    texts = [" ".join(names[w % 6] for w in repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \n\t ", "na " * 70_000, "\r\n".join(["one two three"] * 9) + " end"]
    rows = [(i, t, 5, "clash") for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "x " * 30, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = periodic_runs.find_repeated(docs)
    out = sorted(map(tuple, periodic_runs.digest(found).collect()), key=str)
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 70_000, 1)] if len(words) == 70_000 else plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected.append((doc, len(runs), *most, 1000 * most[1] // most[2] if runs else None,
                         hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert out == sorted(expected, key=str)


def test_empty_table(spark):
    assert periodic_runs.digest(periodic_runs.find_repeated(spark.createDataFrame([], SCHEMA))).count() == 0
