"""Simple-8b words against exact round trips."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import simple8b


def numbers() -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    mixed = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) >> rng.integers(0, 64, 5000, dtype=np.uint64)
    full = np.array([0, 1, (1 << 60) - 1, 1 << 60, (1 << 64) - 1, 5, (1 << 64) - 1], np.uint64)
    return [np.array([], np.uint64), np.zeros(1, np.uint64), np.zeros(3000, np.uint64), mixed, full, np.tile(full, 400),
            rng.integers(0, 50_257, 20_000, dtype=np.uint64), rng.integers(0, 2, 512, dtype=np.uint64)]


@pytest.mark.parametrize("case", range(len(numbers())))
def test_round_trip_and_single_blocks(case):
    given = numbers()[case]
    words, per_block = simple8b.encode(given)
    assert (simple8b.decode(words) == given).all() and len(simple8b.decode(words)) == len(given)
    assert per_block.sum() == len(words) and len(per_block) == -(-len(given) // simple8b.BLOCK)
    ends = np.cumsum(per_block)
    for i in range(0, len(per_block), 3):
        block = simple8b.decode(words[ends[i] - per_block[i]:ends[i]])
        assert (block == given[i * simple8b.BLOCK:(i + 1) * simple8b.BLOCK]).all()


def test_words_are_as_full_as_they_can_be():
    for count, bits in zip(simple8b.COUNTS, simple8b.BITS):
        words, _ = simple8b.encode(np.full(count, (1 << int(bits)) - 1, np.uint64))
        assert len(words) == 1
