"""Simple-8b coding of whole numbers in 64-bit words, vectorised over blocks.

The top four bits of a word select how many numbers of how many bits fill the
other sixty.  A number over sixty bits is escaped: a word with selector
``ESCAPE`` carries its top bits and the next word the rest.  Numbers are coded
in blocks of ``BLOCK``; each block starts a new word, and its number of words is
kept, so that blocks can be read alone.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
BLOCK = 512
_U = np.uint64


def _selectors(numbers: np.ndarray) -> np.ndarray:
    """For every number, the selector of a word that starts there, as (blocks, BLOCK)."""
    blocks = -(-len(numbers) // BLOCK)
    bits = np.full(blocks * BLOCK, 255, np.uint8)
    # The exponent is the bit length, for some numbers over 53 bits one more; over 60 comes an escape.
    bits[:len(numbers)] = np.minimum(np.frexp(numbers.astype(np.float64))[1], 60)
    most = {1: np.pad(bits.reshape(blocks, BLOCK), ((0, 0), (0, 60)), constant_values=255)}
    for count in COUNTS[::-1][1:]:  # the most bits among so many numbers from each place on
        half = max(c for c in most if count - c in most)
        joined = np.full_like(most[1], 255)
        joined[:, :-half] = np.maximum(most[half][:, :-half], most[count - half][:, half:])
        most[int(count)] = joined
    chosen = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        fits = most[int(COUNTS[selector])][:, :BLOCK] <= BITS[selector]
        chosen[fits] = selector
    return chosen


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``numbers`` (uint64), and how many words each block has."""
    if not len(numbers):
        return np.empty(0, _U), np.empty(0, np.int64)
    chosen = _selectors(numbers)
    starts = np.zeros(chosen.shape, bool)
    row, at = np.arange(len(chosen)), np.zeros(len(chosen), np.int64)
    length = np.full(len(chosen), BLOCK)
    length[-1] = len(numbers) - BLOCK * (len(chosen) - 1)
    while len(row):  # all blocks move on by one word
        starts[row, at] = True
        at = at + COUNTS[chosen[row, at]]
        row, at = row[at < length[row]], at[at < length[row]]
    place = np.flatnonzero(starts)
    selector = chosen.reshape(-1)[place]
    words = selector.astype(_U) << _U(60)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[own] |= (numbers[place[own] + k] & _U((1 << 60) - 1)) << _U(BITS[s] * k)
    per_block = np.bincount(place // BLOCK, minlength=len(chosen))
    large = np.flatnonzero(numbers[place] >> _U(60))
    if len(large):
        escapes = _U(ESCAPE << 60) | numbers[place[large]] >> _U(60)
        words = np.insert(words, large, escapes)
        per_block += np.bincount(place[large] // BLOCK, minlength=len(chosen))
    return words, per_block


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers in whole blocks of words."""
    selector = (words >> _U(60)).astype(np.int64)
    escaped = np.flatnonzero(selector == ESCAPE)
    count = np.append(COUNTS, [0, 0])[selector]
    end = np.cumsum(count)
    numbers = np.empty(end[-1] if len(end) else 0, _U)
    for s in np.unique(selector[selector != ESCAPE]):
        own = np.flatnonzero(selector == s)
        start, mask = end[own] - COUNTS[s], _U((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            numbers[start + k] = (words[own] >> _U(BITS[s] * k)) & mask
    numbers[end[escaped]] |= (words[escaped] & _U(15)) << _U(60)
    return numbers
