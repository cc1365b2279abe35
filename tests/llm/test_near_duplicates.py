"""Near duplicates against all pairs in plain Python; the texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm import near_duplicates

SCHEMA = "doc_id bigint, text string, digest string, links int"


def ngrams(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return a == b or bool(a | b) and len(a & b) >= 0.8 * len(a | b)


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def texts() -> list[str | None]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    hot = [word() for _ in range(150)]
    made: list[str | None] = [edited(rng, hot, rng.randint(0, 5)) for _ in range(160)]
    for _ in range(40):
        base = [word() for _ in range(rng.randint(20, 300))]
        made += [edited(rng, base, k) for k in (0, 0, 1, 3)]
    chain = [word() for _ in range(100)]
    for i in range(8):  # each like the next, the ends unlike
        chain[i * 12] = f"link{i}"
        made.append(" ".join(chain))
    return made + [None, "", " \n", "one two", "one  two", "one two three", "long " * 30_000, "long " * 30_001]


@pytest.fixture(scope="module")
def expected():
    sets = [ngrams(t) for t in texts()]
    links = [[j for j in range(len(sets)) if j != i and similar(sets[i], sets[j])] for i in range(len(sets))]
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            least = min([label[i], *(label[j] for j in near)])
            changed |= least < label[i]
            label[i] = least
    return {i: (label[i], len(links[i])) for i in range(len(sets))}


@pytest.mark.parametrize("block", [500, 50])
def test_classes_and_links_equal_all_pairs(spark, expected, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, "clash", 3) for i, t in enumerate(texts())], SCHEMA).repartition(6)
    out = near_duplicates.near_duplicates(docs).collect()
    assert len(out) == len(expected)
    assert {r.doc_id: (r.class_id, r.links) for r in out} == expected


def test_one_document_of_each_class_stays(spark, expected):
    docs = spark.createDataFrame([(i, t, "clash", 3) for i, t in enumerate(texts())], SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({label for label, _ in expected.values()})


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c", None, None)] * 2 + [(5, "a b c", None, None), (None, "x", None, None)]
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.class_id or 0, r.links) for r in out) == [(0, 0), (5, 2), (5, 2), (5, 2)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicates.keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.9999, 24)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands <= 24
    with pytest.raises(ValueError):
        near_duplicates.choose_bands(0.1, 0.9999, 10)


def test_share_of_common_bands_follows_similarity():
    rng = np.random.default_rng(1)
    hits = 0
    for _ in range(300):
        items = rng.integers(0, 1 << 32, 180, dtype=np.uint32)
        a, b = np.unique(items[:150]), np.unique(items[30:])  # similarity 2/3
        hits += (near_duplicates.band_hashes(a, 20, 3) == near_duplicates.band_hashes(b, 20, 3)).sum()
    assert abs(hits / 6000 - (2 / 3) ** 3) < 0.03
