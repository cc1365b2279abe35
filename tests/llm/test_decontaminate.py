"""Benchmark leaks planted in texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm import decontaminate

DOCS = "doc_id bigint, text string, item_id string, score int"
ITEMS = "item_id bigint, text string, start int"


def slow_alignment(passage: list, item: list) -> float:
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -0.5), table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
    return max(map(max, table))


def test_alignment_equals_the_plain_recursion():
    rng = random.Random(1)
    for _ in range(200):
        passage, item = ([rng.randint(1, 4) for _ in range(rng.randint(0, 14))] for _ in range(2))
        assert decontaminate.aligned_words(np.array(passage, np.int32), np.array(item, np.int32)) == slow_alignment(passage, item)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 50))), 1) for i in range(30)]
    items += [(100, None, None), (101, "", 0), (102, "Two words", 0), (None, "an item that has no id but seven words", 0)]
    rows, leaks = [], set()
    for doc in range(600):
        words = [word() for _ in range(rng.randint(0, 300))]
        if doc % 3 == 0:
            item = 0 if doc % 2 else rng.randrange(30)  # item 0 leaks very often
            leaked = items[item][1].split()
            if doc % 4 == 1:  # every seventh word changed, another one missing
                leaked = ["changed" if k % 7 == 3 else w for k, w in enumerate(leaked) if k % 14 != 10]
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in leaked]
            leaks.add((doc, item))
        rows.append((doc, " ".join(words), "clash", 1))
    rows += [(700, None, None, None), (None, "so AN item that has no id, but seven words!", None, None)]
    return rows, items, leaks | {(None, None)}


def test_finds_copied_and_edited_items_only(spark, corpus):
    rows, items, leaks = corpus
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == leaks
    clean = decontaminate.drop_leaked(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {doc for doc, _ in leaks}


@pytest.mark.parametrize("step", [4, 5])
def test_finds_edited_copies_beside_exact_ones(spark, step):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(24)), 1) for i in range(20)]
    rows = [(i, text, "", 1) for i, text, _ in items]
    for i, text, _ in items:
        edited = [f"new{k}" if k % step == step - 1 else w for k, w in enumerate(text.split())]
        rows.append((100 + i, " ".join(edited), "", 1))
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i + d, i) for i in range(20) for d in (0, 100)}


def test_short_items_leak_as_a_whole(spark):
    items = [(1, "What is the capital of France?", 0), (2, "Name the three largest moons of the planet Jupiter", 0)]
    texts = ["Rome is the capital, and so it stays.", "Tell me what is the capital of Spain.",
             "She asked: what is the capital of France", "the three largest moons were seen",
             "Now name the three largest moons of planet Jupiter."]
    docs = spark.createDataFrame([(i, text, "", 1) for i, text in enumerate(texts)], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (4, 2)}


def test_blocks_of_the_benchmark_agree(spark, corpus, monkeypatch):
    rows, items, leaks = corpus
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 20)
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks


def test_a_block_is_written_before_the_next_is_read(spark, corpus, monkeypatch):
    rows, items, _ = corpus
    docs, benchmark, steps = spark.createDataFrame(rows[:20], DOCS), spark.createDataFrame(items, ITEMS), []
    for name in ("collect", "checkpoint"):
        def noted(df, *args, name=name, whole=getattr(type(docs), name), **kwargs):
            steps.append(name)
            return whole(df, *args, **kwargs)
        monkeypatch.setattr(type(docs), name, noted)
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 12)
    decontaminate.find_leaks(docs, benchmark)
    assert steps == ["collect", "checkpoint"] * 3


def test_empty_tables(spark, corpus):
    rows, items, _ = corpus
    none, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)
    assert decontaminate.find_leaks(none, benchmark).count() == 0
    docs = spark.createDataFrame(rows, DOCS)
    assert decontaminate.drop_leaked(docs, spark.createDataFrame([], ITEMS)).count() == len(rows)
