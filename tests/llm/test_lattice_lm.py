"""The subword model against a sum over all segmentations; texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import lattice_lm

SCHEMA = "doc_id bigint, text string, score string, n_tokens int"


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def all_ways(text: str, scores: dict) -> float:
    """The summed probability of every way to cut ``text``, one by one."""
    if not text:
        return 1.0
    total = sum(10 ** scores[text[:k]] * all_ways(text[k:], scores) for k in range(1, len(text) + 1) if text[:k] in scores)
    if text[0] not in scores:
        total += math.prod(10 ** scores[f"<0x{b:02X}>"] for b in text[0].encode()) * all_ways(text[1:], scores)
    return total


def test_forward_recursion_sums_all_segmentations(model):
    pieces = lattice_lm.Pieces(model)
    rng = random.Random(1)
    scores = pieces.log_probabilities({i: rng.randint(0, 1000) for i in range(len(pieces.names))})
    for word in ["a", "the", "nations", "été", "🙂x", "\x00", "中文字", "tionthe"]:
        assert pieces.log_likelihood(word, scores) == pytest.approx(math.log10(all_ways("▁" + word, scores)))
    assert math.isfinite(pieces.log_likelihood("long" * 20_000, scores))


def documents() -> list[tuple]:
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    rows = [(i, " ".join(vocabulary[int(400 * rng.random() ** 3)] for _ in range(rng.randint(0, 60))).title(), "x", 1)
            for i in range(300)]
    return rows + [(900, None, None, None), (None, "No id", None, None), (901, "ÉTÉ été\x0b x", None, None), (901, "twice", "x", 0),
                   (901, "twice", "x", 0), (902, " ".join("".join(rng.sample("aeinrst", 6)) for _ in range(80)), None, 0)]


@pytest.mark.parametrize("frequent", [0, 50, 200_000])
def test_word_model_equals_plain_counts(spark, model, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lattice_lm, "COUNTED_WORDS", 100)
    rows = documents()
    cut = lambda text: (text or "").encode().lower().split() + [None]
    held = lambda doc: doc is not None and doc % 4 == 0
    train = Counter(t for doc, text, *_ in rows if not held(doc) for t in cut(text))
    total, mass = sum(train.values()), sum(train.values()) + len(train) + 1
    out = lattice_lm.score_documents(spark.createDataFrame(rows, SCHEMA), model, F.col("doc_id") % 4 == 0).collect()
    key = lambda r: tuple(-1 if x is None else round(x, 6) for x in r)
    got = sorted(key((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)) for r in out)
    assert got == sorted(key((doc, held(doc), len(cut(text)), sum(t in train for t in cut(text)), total,
                              sum(math.log10((train[t] + 1) / mass) for t in cut(text)))) for doc, text, *_ in rows)
    # What looks like the training texts is likelier per token than random letters.
    per_token = {r.doc_id: r.score / r.n_tokens for r in out}
    usual = [per_token[i] for i in range(0, 300, 4)]
    assert sum(usual) / len(usual) > per_token[902] + 0.5


def test_empty_table(spark, model):
    assert lattice_lm.score_documents(spark.createDataFrame([], SCHEMA), model, F.lit(False)).count() == 0
    one = lattice_lm.score_documents(spark.createDataFrame([(1, None, None, None)], SCHEMA), model, F.lit(True)).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (1, 0, 0) and math.isfinite(one.score)
