"""The compression classifier on held-out texts; all texts are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from marketlens.llm import compression_quality

DOCS = "doc_id bigint, text string, quality int, score string"
LABELS = "doc_id bigint, quality int, text string"


def corpus(n: int = 900) -> tuple[list, list]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        good = rng.random() < 0.8
        words = rng.choices(vocabulary, k=rng.randint(20, 400))
        docs.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), 1 - good, "x"))
        labels.append((i, int(good), "clash"))
    docs += [(9000, None, None, None), (9001, "", None, None), (None, "no id", 0, None), (9002, "long words " * 50_000, None, None)]
    return docs, labels + [(9000, 1, None), (9003, 0, None), (None, 1, None), (5, None, None)]


def test_held_out_accuracy_and_calibration(spark):
    docs, labels = corpus()
    held_out = F.col("doc_id") % 5 == 0
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    out = compression_quality.score_documents(*frames, held_out).collect()
    assert len(out) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in out)
    truth = {doc: quality for doc, quality, _ in labels[:900] if quality is not None}
    unseen = [(r.score, r.predicted, truth[r.doc_id]) for r in out if r.held_out and r.doc_id in truth]
    assert len(unseen) > 150
    assert sum(p == y for _, p, y in unseen) / len(unseen) > 0.97
    assert sum(s for s, *_ in unseen) / len(unseen) == pytest.approx(sum(y for *_, y in unseen) / len(unseen), abs=0.08)


def test_few_or_no_labels(spark):
    docs, labels = corpus(12)
    frame = spark.createDataFrame(docs, DOCS)
    few = compression_quality.score_documents(frame, spark.createDataFrame(labels[:3], LABELS), F.lit(False))
    assert few.count() == len(docs)
    none = compression_quality.score_documents(frame, spark.createDataFrame([], LABELS), F.lit(False))
    assert {r.score for r in none.collect()} == {0.5}
    assert compression_quality.score_documents(spark.createDataFrame([], DOCS), spark.createDataFrame(labels, LABELS), F.lit(False)).count() == 0


def test_scores_equal_plain_compression(spark):
    docs, labels = corpus(200)
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    model = compression_quality.fit(*frames)

    def size(text: str, dictionary: bytes) -> int:
        data, total = text.encode(), 0
        for at in range(0, len(data), 1024):
            packer = zstandard.ZstdCompressor(3, zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)
            total += len(packer.compress(data[at:at + 1024]))
        return total

    expected = []
    for doc, text, *_ in docs:
        good, bad = size(text or "", model.good), size(text or "", model.bad)
        feature = (bad - good) / max(good, bad, 1)
        expected.append((str(doc), 1 / (1 + math.exp(-model.intercept - model.slope * feature))))
    out = compression_quality.score_documents(*frames, F.lit(False)).collect()
    for (doc, score), row in zip(sorted(expected), sorted(out, key=lambda r: str(r.doc_id)), strict=True):
        assert doc == str(row.doc_id) and row.score == pytest.approx(score)


def test_learns_from_whole_texts_of_a_bounded_number_of_rows(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(compression_quality, "_dictionary", lambda texts: learned.extend(texts) or b"")
    docs = [(1, f"copy {i}") for i in range(3000)] + [(i, f"{i} " + "w " * 30_000) for i in range(2, 30)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id int, quality int")
    compression_quality.fit(spark.createDataFrame(docs, "doc_id int, text string"), labels, examples=9)
    assert len(learned) == 12 and all(t.startswith("copy") or len(t) > 60_000 for t in learned)
    assert any(len(t) > 60_000 for t in learned)
