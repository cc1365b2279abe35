"""The source mixture against plain Python; all documents are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import source_mixture

SCHEMA = "doc_id bigint, text string, source string, target string, copies int"


def water_filled(sizes: dict) -> dict:
    """Targets by handing on, again and again, what is above three times a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(sizes)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in above}
        free -= above


def documents() -> list[tuple]:
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), "hot" if i % 3 else rng.choice(["b", "c", "d", "é", None]), "x", 1)
            for i in range(1500)]
    return rows + [(5000, None, "hot", None, None), (5001, "long " * 3000, "e", "x", 1),
                   (None, "a b", None, None, None), (None, "a b", None, None, None)]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(5)
    return docs, source_mixture.mixture(docs).collect()


def test_targets_and_taken_words(mixed):
    rows = documents()
    sizes, source_of = defaultdict(int), {}
    for doc, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
        source_of[doc] = source
    out = mixed[1]
    assert len(out) == len(rows)
    targets, taken, longest = water_filled(sizes), defaultdict(int), defaultdict(int)
    for r in out:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert r.taken in [k * r.size for k in range(4)]
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1e-6


def test_reruns_and_other_partitions_agree(mixed):
    docs, out = mixed
    again = source_mixture.mixture(docs.repartition(3, "source")).collect()
    key = lambda r: (r.doc_id or -1, r.size, r.taken)
    assert sorted(map(key, again)) == sorted(map(key, out))


def test_documents_come_as_often_as_planned(spark, mixed):
    docs, out = mixed
    result = source_mixture.mix_documents(docs)
    assert result.columns == docs.columns
    words = {r.doc_id: r.n for r in result.groupBy("doc_id").agg(
        F.sum(F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), " "), ""))).alias("n")).collect()}
    for r in out:
        if r.doc_id is not None:
            assert words.get(r.doc_id, 0) == r.taken


def test_heavier_documents_are_taken_more_often(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                     F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.25).alias("w"))
    first = ids.withColumn("key", source_mixture.sampling_key(F.col("w"), 1)).orderBy("key").limit(2000)
    heavy = first.where("w = 1").count()
    # The smallest keys are four to one, less what the heavy ones have used up.
    assert 1500 < heavy < 1650


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert source_mixture.mixture(docs).count() == 0
    assert source_mixture.mix_documents(docs).count() == 0
    blank = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    assert [tuple(r) for r in source_mixture.mixture(blank).collect()] == [(1, 0, 0, 0.0, 0)]
