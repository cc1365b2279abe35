"""The pipeline on a small corpus made up for the test, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = prose(30)
    good = [prose(100) for _ in range(60)]
    texts = [*good, good[0], good[1] + " end", prose(50) + " " + item + " " + prose(50), "too short", None, "word " * 90]
    docs = spark.createDataFrame([(i, t, "en", f"src{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, rows = [], docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        rows = spark.read.parquet(f"{tmp_path}/{number}")
        assert rows.columns == docs.columns
        kept.append(sorted(r.doc_id for r in rows.collect()))
    assert kept[0] == [*range(63)]
    assert kept[1] == [*range(60), 62]
    assert kept[2] == [*range(60)]
    assert set(kept[3]) <= set(kept[2]) and max(map(kept[3].count, kept[3])) <= 3

    out = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in out] == kept[3]
    assert [r.start for r in out] == [sum(x.n_tokens for x in out[:i]) for i in range(len(out))]
