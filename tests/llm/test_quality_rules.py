"""Quality rules against plain Python on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlens.llm import quality_rules

SCHEMA = "doc_id bigint, text string, kept string, words int"


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    base = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), base)


def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [None, "", " \t\n", "a", "один два три\x0bfour five 🙂🙂", "x y\r\nx y\r\n\r\nx y", "a|b <c> #d\n" * 3]
    for size in (7, 8, 9, 16, 25, 60, 400):
        for letters in ("ab", "abcdefghijklmnop"):
            made.append(" ".join(rng.choice(letters) for _ in range(size)))
    sentence = "one two three four five six seven eight nine ten"
    made += [f"{sentence} and {sentence}", "same " * 5000, " ".join(map(str, range(30_000)))]
    return made


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())] + [(None, None, None, None), (1, "", "x", 2), (1, "", "x", 2)]
    return rows, quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()


def test_measures_equal_plain_python(judged):
    rows, out = judged
    assert len(out) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(text_of[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_verdict_does_not_depend_on_rule_order(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts())], SCHEMA)
    measures = quality_rules.measure(F.coalesce("text", F.lit("")))
    names = list(quality_rules.RULES)
    kept = rows.select(*[quality_rules.first_failure(measures, order).isNull().alias(n)
                         for n, order in (("a", names), ("b", names[::-1]))]).collect()
    assert all(r.a == r.b for r in kept)


def test_good_prose_stays_and_junk_goes(spark):
    rng = random.Random(5)
    prose = " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(80))
    junk = [" ".join(w + "###" for w in prose.split()), prose.upper(), "word " * 80, "too short", None,
            " ".join(f"{w} " * 6 for w in prose.split())]
    docs = spark.createDataFrame([(0, prose, "k", 0), *[(i, t, "k", 0) for i, t in enumerate(junk, 1)]], SCHEMA)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge(docs).count() == 0
    assert quality_rules.keep_good(docs).count() == 0


def test_rule_that_rejects_more_per_second_comes_first(spark):
    docs = spark.createDataFrame([(i, "a few words", None, None) for i in range(50)], SCHEMA)
    order = quality_rules.rule_order(docs)
    assert order[0] == "few_words" and sorted(order) == sorted(quality_rules.RULES)


def test_costly_measures_wait_for_their_rule(spark):
    """Only the cascade itself counts capitals and repeated neighbours; no earlier step does so for every text."""
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts())], SCHEMA)
    plan = quality_rules.judge(docs)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if r"\p{Lu}" in line]
    assert len(steps) == 1 and "CASE WHEN" in steps[0].split(r"\p{Lu}")[0]
