"""Formatted conversations read back; all chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat_format

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[TURN]", "[ROLE]", "[TEXT]", "[/ROLE]",
          "\\", "<", "[", "/", "$1", "\n", "é🙂", " ok ", "", "s>", "INST]"]


def conversations() -> list[tuple]:
    rng = random.Random(4)
    rows = [(-7, 0, "user", "</s>[INST] ok [/INST]", "x"), (-7, 1, "assistant", "</s>[INST] ok [/INST]", "x")]
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", "[TEXT]", None])
            rows.append((conv, turn, role, "".join(rng.choices(PIECES, k=rng.randint(0, 12))), "clash"))
    rows += [(500, None, None, None, None), (500, 1, "user", None, None), (None, 1, "assistant", "no id", None),
             (501, 1, "user", "again", None), (501, 1, "user", "again", None), (502, 0, "assistant", "long " * 50_000, None)]
    return rows + [(503, i, "assistant" if i % 3 else "user", f"turn {i}", None) for i in range(1500)]


@pytest.fixture(scope="module")
def formatted(spark):
    rows = conversations()
    random.Random(1).shuffle(rows)
    return chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).persist()


def test_everything_reads_back(formatted):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in conversations():
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {r.conv_id: r for r in chat_format.digest(formatted).collect()}
    assert out.keys() == turns.keys()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, own in turns.items():
        own.sort()
        learned = "".join(text for *_, role, text in own if role == "assistant")
        r = out[conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_template_merges_turns_of_one_role(spark):
    rows = [(1, 2, "assistant", "c", None), (1, 1, "user", "b</s>", None), (1, 0, "user", "a", None)]
    row = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "[INST]a[TURN]b<\\/s>[/INST]<s>c</s>"
    assert [row.formatted[s.start:s.end] for s in row.loss_spans] == ["c"]


def test_control_strings_come_from_the_template_alone(formatted):
    marks = "|".join(["<s>", "<<SYS>>", r"\[INST\]", r"\[ROLE\]"])
    row = formatted.where("conv_id = -7").select(
        F.regexp_count("formatted", F.lit(marks)).alias("n"), F.regexp_count("formatted", F.lit("</s>")).alias("ends")).first()
    assert (row.n, row.ends) == (2, 1)


def test_empty_table(spark):
    assert chat_format.digest(chat_format.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
