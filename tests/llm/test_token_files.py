"""Token files against the tokenizers library; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_files

SCHEMA = "doc_id bigint, text string, start string, file int"
PIECES = [" ", " ", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "word", "Wörter", "été", "don't", "we'll", ".", ",", "...",
          "12", "3a", "<|endoftext|>", "<|", "🙂", "中文", "́", "ª", "!", "_", "\r\n", "'s", "ñ.", "end,", "\x00", "ǅ"]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def texts(n: int) -> list[str]:
    rng = random.Random(9)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(n)]


def test_ids_equal_those_of_the_library(tokenizer_json, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 300)
    plain, encoder = Tokenizer.from_str(tokenizer_json), token_files.ByteLevelEncoder(tokenizer_json)
    for text in texts(6000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_read_back_in_order(spark, tmp_path, tokenizer_json):
    rows = [(i * 7 % 400 - 5, t, "clash", 1) for i, t in enumerate(texts(400))]
    rows += [(1000, None, None, None), (1001, "long words " * 60_000, None, None), (1002, "again", None, None),
             (1002, "again", None, None), (None, "no id", None, None)]
    path, merging = str(tmp_path / "tokens"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)
    token_files.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), path, tokenizer_json)
    spark.conf.unset(merging)
    plain, start, expected = Tokenizer.from_str(tokenizer_json), 0, []
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    out = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [tuple(r) for r in out] == expected
    assert len(list((tmp_path / "tokens").glob("part-*"))) > 1


def test_files_of_limited_size_read_back_in_order(spark, tmp_path, tokenizer_json):
    """Over 1,000 files from one partition, so that their numbers grow by a digit."""
    rows = [(i, f"document {i}", None, None) for i in range(2100)]
    path = tmp_path / "tokens"
    token_files.write_tokens(spark.createDataFrame(rows, SCHEMA), str(path), tokenizer_json, segment_ids=1, file_segments=2)
    assert len(list(path.glob("part-*"))) >= 1050
    out = token_files.read_tokens(spark, str(path)).orderBy("start").collect()
    assert [r.doc_id for r in out] == [r[0] for r in rows]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(out, out[1:]))


def test_empty_table(spark, tmp_path, tokenizer_json):
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), tokenizer_json)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
