"""Aligned tokens against a plain search over byte ranges; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import token_alignment

SCHEMA = "doc_id bigint, text string, pairs string, n_a int"
PIECES = [" ", " ", " ", "  ", "\n", "\t", "\xa0", "word", "Wörter", "été", "don't", ".", "...", "12", "<|endoftext|>", "</s>",
          "<s>", "<0x0A>", "<unk>", "🙂", "中文", "ª", "!", "\r\n", "ñ.", "\x00", "aaaaaaa", "unbelievably", "'s", "ǅ"]


def file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as content:
        return content.read()


@pytest.fixture(scope="module")
def tokenizers() -> tuple[str, bytes]:
    return file("byte_bpe_50k.json").decode(), file("piece_bpe_32k.model")


def texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(n)]


class Plain:
    """Both tokenizers' own results, and groups by comparing all token ends of a text."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = token_alignment.byte_level_tokens(tokenizer_json), token_alignment.piece_tokens(self.b)

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        spaced, sides = " " + text, []
        for ids, spelled in ((self.a.encode(spaced, add_special_tokens=False).ids, self.bytes_a),
                             (self.b.encode(text), self.bytes_b)):
            if b"".join(spelled[i] for i in ids) != spaced.encode():
                return []
            end, ends = 0, []
            for i in ids:
                end += len(spelled[i])
                ends.append((end, i))
            sides.append(ends)
        cuts = sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]})
        found = [([], []) for _ in cuts]
        for side, ends in enumerate(sides):
            for end, i in ends:
                found[bisect_left(cuts, end)][side].append(i)
        return found


def test_ids_equal_those_of_the_libraries(tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 200)
    plain, encoders = Plain(*tokenizers), token_alignment.Encoders(*tokenizers)
    for at in range(0, 4000, 40):
        some = texts(40, at)
        a, b = encoders.encode(some)
        assert a.ids.tolist() == [i for t in some if t for i in plain.a.encode(" " + t, add_special_tokens=False).ids]
        assert b.ids.tolist() == [i for t in some for i in plain.b.encode(t)]


def test_overlaps_are_all_tokens_that_share_a_byte(tokenizers):
    encoders = token_alignment.Encoders(*tokenizers)
    found = token_alignment.Alignment(*encoders.encode(texts(60)))
    ranges = [[(start, start + side.sizes[i]) for start, i in zip(side.starts, side.ids)] for side in (found.a, found.b)]
    expected = {(i, k) for i, (s, e) in enumerate(ranges[0]) for k, (t, f) in enumerate(ranges[1]) if s < f and t < e}
    pairs = list(zip(*(x.tolist() for x in found.overlaps)))
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


@pytest.mark.parametrize("frequent", [500_000, 40, 0])
def test_documents(spark, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", 2000)
    made = [*texts(250), None, "", " ", "   ", "a▁b", "▁", "the same text", "the same text", "long words " * 40_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(made)] + [(3, made[3], None, None), (None, "no id", None, None)]
    plain, documents = Plain(*tokenizers), Counter()
    expected, links_of = [], []
    for doc, text, *_ in rows:
        groups = plain.groups(text)
        if text and len(text) > 100_000:  # counted by distinct group, as the text repeats
            links = Counter()
            for (a, b), n in Counter((tuple(a), tuple(b)) for a, b in groups).items():
                links.update({(i, k): n * a.count(i) * b.count(k) for i in a for k in b})
        else:
            links = Counter((i, k) for a, b in groups for i in a for k in b)
        documents.update(links.keys())
        links_of.append(links)
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append([doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
                         hashlib.sha256(spelled.encode()).hexdigest() if groups else ""])
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for row, links in zip(expected, links_of):
        row[5:5] = [sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]),
                    sum(n * documents[pair] for pair, n in links.items())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = token_alignment.align_and_weigh(docs, *tokenizers).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(str(tuple(r)) for r in expected)


def test_empty_table(spark, tokenizers):
    assert token_alignment.align_and_weigh(spark.createDataFrame([], SCHEMA), *tokenizers).count() == 0
