"""The combined automaton against ``re``; all secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketlens.llm import secret_scan
from marketlens.llm.secret_scan import Automaton, Rule, SecretScanner

SCHEMA = "doc_id bigint, text string, spans string, n_hex int"
PIECES = ["password", "PassWD", "api_key", "apikey", "token", "secret", "=", ":", " ", "  ", '"', "'", "abc", "x1/+",
          "AKIA", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "deadbeef", "é", "🙂", "\n", "-", "zz",
          "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----"]


def expected(text: str, rules=secret_scan.RULES) -> list[tuple]:
    found = [(m.start(), i, m.end(), r.kind) for i, r in enumerate(rules)
             for m in re.finditer(r.pattern, text, re.ASCII) if len(m[r.group]) >= r.least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def texts(n: int) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(n)]


def test_spans_equal_those_of_re():
    scanner = SecretScanner()
    hits = 0
    for text in texts(4000):
        assert scanner.spans(text) == expected(text), text
        hits += bool(scanner.spans(text))
    assert hits > 1500


def test_automaton_is_minimal():
    # Words that end in "ab" or "cb": nothing read, a or c read, matched.
    assert len(Automaton(["ab|cb"]).steps) // len(set(Automaton(["ab|cb"]).classes)) == 3


def test_other_rules():
    rules = (Rule("key", r"k[0-9]{2,4}"), Rule("pair", r"(a|bc)?x+", 3))
    scanner = SecretScanner(rules)
    for text in ["k1 k22 k333 k", "axxx bcxx xx", "abcxxx", ""]:
        assert scanner.spans(text) == expected(text, rules)
    with pytest.raises(ValueError):
        SecretScanner([Rule("bad", r"^a")])


def test_digest_of_documents(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts(200))]
    rows += [(900, None, None, None), (None, "token: abcdefg", None, None), (901, "é" * 200_000 + " secret=hunter22", None, 0)]
    out = {r.doc_id: r for r in secret_scan.digest(secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(out) == len(rows)
    for doc, text, *_ in rows:
        spans = expected(text or "")
        base = [s for s in spans if s[0] in ("assign", "access", "hex")]
        joined = lambda x: ",".join(f"{k}:{a}:{b}" for k, a, b in x)
        r = out[doc]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(joined(base).encode()).hexdigest()
        assert r.spans == joined(spans)


def test_empty_table(spark):
    assert secret_scan.digest(secret_scan.find_secrets(spark.createDataFrame([], SCHEMA))).count() == 0
