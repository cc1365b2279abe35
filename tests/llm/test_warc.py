"""Archives written and read back; the pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from marketlens.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string, refers_to bigint"


def pages() -> list[tuple]:
    same = [(i, f"http://x/{i}", "<p>copied page</p>", "clash", 7) for i in range(100, 140)]
    return [*same, (1, "http://a", "<p>one</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", None, None),
            (2, None, None, None, None), (3, "http://b\r\nX-Injected: yes", "", None, None),
            (4, "http://é", "été 🙂\n", None, None), (5, "u", "long " * 100_000, None, None),
            (6, "u", "long " * 100_000, None, None), (None, "u", "unnamed", None, None), (9, "u", "unnamed", None, None)]


def expected(rows: list[tuple], min_bytes: int) -> set[tuple]:
    first = {}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for page, _, html, *_ in order:
        first.setdefault(html or "", page)
    out = set()
    for page, _, html, *_ in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = len(data) >= min_bytes and first[html or ""] != page
        out.add((page, len(data), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return out


@pytest.mark.parametrize("min_bytes", [0, 1, 15])
def test_round_trip(spark, tmp_path, min_bytes):
    rows = pages()
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), path, min_bytes)
    out = warc.read_archives(spark, path).collect()
    assert len(out) == len(rows)
    assert {tuple(r) for r in out} == expected(rows, min_bytes)


def test_one_task_reads_many_small_archives(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA), path, records_per_file=3)
    assert len(list((tmp_path / "archives").glob("part-*"))) >= len(pages()) // 3
    out = warc.read_archives(spark, path).collect()
    assert len(out) == len(pages()) and {tuple(r) for r in out} == expected(pages(), 0)


def test_files_hold_each_payload_once_in_the_standard_layout(spark, tmp_path):
    path = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA), str(path), date="2024-01-31T00:00:00Z")
    data = b"".join(gzip.decompress(f.read_bytes()) for f in path.glob("part-*"))
    assert data.count(b"<p>copied page</p>") == 1
    assert data.count(b"WARC-Refers-To: <urn:page:100>\r\n") == 39
    assert b"\r\nX-Injected" not in data
    assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")


def test_repeated_rows_and_empty_table(spark, tmp_path):
    twice = spark.createDataFrame([(1, "u", "a", None, None)] * 2 + [(2, "u", "a", None, None)] * 2, SCHEMA)
    warc.write_archives(twice, str(tmp_path / "twice"))
    out = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "twice")).collect()]
    assert sorted(out, key=str) == [(1, "response", None)] * 2 + [(2, "revisit", 1)] * 2
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
