"""CSV exports read back byte for byte, and results independent of partitioning."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from marketlens.plans import reports, views
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import STAGING_SCHEMAS
from marketlens.sources import csv_records
from marketlens.sources.staging import convert_to_parquet, load_review_csv, load_staging_csv

from .fixture_rows import staging_frames


def _write(folder: str, name: str, data: bytes) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_lf_export_with_quotes_and_backslash_escapes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = b"seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    # Made-up seller rows; the second file repeats the header as every export file does.
    _write(folder, "part-1.csv", header + b's1,01310,"sao paulo, centro",SP\n'
                                          b's2,, trailing space ,\n')
    _write(folder, "part-2.csv", header + b's3,20000,"say \\"hi\\"",RJ\n')
    rows = sorted(tuple(r) for r in load_staging_csv(spark, f"{folder}/*.csv", "stg_sellers").collect())
    assert rows == [("s1", "01310", "sao paulo, centro", "SP"),
                    ("s2", None, " trailing space ", None),
                    ("s3", "20000", 'say "hi"', "RJ")]


@pytest.mark.parametrize("table", [t for t in STAGING_SCHEMAS if t != "stg_reviews"])
def test_lf_export_keeps_every_character_of_quoted_text(spark, table):
    columns = STAGING_SCHEMAS[table].fieldNames()
    # Made-up field values with what a CSV reader may change.
    values = ["a\rb", "a\nb", "a\r\nb", "x, y", 'say "hi"', "two \\\\ slashes", " spaces ", "é😀", "plain"]
    row = [values[i % len(values)] for i in range(len(columns))]
    rows = [row, row[::-1], (values * 2)[3:3 + len(columns)]]
    field = lambda v: '"' + v.replace('"', '\\"') + '"' if set(v) & set(',"\r\n') else v
    lines = [",".join(columns), *(",".join(map(field, r)) for r in rows)]
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "part-1.csv", ("\n".join(lines) + "\n").encode())
    assert sorted(map(tuple, rows)) == sorted(tuple(r) for r in load_staging_csv(spark, folder, table).collect())


def test_review_export_keeps_line_breaks_inside_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = (b"review_id,order_id,review_score,review_comment_title,review_comment_message,"
              b"review_creation_date,review_answer_timestamp\r\n")
    # Made-up review records: a comment with CRLF, LF, a lone CR, doubled quotes and
    # an emoji, and an answer time ending in a carriage return inside quotes.
    body = ('r1,o1,5,,"bom, ""muito""\r\nbom\nsim\rok 😀",2018-01-15 00:00:00,'
            '"2018-01-16 10:00:00\r"\r\n'
            'r2,o2,,  título ,,2018-01-16 00:00:00,2018-01-17 10:00:00.123\r\n').encode("utf-8")
    _write(folder, "reviews.csv", header + body)
    rows = sorted(tuple(r) for r in load_review_csv(spark, folder).collect())
    assert rows == [
        ("r1", "o1", "5", None, 'bom, "muito"\r\nbom\nsim\rok 😀', "2018-01-15 00:00:00",
         "2018-01-16 10:00:00\r"),
        ("r2", "o2", None, "  título ", None, "2018-01-16 00:00:00", "2018-01-17 10:00:00.123"),
    ]


@pytest.mark.parametrize("limit", [1_000_000, 0])
@pytest.mark.parametrize("escape, line_end", [("\\", "\n"), ('"', "\r\n")])
def test_large_file_is_cut_anywhere(spark, monkeypatch, escape, line_end, limit):
    """Byte ranges of 300 bytes start inside comments, cut them in three and more, or hold no line start."""
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_RANGES", limit)
    rng = random.Random(11)
    columns = STAGING_SCHEMAS["stg_reviews"].fieldNames()
    words = ["bom", '"muito"', "a,b", "\n", "\r\n", "\r", " ", "é😀", "\n\n", "x" * 40]
    rows = []
    for i in range(400):  # made-up comments, a few of them far longer than a range
        comment = "".join(rng.choice(words) for _ in range(rng.choice([1, 2, 5, 5, 200]) if i % 7 else 0))
        rows.append((f"r{i}", f"o{i}", "5", None, comment or None, "2018-01-15 00:00:00", "2018-01-16 10:00:00"))
    quoted = lambda v: '"' + v.replace('"', escape + '"') + '"' if set(v) & set(',"\r\n') else v
    folder = tempfile.mkdtemp(prefix="csv-")
    for part in (0, 1):
        lines = [",".join(columns), *(",".join(quoted(v or "") for v in r) for r in rows[part::2])]
        _write(folder, f"part-{part}.csv", (line_end.join(lines) + line_end).encode())
    load = load_review_csv if escape == '"' else lambda s, path: load_staging_csv(s, path, "stg_reviews")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = [tuple(r) for r in load(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted(rows)


def test_repartitioning_changes_nothing(spark):
    staging = staging_frames(spark)
    spread = {name: df.repartition(5) for name, df in staging.items()}
    a, b = Warehouse.from_staging(staging), Warehouse.from_staging(spread)
    for make in (lambda w: views.monthly_perf(w.orders, w.items),
                 lambda w: reports.top_customers(views.order_revenue(w.orders, w.items),
                                                 w.customers),
                 lambda w: views.customer_orders(w.orders, w.customers)):
        assert sorted(tuple(r) for r in make(a).collect()) == sorted(
            tuple(r) for r in make(b).collect())


def test_converted_exports_store_hex_ids_in_about_half_their_length(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("md5(CAST(id AS string)) AS order_id").coalesce(1)
    convert_to_parquet(ids, f"{tmp_path}/orders")
    assert sum(f.stat().st_size for f in (tmp_path / "orders").glob("part-*")) < 20_000 * 32 * 0.65
