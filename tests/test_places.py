"""City spellings that meet, and those that don't; all rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators.components import smallest_connected
from marketlens.plans.places import unify_city_names
from marketlens.schemas import STAGING_SCHEMAS


def _unified(spark, customers, sellers=()):
    people = [(f"c{i}", f"u{i}", *row) for i, row in enumerate(customers)]
    shops = [(f"s{i}", *row) for i, row in enumerate(sellers)]
    rows = unify_city_names(spark.createDataFrame(people + people[:1], STAGING_SCHEMAS["stg_customers"]),
                            spark.createDataFrame(shops, STAGING_SCHEMAS["stg_sellers"])).collect()
    assert len({(r.state, r.city) for r in rows}) == len(rows)
    return {(r.state, r.city): (r.row_count, r.unified_city) for r in rows}


def test_spellings_of_one_place_meet(spark):
    got = _unified(spark, [
        ("1", "São Paulo", "SP"), ("1", "sao paulo", "SP"), ("2", "sao paulo", "SP"),  # accents and capitals, any zip
        ("1", "sao-paul", "SP"), ("1", "sao pauo", "SP"), ("1", "sao paxo", "SP"),  # a chain of single changes
        ("3", "sao paulu", "SP"), ("", "sao paula", "SP"),  # other or no zip prefix
        ("1", "sao paulo", "RJ"), ("1", "", "SP"), ("1", "x", ""), ("1", None, "SP"), ("1", "--", "SP"),
    ], [("2", "sao paulo", "SP"), ("1", "São Paulo", "SP")])
    assert got == {
        ("SP", "São Paulo"): (2, "sao paulo"), ("SP", "sao paulo"): (3, "sao paulo"), ("SP", "sao-paul"): (1, "sao paulo"),
        ("SP", "sao pauo"): (1, "sao paulo"), ("SP", "sao paxo"): (1, "sao paulo"), ("SP", "sao paulu"): (1, "sao paulu"),
        ("SP", "sao paula"): (1, "sao paula"), ("RJ", "sao paulo"): (1, "sao paulo")}


def test_ties_go_to_the_first_spelling_in_byte_order(spark):
    assert _unified(spark, [("1", "ávila", "SP"), ("1", "avila", "SP"), ("1", "Avila", "SP")])["SP", "ávila"] == (1, "Avila")


def test_no_rows(spark):
    empty = [spark.createDataFrame([], STAGING_SCHEMAS[t]) for t in ("stg_customers", "stg_sellers")]
    assert unify_city_names(*empty).count() == 0


@pytest.mark.parametrize("shape", ["path", "random"])
def test_connected_parts_equal_a_plain_search(spark, shape):
    rng = random.Random(2)
    order = rng.sample(range(200), 200)
    links = list(zip(order, order[1:])) if shape == "path" else [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    low = {n: n for link in links for n in link}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = smallest_connected(spark.createDataFrame(links, "a int, b int").select(F.col("a"), F.col("b"))).collect()
    assert {r.node: r.low for r in got} == {n: m for n, m in low.items() if n != m} and len(got) == len({r.node for r in got})
