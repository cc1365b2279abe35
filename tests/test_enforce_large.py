"""Key checks that shuffle only key columns give the rows of the plain ones."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from marketlens.operators.enforce import annotate_keys, annotate_large, long_key, short_key
from marketlens.operators.transforms import reduce_reviews
from marketlens.schemas import RULES, STAR_SCHEMAS

RULE = RULES["fact_payments"]
#: Made-up payments: repeated, conflicting, without a key or a value, and of unknown orders.
PAYMENTS = [("a", 1, "boleto", 1, 5), ("a", 1, "boleto", 1, 5), ("a", 2, "voucher", 1, 1), ("a", 2, "voucher", 1, 2),
            ("a", 3, "voucher", 1, None), ("a", 3, "voucher", 1, 3), ("b", 1, None, None, None), ("b", 2, None, None, 4),
            ("lost", 1, "boleto", 1, 5), ("lost", 2, "boleto", 1, 5), ("lost", 2, "boleto", 1, 6), ("c", 1, "boleto", 1, 5),
            (None, 1, "boleto", 1, 5), (None, 1, "boleto", 1, 5), ("c", None, "boleto", 1, 5), (None, None, None, None, None)]


@pytest.mark.parametrize("few", [0, 1, 3, 100])
def test_same_rows_and_rules_however_many_keys_fail(spark, few):
    schema = STAR_SCHEMAS["fact_payments"]
    rows = spark.createDataFrame(PAYMENTS, "order_id string, seq int, type string, n int, value int").toDF(*schema.fieldNames())
    orders = {"fact_orders": spark.createDataFrame([("a",), ("b",), ("c",)], "order_id string")}
    plain = Counter(map(tuple, annotate_keys(rows, RULE, orders).collect()))
    assert Counter(map(tuple, annotate_large(rows, RULE, orders, few).collect())) == plain
    assert {r[-1] for r in plain} == {None, "null", "duplicate_key", "fk:fact_orders"}


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    sellers = spark.range(100).selectExpr("CAST(id AS string) AS seller_id", "1 AS zip_prefix", "'x' AS city", "'SP' AS state")
    plan = annotate_large(sellers, RULES["dim_sellers"])._jdf.queryExecution().executedPlan().toString()
    single = plan.split("Window")[0]  # the first part of the union; rows of repeated keys come after it
    assert "LeftAnti" in single and "Exchange hashpartitioning" not in single


def test_short_keys_differ_as_the_keys_do(spark):
    keys = ["0ab33e29697621dfd79ad8e4c2d21276", "0AB33E29697621DFD79AD8E4C2D21276", "ab", "abc", "Ab", "", "\x01", "é", "ab\n", "\x00ab", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", short_key(F.col("k")).alias("s"))
    found = rows.select("k", "s", long_key(F.col("s")).alias("back")).collect()
    assert [r.back for r in found] == keys and len({r.s and bytes(r.s) for r in found}) == len(keys)
    assert len(found[0].s) == 17


#: Made-up reviews: one id twice with its greatest values apart, one without an order, two without an id, one of an unknown order.
REVIEWS = [("r1", "a", 5), ("r1", "b", 1), ("r2", "a", 3), ("r3", None, 4), (None, "a", 2), (None, "b", 1), ("r4", "lost", 5)]


@pytest.mark.parametrize("few", [0, 1, 100])
def test_only_reviews_with_a_repeated_id_are_merged(spark, few):
    rows = spark.createDataFrame(REVIEWS, "review_id string, order_id string, review_score int").selectExpr(
        "*", "DATE'2018-01-01' AS review_created_date", "TIMESTAMP_NTZ'2018-01-02 00:00:00' AS review_answer_ts")
    orders = {"fact_orders": spark.createDataFrame([("a",), ("b",)], "order_id string")}
    annotated = annotate_large(rows, RULES["fact_reviews"], orders, few, reduce_reviews)
    plain = annotate_keys(reduce_reviews(rows), RULES["fact_reviews"], orders)
    assert Counter(map(tuple, annotated.collect())) == Counter(map(tuple, plain.collect()))
    if few:
        single = annotated._jdf.queryExecution().executedPlan().toString().split("Window")[0]
        assert "LeftAnti" in single and "Exchange hashpartitioning" not in single
