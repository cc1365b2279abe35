"""The sales cube counts orders and buyers once per group without copying their ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.plans.planning import CUBE, sales_cube


def test_cube_counts_each_order_and_buyer_once(spark):
    # Made-up sales: buyers return in other months and states, and orders span categories.
    orders = spark.range(60).selectExpr("CAST(id AS string) AS order_id", "CAST(id AS string) AS customer_id",
                                        "make_timestamp_ntz(2018, 1 + CAST(id % 3 AS int), 1, 0, 0, 0) AS purchase_ts")
    customers = spark.range(60).selectExpr("CAST(id AS string) AS customer_id", "CAST(id % 7 AS string) AS customer_unique_id",
                                           "IF(id % 5 = 0, NULL, CAST(id % 2 AS string)) AS state")
    items = spark.range(200).selectExpr("CAST(id % 60 AS string) AS order_id", "CAST(id % 9 AS string) AS product_id",
                                        "CAST(id AS decimal(10,2)) AS price", "1.50BD AS freight_value")
    products = spark.range(9).selectExpr("CAST(id AS string) AS product_id", "CAST(id % 4 AS string) AS category_en", "'' AS category_pt")
    cube = sales_cube(orders, items, products, customers)
    assert "count(distinct" not in cube._jdf.queryExecution().analyzed().toString()
    got = {(r.level, r.month, r.category, r.state): (r.orders, r.customers, r["items"]) for r in cube.collect()}

    sold = (items.join(orders, "order_id").join(customers, "customer_id").join(products, "product_id")
            .select("order_id", "customer_unique_id", F.date_format("purchase_ts", "yyyy-MM-01").alias("month"),
                    F.col("category_en").alias("category"), "state").collect())
    expected = {}
    for row in sold:
        for picked in range(8):
            named = [c for i, c in enumerate(CUBE) if picked >> i & 1]
            key = (",".join(named) or "all", *[row[c] if c in named else None for c in CUBE])
            expected.setdefault(key, []).append((row.order_id, row.customer_unique_id))
    count = lambda found: (len({o for o, _ in found}), len({c for _, c in found}), len(found))
    assert {(k[0], *map(lambda v: None if v is None else str(v), k[1:])): v for k, v in got.items()} == {
        k: count(v) for k, v in expected.items()}
