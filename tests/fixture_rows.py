"""A hand-made marketplace of seven orders covering the tricky cases.

All rows are made up for the tests.  Each order exercises something:

* o1: one second short of four days; delivered on the estimated day; a small
  voucher wins the "primary" payment type; two reviews.
* o2: same purchase time as o1; shipped without approval; late; receives
  the collapsed review r3.
* o3: paid and reviewed but no items and no delivery; its month has zero
  denominators and no revenue row.
* o4: no estimate, so lateness is unknown; exactly 15 days; NULL score.
* o5: purchased exactly on the growth report's cutoff; NULL payment type.
* o6: no purchase time.
* o7: last second of a month; no payment; no review.
"""

STAGING_ROWS = {
    "stg_customers": [
        ("c1", "u1", "01310", "sao paulo", "SP"),
        ("c1", "u1", "01310", "sao paulo", "SP"),
        ("c2", "u1", "01310", "sao paulo", "SP"),
        ("c3", "u2", "", "", ""),
        ("c4", "u3", "20000", "rio de janeiro", "RJ"),
        ("c5", "u3", "20000", "rio de janeiro", "RJ"),
        ("c6", "u4", "30100", "belo horizonte", "MG"),
        ("c7", "u5", "80010", "curitiba", "PR"),
    ],
    "stg_sellers": [("s1", "04101", "sao paulo", "SP"), ("s2", "", "", "")],
    "stg_category_translation": [("beleza", "beauty")],
    "stg_products": [
        ("p1", "beleza", "10", "100", "1", "225", "16", "10", "14"),
        ("p2", "pc_gamer", "12", "80", "2", "1000", "30", "18", "20"),
        ("p3", "", "", "", "", "", "", "", ""),
    ],
    "stg_orders": [
        ("o1", "c1", "delivered", "2018-01-10 12:00:00", "2018-01-10 13:00:00",
         "2018-01-11 09:00:00", "2018-01-14 11:59:59", "2018-01-14 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-10 12:00:00", "", "2018-01-12 09:00:00",
         "2018-01-18 12:00:00", "2018-01-17 00:00:00"),
        ("o3", "c3", "canceled", "2018-02-05 08:00:00", "", "", "", "2018-02-20 00:00:00"),
        ("o4", "c4", "delivered", "2018-03-01 00:00:00", "2018-03-01 01:00:00",
         "2018-03-02 00:00:00", "2018-03-16 00:00:00", ""),
        ("o5", "c5", "shipped", "2018-09-01 00:00:00", "2018-09-01 02:00:00",
         "2018-09-02 00:00:00", "", "2018-09-20 00:00:00"),
        ("o6", "c6", "delivered", "", "", "", "2018-03-20 10:00:00", "2018-03-25 00:00:00"),
        ("o7", "c7", "delivered", "2018-03-31 23:59:59", "2018-04-01 00:10:00",
         "2018-04-02 00:00:00", "2018-04-08 23:59:58", "2018-04-30 00:00:00"),
    ],
    "stg_order_items": [
        ("o1", "1", "p1", "s1", "2018-01-12 00:00:00", "100.00", "10.00"),
        ("o1", "2", "p1", "s1", "2018-01-12 00:00:00", "50.00", "5.00"),
        ("o2", "1", "p2", "s2", "", "40.00", "4.01"),
        ("o4", "1", "p1", "s1", "", "200.00", "20.00"),
        ("o4", "2", "p3", "s2", "", "10.00", "0.00"),
        ("o5", "1", "p2", "s2", "", "30.00", "3.00"),
        ("o6", "1", "p3", "s1", "", "20.00", "2.00"),
        ("o7", "1", "p2", "s1", "", "60.00", "6.00"),
    ],
    "stg_payments": [
        ("o1", "1", "credit_card", "3", "160.00"),
        ("o1", "2", "voucher", "1", "5.00"),
        ("o2", "1", "boleto", "1", "44.01"),
        ("o3", "1", "credit_card", "1", "15.00"),
        ("o4", "1", "credit_card", "10", "230.00"),
        ("o5", "1", "", "", "33.00"),
        ("o6", "1", "boleto", "1", "22.00"),
    ],
    "stg_reviews": [
        ("r1", "o1", "5", "", 'bom, "muito"\nbom', "2018-01-15 00:00:00",
         "2018-01-16 10:00:00.123"),
        ("r2", "o1", "4", "", "", "2018-01-16 00:00:00", ""),
        ("r3", "o1", "3", "", "", "2018-01-15 00:00:00", "2018-01-21 08:00:00"),
        ("r3", "o2", "1", "", "", "2018-01-19 00:00:00", "2018-01-20 08:00:00"),
        ("r4", "o3", "1", "", "", "2018-02-21 00:00:00", ""),
        ("r5", "o4", "", "", "", "", ""),
        ("r6", "o6", "2", "", "", "2018-03-21 00:00:00", ""),
    ],
}


def staging_frames(spark):
    from marketlens.schemas import STAGING_SCHEMAS
    return {name: spark.createDataFrame(rows, STAGING_SCHEMAS[name])
            for name, rows in STAGING_ROWS.items()}
