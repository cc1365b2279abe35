"""Typed transforms from the all-text staging tables to the star tables.

Each function is a projection over its export, so it runs as one scan with
no shuffle, except:

* ``build_dim_customers`` collapses exact repeats (one shuffle), and
* ``build_fact_reviews`` reduces to one row per review id (one aggregate,
  combined map-side, so a review id repeated many times stays cheap), and
* ``build_dim_products`` looks up the category translation, a small table
  with one row per category; adaptive execution picks the join.

Missing text (blank or NULL) becomes NULL and unconvertible text becomes
NULL; the integrity checks report both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (blank_to_null, text_to_date, text_to_decimal,
                                  text_to_int, text_to_timestamp,
                                  text_to_timestamp19)


def customer_rows(stg_customers: DataFrame) -> DataFrame:
    """Every customer row, typed: zip prefix as a number, blank text to NULL."""
    c = stg_customers
    return c.select(
        blank_to_null(c.customer_id).alias("customer_id"),
        blank_to_null(c.customer_unique_id).alias("customer_unique_id"),
        text_to_int(c.customer_zip_code_prefix).alias("zip_prefix"),
        blank_to_null(c.customer_city).alias("city"),
        blank_to_null(c.customer_state).alias("state"),
    )


def build_dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Customer dimension: typed zip prefix, blank text to NULL, exact repeats once.

    Rows that differ in any cleaned column all stay, so a customer id may
    still occur twice; key enforcement deals with that.
    """
    return customer_rows(stg_customers).distinct()


def build_dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Seller dimension: typed zip prefix, blank text to NULL, every row kept."""
    s = stg_sellers
    return s.select(
        blank_to_null(s.seller_id).alias("seller_id"),
        text_to_int(s.seller_zip_code_prefix).alias("zip_prefix"),
        blank_to_null(s.seller_city).alias("city"),
        blank_to_null(s.seller_state).alias("state"),
    )


def build_dim_products(stg_products: DataFrame,
                       stg_category_translation: DataFrame) -> DataFrame:
    """Product dimension with the English category name where one exists.

    The lookup is a left join on the exact category text, so products with
    no (or no translated) category stay once with ``category_en`` NULL.
    Name length, description length and photo count are not kept.
    """
    p = stg_products
    products = p.select(
        blank_to_null(p.product_id).alias("product_id"),
        blank_to_null(p.product_category_name).alias("category_pt"),
        text_to_int(p.product_weight_g).alias("weight_g"),
        text_to_int(p.product_length_cm).alias("length_cm"),
        text_to_int(p.product_height_cm).alias("height_cm"),
        text_to_int(p.product_width_cm).alias("width_cm"),
    )
    t = stg_category_translation
    translation = t.select(
        blank_to_null(t.product_category_name).alias("category_pt"),
        blank_to_null(t.product_category_name_english).alias("category_en"),
    ).where(F.col("category_pt").isNotNull())
    joined = products.join(translation, "category_pt", "left")
    return joined.select("product_id", "category_pt", "category_en", "weight_g",
                         "length_cm", "height_cm", "width_cm")


def build_fact_orders(stg_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders fact: five wall-clock milestones parsed; the estimate as a date.

    ``keep`` names extra input columns (such as an arrival position) to pass
    through after the typed columns.
    """
    o = stg_orders
    return o.select(
        blank_to_null(o.order_id).alias("order_id"),
        blank_to_null(o.customer_id).alias("customer_id"),
        blank_to_null(o.order_status).alias("order_status"),
        text_to_timestamp(o.order_purchase_timestamp).alias("purchase_ts"),
        text_to_timestamp(o.order_approved_at).alias("approved_ts"),
        text_to_timestamp(o.order_delivered_carrier_date).alias("carrier_ts"),
        text_to_timestamp(o.order_delivered_customer_date).alias("delivered_ts"),
        text_to_date(o.order_estimated_delivery_date).alias("estimated_delivery_date"),
        *[o[c] for c in keep],
    )


def build_fact_order_items(stg_order_items: DataFrame) -> DataFrame:
    """Order items fact: one row per unit sold, money as decimal(10,2)."""
    i = stg_order_items
    return i.select(
        blank_to_null(i.order_id).alias("order_id"),
        text_to_int(i.order_item_id).alias("order_item_id"),
        blank_to_null(i.product_id).alias("product_id"),
        blank_to_null(i.seller_id).alias("seller_id"),
        text_to_timestamp(i.shipping_limit_date).alias("shipping_limit_ts"),
        text_to_decimal(i.price, 10).alias("price"),
        text_to_decimal(i.freight_value, 10).alias("freight_value"),
    )


def build_fact_payments(stg_payments: DataFrame) -> DataFrame:
    """Payments fact: typed sequence and installments, value as decimal(12,2)."""
    p = stg_payments
    return p.select(
        blank_to_null(p.order_id).alias("order_id"),
        text_to_int(p.payment_sequential).alias("payment_seq"),
        blank_to_null(p.payment_type).alias("payment_type"),
        text_to_int(p.payment_installments).alias("installments"),
        text_to_decimal(p.payment_value, 12).alias("payment_value"),
    )


def review_rows(stg_reviews: DataFrame) -> DataFrame:
    """Every review row, typed; times are read from their first 19 characters."""
    r = stg_reviews
    return r.select(
        blank_to_null(r.review_id).alias("review_id"),
        blank_to_null(r.order_id).alias("order_id"),
        text_to_int(r.review_score).alias("review_score"),
        F.to_date(text_to_timestamp19(r.review_creation_date)).alias("review_created_date"),
        text_to_timestamp19(r.review_answer_timestamp).alias("review_answer_ts"),
    )


def build_fact_reviews(stg_reviews: DataFrame) -> DataFrame:
    """One row per review id, each field the maximum over the id's rows.

    The maxima are taken independently (greatest order id in byte order,
    score, creation date and answer time), exactly as the source system
    reduces repeated review ids, so a result row may match no input row.
    """
    return reduce_reviews(review_rows(stg_reviews))


def reduce_reviews(typed: DataFrame) -> DataFrame:
    """One row per review id with each field's maximum; reduced rows can be reduced again with new ones."""
    return typed.groupBy("review_id").agg(
        F.max("order_id").alias("order_id"),
        F.max("review_score").alias("review_score"),
        F.max("review_created_date").alias("review_created_date"),
        F.max("review_answer_ts").alias("review_answer_ts"),
    )


def build_typed_tables(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven typed tables, before key enforcement."""
    return {
        "dim_customers": build_dim_customers(staging["stg_customers"]),
        "dim_products": build_dim_products(staging["stg_products"],
                                           staging["stg_category_translation"]),
        "dim_sellers": build_dim_sellers(staging["stg_sellers"]),
        "fact_orders": build_fact_orders(staging["stg_orders"]),
        "fact_order_items": build_fact_order_items(staging["stg_order_items"]),
        "fact_payments": build_fact_payments(staging["stg_payments"]),
        "fact_reviews": build_fact_reviews(staging["stg_reviews"]),
    }
