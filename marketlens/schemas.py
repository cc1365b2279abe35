"""Declared schemas, keys and rules of the staging and star tables.

Staging tables hold the raw exports as text, column for column; they are
never type-inferred.  The star schema is three dimensions and four facts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DateType, DecimalType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Raw export columns, in file order ("lenght" is the exports' own spelling).
STAGING_SCHEMAS: dict[str, StructType] = {
    "stg_orders": _text(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"),
    "stg_order_items": _text(
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value"),
    "stg_payments": _text(
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value"),
    "stg_reviews": _text(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp"),
    "stg_customers": _text(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state"),
    "stg_products": _text(
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm"),
    "stg_sellers": _text(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "stg_category_translation": _text(
        "product_category_name", "product_category_name_english"),
}

STAGING_TABLES = tuple(STAGING_SCHEMAS)

MONEY_ITEM = DecimalType(10, 2)
MONEY_PAYMENT = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STAR_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _schema(
        ("customer_id", StringType()), ("customer_unique_id", StringType()),
        ("zip_prefix", IntegerType()), ("city", StringType()),
        ("state", StringType())),
    "dim_products": _schema(
        ("product_id", StringType()), ("category_pt", StringType()),
        ("category_en", StringType()), ("weight_g", IntegerType()),
        ("length_cm", IntegerType()), ("height_cm", IntegerType()),
        ("width_cm", IntegerType())),
    "dim_sellers": _schema(
        ("seller_id", StringType()), ("zip_prefix", IntegerType()),
        ("city", StringType()), ("state", StringType())),
    "fact_orders": _schema(
        ("order_id", StringType()), ("customer_id", StringType()),
        ("order_status", StringType()), ("purchase_ts", TimestampNTZType()),
        ("approved_ts", TimestampNTZType()), ("carrier_ts", TimestampNTZType()),
        ("delivered_ts", TimestampNTZType()),
        ("estimated_delivery_date", DateType())),
    "fact_order_items": _schema(
        ("order_id", StringType()), ("order_item_id", IntegerType()),
        ("product_id", StringType()), ("seller_id", StringType()),
        ("shipping_limit_ts", TimestampNTZType()), ("price", MONEY_ITEM),
        ("freight_value", MONEY_ITEM)),
    "fact_payments": _schema(
        ("order_id", StringType()), ("payment_seq", IntegerType()),
        ("payment_type", StringType()), ("installments", IntegerType()),
        ("payment_value", MONEY_PAYMENT)),
    "fact_reviews": _schema(
        ("review_id", StringType()), ("order_id", StringType()),
        ("review_score", IntegerType()), ("review_created_date", DateType()),
        ("review_answer_ts", TimestampNTZType())),
}

STAR_TABLES = tuple(STAR_SCHEMAS)


@dataclass(frozen=True)
class ForeignKey:
    """child.column must equal parent's key column of the same name."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class TableRules:
    key: tuple[str, ...]
    required: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


# Primary keys, required (NOT NULL) columns and references of the star schema.
RULES: dict[str, TableRules] = {
    "dim_customers": TableRules(("customer_id",),
                                ("customer_id", "customer_unique_id")),
    "dim_products": TableRules(("product_id",), ("product_id",)),
    "dim_sellers": TableRules(("seller_id",), ("seller_id",)),
    "fact_orders": TableRules(
        ("order_id",), ("order_id", "customer_id", "order_status"),
        (ForeignKey("fact_orders", "customer_id", "dim_customers"),)),
    "fact_order_items": TableRules(
        ("order_id", "order_item_id"),
        ("order_id", "order_item_id", "product_id", "seller_id", "price",
         "freight_value"),
        (ForeignKey("fact_order_items", "order_id", "fact_orders"),
         ForeignKey("fact_order_items", "product_id", "dim_products"),
         ForeignKey("fact_order_items", "seller_id", "dim_sellers"))),
    "fact_payments": TableRules(
        ("order_id", "payment_seq"), ("order_id", "payment_seq", "payment_value"),
        (ForeignKey("fact_payments", "order_id", "fact_orders"),)),
    "fact_reviews": TableRules(
        ("review_id",), ("review_id", "order_id"),
        (ForeignKey("fact_reviews", "order_id", "fact_orders"),)),
}

# Tables in the order their keys must be enforced: parents before children.
ENFORCEMENT_ORDER = ("dim_customers", "dim_products", "dim_sellers",
                     "fact_orders", "fact_order_items", "fact_payments",
                     "fact_reviews")

# Declared text widths of the raw columns (characters).
WIDTH_RULES: dict[str, dict[str, int]] = {
    "stg_orders": {"order_id": 64, "customer_id": 64, "order_status": 32},
    "stg_order_items": {"order_id": 64, "product_id": 64, "seller_id": 64},
    "stg_payments": {"order_id": 64, "payment_type": 32},
    "stg_reviews": {"review_id": 64, "order_id": 64},
    "stg_customers": {"customer_id": 64, "customer_unique_id": 64,
                      "customer_city": 64, "customer_state": 2},
    "stg_products": {"product_id": 64, "product_category_name": 128},
    "stg_sellers": {"seller_id": 64, "seller_city": 64, "seller_state": 2},
}

# Raw columns that the typed tables convert, by target kind.
CONVERSION_RULES: dict[str, dict[str, str]] = {
    "stg_orders": {
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp"},
    "stg_order_items": {
        "order_item_id": "int", "shipping_limit_date": "timestamp",
        "price": "decimal(10,2)", "freight_value": "decimal(10,2)"},
    "stg_payments": {
        "payment_sequential": "int", "payment_installments": "int",
        "payment_value": "decimal(12,2)"},
    "stg_reviews": {
        "review_score": "int", "review_creation_date": "timestamp19",
        "review_answer_timestamp": "timestamp19"},
    "stg_customers": {"customer_zip_code_prefix": "int"},
    "stg_products": {
        "product_weight_g": "int", "product_length_cm": "int",
        "product_height_cm": "int", "product_width_cm": "int"},
    "stg_sellers": {"seller_zip_code_prefix": "int"},
}
