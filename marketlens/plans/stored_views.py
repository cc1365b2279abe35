"""The eight analytics views as SQL, kept with the warehouse and in the session catalog.

A view holds no rows.  It is defined over the star tables' names, and each of these
names is itself a view over the folders that hold the table now.  Every build and
refresh defines the table names anew, so all sessions that share the catalog see new
rows at once, without publishing the views again.  The catalog is shared between the
sessions of an application, and between applications if they use one metastore.

The statements are stored in the warehouse too.  An application with a catalog of
its own needs only the warehouse's location to open them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType

from ..schemas import STAR_SCHEMAS
from ..sources.store import TableStore

DEFINITIONS = "view_definitions"


def _rounded(num: str, den: str) -> str:
    """num / den with two places, exact, halves away from zero; NULL if den is 0."""
    whole = f"(abs({num}) * 200 + {den}) div ({den} * 2)"
    return f"CAST(CASE WHEN {den} > 0 THEN CASE WHEN {num} < 0 THEN -1 ELSE 1 END * ({whole}) END / 100BD AS DECIMAL(22, 2))"


def _short(column: str) -> str:
    """``short_key`` in SQL."""
    return (f"CASE WHEN lower(hex(unhex({column}))) = {column} THEN concat(X'01', unhex({column})) "
            f"ELSE concat(X'00', CAST({column} AS BINARY)) END")


def _long(column: str) -> str:
    """``long_key`` in SQL."""
    rest = f"substring({column}, 2)"
    return f"CASE WHEN substring({column}, 1, 1) = X'01' THEN lower(hex({rest})) ELSE CAST({rest} AS STRING) END"


_MONTH = """CASE WHEN purchase_ts IS NOT NULL THEN format_string('%04d-%02d-01', year(CAST(purchase_ts AS DATE)),
            month(CAST(purchase_ts AS DATE))) END"""
_MEASURES = """CAST(extract(DAY FROM delivered_ts - purchase_ts) AS BIGINT) AS days_purchase_to_delivery,
          CAST(CAST(delivered_ts AS DATE) > estimated_delivery_date AS INT) AS is_late"""
_TOTALS = """(
          SELECT order_id, sum(price) AS items_revenue, sum(freight_value) AS freight_revenue,
            sum(price + freight_value) AS gross_revenue, count(*) AS items_count
          FROM short_fact_order_items GROUP BY order_id)"""

#: The statement of each view.  Those that join or group by ids read them in their short form, which takes
#: less room in a shuffle, from the table names that start with ``short_``.
STATEMENTS = {
    "v_order_revenue": f"""
        SELECT {_long("order_id")} AS order_id, {_long("customer_id")} AS customer_id, order_status, purchase_ts,
          CAST(purchase_ts AS DATE) AS purchase_date, {_MONTH} AS purchase_month,
          items_revenue, freight_revenue, gross_revenue, items_count
        FROM short_fact_orders JOIN {_TOTALS} USING (order_id)""",
    "v_order_payments": f"""
        SELECT {_long("order_id")} AS order_id, paid_value, primary_payment_type, max_installments, payment_records
        FROM (SELECT order_id, sum(payment_value) AS paid_value, max(payment_type) AS primary_payment_type,
            max(installments) AS max_installments, count(*) AS payment_records
          FROM short_fact_payments GROUP BY order_id)""",
    "v_customer_orders": f"""
        SELECT customer_unique_id, order_id, purchase_ts,
          CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) AS BIGINT) AS order_number
        FROM (SELECT {_long("customer_unique_id")} AS customer_unique_id, {_long("order_id")} AS order_id, purchase_ts
          FROM short_fact_orders JOIN short_dim_customers USING (customer_id) WHERE purchase_ts IS NOT NULL)""",
    "v_delivery_metrics": f"""
        SELECT order_id, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_delivery_date,
          {_MEASURES}
        FROM fact_orders""",
    "v_kpi": f"""
        SELECT count(*) AS total_orders, count(DISTINCT customer_unique_id) AS total_customers,
          CAST(sum(gross_revenue) AS DECIMAL(22, 2)) AS total_gross_revenue,
          {_rounded("sum(gross_revenue)", "count(gross_revenue)")} AS avg_order_value,
          {_rounded("sum(days_purchase_to_delivery)", "count(days_purchase_to_delivery)")} AS avg_delivery_days,
          {_rounded("sum(100 * is_late)", "count(is_late)")} AS late_delivery_rate_pct
        FROM (SELECT order_id, customer_id, {_MEASURES}
          FROM short_fact_orders WHERE purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL)
        JOIN {_TOTALS} USING (order_id) JOIN short_dim_customers USING (customer_id)""",
    "v_monthly_perf": f"""
        SELECT month, count(*) AS created_orders, count_if(approved) AS approved_orders,
          count_if(shipped) AS shipped_orders, count_if(delivered) AS delivered_orders,
          CAST(sum(gross_revenue) AS DECIMAL(22, 2)) AS gross_revenue,
          {_rounded("sum(gross_revenue)", "count(gross_revenue)")} AS aov
        FROM (SELECT order_id, {_MONTH} AS month, approved_ts IS NOT NULL AS approved,
            carrier_ts IS NOT NULL AS shipped, delivered_ts IS NOT NULL AS delivered
          FROM short_fact_orders WHERE purchase_ts IS NOT NULL)
        JOIN {_TOTALS} USING (order_id) GROUP BY month""",
    "v_category_perf": """
        SELECT coalesce(category_en, category_pt, 'Unknown') AS category, count(DISTINCT order_id) AS orders,
          CAST(sum(price) AS DECIMAL(22, 2)) AS items_revenue, CAST(sum(freight_value) AS DECIMAL(22, 2)) AS freight_revenue,
          CAST(sum(price + freight_value) AS DECIMAL(22, 2)) AS gross_revenue
        FROM short_fact_order_items JOIN short_dim_products USING (product_id) GROUP BY 1""",
    "v_delivery_review": f"""
        SELECT {_long("order_id")} AS order_id, days_purchase_to_delivery, is_late, review_score
        FROM (SELECT order_id, {_MEASURES} FROM short_fact_orders)
        JOIN (SELECT order_id, max(review_score) AS review_score FROM short_fact_reviews GROUP BY order_id)
          USING (order_id) WHERE days_purchase_to_delivery IS NOT NULL""",
}


def publish_tables(store: TableStore, spark: SparkSession | None = None) -> None:
    """Let the star tables' names in the catalog show the rows that the warehouse holds now.

    Each table has a second name, ``short_<table>``, that shows its ids in their short form.
    """
    for name, schema in STAR_SCHEMAS.items():
        columns = ", ".join(schema.fieldNames())
        parts = [f"SELECT {columns} FROM parquet.`{folder}`" for folder in store.folders(name)]
        (spark or store.spark).sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")
        short = ", ".join(f"{_short(f.name)} AS {f.name}" if f.name.endswith("_id") and isinstance(f.dataType, StringType)
                          else f.name for f in schema.fields)
        (spark or store.spark).sql(f"CREATE OR REPLACE VIEW short_{name} AS SELECT {short} FROM {name}")


def _create_views(spark: SparkSession, statements: dict[str, str]) -> None:
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def publish_views(store: TableStore) -> None:
    """Define the eight views in the catalog and store their statements in the warehouse; runs no query."""
    publish_tables(store)
    _create_views(store.spark, STATEMENTS)
    rows = [(i, name, statement) for i, (name, statement) in enumerate(STATEMENTS.items())]
    store.write(DEFINITIONS, store.spark.createDataFrame(rows, "position int, view_name string, statement string").coalesce(1))


def open_views(spark: SparkSession, location: str) -> list[str]:
    """Define a stored warehouse's tables and views in the catalog of a session that built nothing; returns their names."""
    store = TableStore(spark, location)
    publish_tables(store, spark)
    statements = {r.view_name: r.statement for r in store.read(DEFINITIONS).orderBy("position").collect()}
    _create_views(spark, statements)
    return list(statements)
