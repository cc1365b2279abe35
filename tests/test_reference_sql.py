"""Each query with a DuckDB statement returns exactly that statement's rows.

The staging tables are registered in DuckDB as views under their own names,
the statement is run there, and the Spark result must hold the same rows
(as a multiset) under the same column names.  The odd tables carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from marketlens import jobs
from marketlens.plans.sql import available, reference_sql

# Query name -> job, where the job's name differs from the query's.
RENAMED = {
    "build_dim_customers": jobs.dim_customers, "build_dim_sellers": jobs.dim_sellers,
    "build_dim_products": jobs.dim_products, "build_fact_orders": jobs.fact_orders,
    "build_fact_order_items": jobs.fact_order_items, "build_fact_payments": jobs.fact_payments,
    "build_fact_reviews": jobs.fact_reviews, "check_primary_keys": jobs.primary_key_check,
    "check_foreign_keys": jobs.foreign_key_check, "check_not_null": jobs.not_null_check,
    "check_column_types": jobs.column_type_check, "data_quality_report": jobs.quality_report,
}
SLOW = {"build_warehouse", "register_semantic_views", "export_dashboard_data", "run_all_reports",
        "reset_warehouse_tables"}


def job_for(name):
    return RENAMED.get(name) or getattr(jobs, name)


def _norm(value):
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, Decimal)):
        return ("n", Decimal(value).normalize())
    if isinstance(value, float):
        return ("f", round(value, 9))
    if isinstance(value, (dt.date, dt.datetime)):
        return ("t", value.isoformat())
    return ("s", value)


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "stg_*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference(spark, data_dir, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("writing jobs are compared on one folder")
    staging_dir = os.path.join(data_dir, folder)
    df = job_for(name)(spark, staging_dir)
    got_rows, got_cols = df.collect(), df.columns
    result = _duck(staging_dir).execute(reference_sql(name))
    want_rows, want_cols = result.fetchall(), [d[0] for d in result.description]
    assert got_cols == want_cols
    assert _multiset(got_rows) == _multiset(want_rows)
