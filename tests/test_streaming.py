"""Stream ingest over arriving files: later rows win, restarts resume, nothing twice."""

from __future__ import annotations

import os
import random
import tempfile
import time
from datetime import datetime

from marketlens.schemas import STAGING_SCHEMAS
from marketlens.sources.store import TableStore
from marketlens.streaming import ingest, live


def _drop_file(spark, folder: str, rows, tick: int, schema=STAGING_SCHEMAS["stg_orders"]) -> None:
    # Each made-up export file lands in the watched folder with a later time.
    staging = os.path.join(tempfile.mkdtemp(prefix="export-"), "data")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"export-{tick:03d}.parquet")
    os.replace(os.path.join(staging, part), target)
    stamp = time.time() + tick
    os.utime(target, (stamp, stamp))


def _order(oid, status, delivered="", estimate=""):
    return (oid, "c1", status, "2018-01-01 10:00:00", "", "", delivered, estimate)


def test_order_ingest_upserts_across_restarts(spark):
    watched = tempfile.mkdtemp(prefix="watched-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="orders-"))
    checkpoint = tempfile.mkdtemp(prefix="ingest-checkpoint-")
    _drop_file(spark, watched, [_order("o1", "created"), _order("o2", "created")], 1)
    _drop_file(spark, watched, [_order("o1", "approved")], 2)
    ingest.start_order_ingest(spark, watched, store, checkpoint, max_files_per_trigger=1) \
        .awaitTermination()
    _drop_file(spark, watched, [_order("o2", "shipped"), _order("o3", "created")], 3)
    ingest.start_order_ingest(spark, watched, store, checkpoint).awaitTermination()
    ingest.start_order_ingest(spark, watched, store, checkpoint).awaitTermination()
    got = sorted((r["order_id"], r["order_status"]) for r in store.read("fact_orders").collect())
    assert got == [("o1", "approved"), ("o2", "shipped"), ("o3", "created")]


def test_late_alerts_once_per_order(spark):
    watched = tempfile.mkdtemp(prefix="watched-")
    output = tempfile.mkdtemp(prefix="alerts-")
    checkpoint = tempfile.mkdtemp(prefix="alerts-checkpoint-")
    late = _order("o1", "delivered", "2018-01-20 10:00:00", "2018-01-18 00:00:00")
    on_time = _order("o2", "delivered", "2018-01-18 23:00:00", "2018-01-18 00:00:00")
    _drop_file(spark, watched, [late, on_time], 1)
    live.start_late_delivery_alerts(spark, watched, output, checkpoint).awaitTermination()
    _drop_file(spark, watched, [late], 2)
    live.start_late_delivery_alerts(spark, watched, output, checkpoint).awaitTermination()
    got = [(r["order_id"], r["days_late"]) for r in spark.read.parquet(output).collect()]
    assert got == [("o1", 2)]
