"""Incremental maintenance of the stored star tables.

* ``append_checked_rows`` appends a batch of typed rows to a stored star
  table (order items by default) after checking it against the stored
  rows and the parent tables.
* ``merge_order_exports`` upserts an order export into the stored orders
  table by ``order_id``; the later row of an id wins.

An append writes only the new rows.  A merge also writes the folders anew that
hold replaced rows, one folder per earlier run, and leaves the others alone.
The result becomes visible as a new version of the table through ``TableStore``,
so a failed run leaves the previous version visible and a repeated run gives the
same table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.enforce import mark_orphans
from ..operators.joins import broadcast_if_small
from ..operators.transforms import build_fact_orders
from ..schemas import RULES, STAR_SCHEMAS
from ..session import ensure_checkpoint_dir
from ..sources.store import FOLDER, TableStore, new_run_id

ITEMS = "fact_order_items"
ORDERS = "fact_orders"
REASON = "reject_reason"
_HIT = "_hit"
#: Keys of a batch that are broadcast rather than shuffled.  They pass through the driver
#: in every join of a merge, so a long list would fill it.
BROADCAST_KEYS = 500_000


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS[table].fields])


def append_checked_rows(store: TableStore, batch: DataFrame, run_id: str | None = None,
                        table: str = ITEMS) -> DataFrame:
    """Append typed rows to a stored star table, rejecting rows that break its rules.

    The batch is cast to the table's declared types.  A row is rejected
    when a required column is NULL (``null``), when its primary key is
    already stored (``key_exists``), when that key comes with different
    values within the batch (``conflicting_rows``), or when a reference
    matches no stored parent row (``fk:<table>``).  Exact repeats within the
    batch are appended once.  Rejected rows are written to
    ``rejected_append_<table>`` with their reason.  Returns the stored table
    after the append.

    The batch is shuffled for its keys only; rows without a parent are found from
    the references alone.  Stored files are only read for their keys.
    """
    run_id = run_id or new_run_id()
    ensure_checkpoint_dir(store.spark)
    rules = RULES[table]
    key = list(rules.key)
    rows = _conform(batch, table).distinct()
    columns = rows.columns

    # Rows without a full key spread by their content, so they can't gather in one task.
    no_key = reduce(or_, [F.col(c).isNull() for c in key])
    same_key = Window.partitionBy(*key, F.when(no_key, F.xxhash64(*columns)))
    incomplete = reduce(or_, [F.col(c).isNull() for c in rules.required])
    labelled = rows.withColumn("_versions", F.count(F.lit(1)).over(same_key))
    labelled = labelled.join(store.read(table).select(*key, F.lit(True).alias(_HIT)), key, "left").withColumn(
        REASON, F.when(incomplete, "null").when(F.col(_HIT), "key_exists")
        .when(F.col("_versions") > 1, "conflicting_rows"))
    labelled = labelled.select(*columns, REASON).checkpoint()
    parents = {fk.parent: store.read(fk.parent) for fk in rules.foreign_keys}
    labelled = mark_orphans(labelled, labelled, rules, parents, rule=REASON)

    store.write(f"rejected_append_{table}", labelled.where(F.col(REASON).isNotNull()), run_id)
    store.append(table, labelled.where(F.col(REASON).isNull()).select(*columns), run_id)
    return store.read(table)


def latest_per_order(batch: DataFrame, arrival: str) -> DataFrame:
    """Typed orders of an export batch with ``arrival``, keeping the latest row of each order id.

    ``arrival`` orders the batch's rows (for example file and row position).
    ``max_by`` reduces each id map-side, so a much-repeated id stays cheap.
    """
    typed = build_fact_orders(batch, keep=(arrival,))
    columns = [f.name for f in STAR_SCHEMAS[ORDERS].fields]
    latest = (typed.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max_by(F.struct(*columns, arrival), F.col(arrival)).alias("row")))
    return latest.select("row.*")


def having_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with one of ``keys`` (left_semi) or with none of them (left_anti); NULL matches NULL.

    Keys are broadcast only if marked so.  Spark's own estimate of a long list may be
    too low and would send it through the driver.
    """
    named = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns])
    return rows.hint("merge").join(named, same, how)


def written_keys(keys: DataFrame) -> DataFrame:
    """Distinct ``keys``, written once; when short they are broadcast, so the stored table isn't shuffled."""
    return broadcast_if_small(keys.distinct().checkpoint(), BROADCAST_KEYS)


def replace_rows(store: TableStore, name: str, keys: DataFrame, rows: DataFrame, run_id: str | None = None,
                 columns: list[str] | None = None, folders: list[str] | None = None) -> None:
    """Publish the table with ``rows`` instead of all stored rows that have one of ``keys``.

    ``keys`` come from ``written_keys``, as they are read several times.  Only folders
    that hold such rows are written anew; a table has one folder per earlier run.
    ``folders`` names them if the caller knows them already.
    """
    if folders is None:
        hit = having_keys(store.read_folders(name, keys.schema), keys, "left_semi")
        folders = [r[FOLDER] for r in hit.select(FOLDER).distinct().collect()]
    if folders:
        staying = having_keys(store.read_folders(name, rows.schema, folders).drop(FOLDER), keys, "left_anti")
        rows = staying.unionByName(rows)
    store.replace(name, rows, folders, run_id, columns)


def merge_latest(store: TableStore, name: str, batch: DataFrame, key: str, position: str,
                 run_id: str | None = None) -> None:
    """Merge ``batch`` into a stored table that keeps the row with the greatest ``position`` per ``key``.

    The position is stored too, but readers don't see it.  Rows stored without one
    are older than all others.
    """
    ensure_checkpoint_dir(store.spark)
    batch = batch.checkpoint()
    newest = lambda df: df.groupBy(key).agg(
        F.max_by(F.struct(*batch.columns), F.struct(position)).alias("row")).select("row.*")
    visible = [c for c in batch.columns if c != position]
    if not store.exists(name):
        store.write(name, newest(batch), run_id, columns=visible)
        return
    keys = written_keys(batch.select(key))
    stored = store.read_folders(name, batch.schema).drop(FOLDER)
    merged = newest(having_keys(stored, keys, "left_semi").unionByName(batch))
    replace_rows(store, name, keys, merged, run_id, visible)


def merge_order_exports(store: TableStore, batch: DataFrame, arrival: str,
                        run_id: str | None = None) -> DataFrame:
    """Upsert one order export batch into the stored orders table by ``order_id``.

    ``arrival`` must order rows across batches too.  The stored row of an id is
    the one that arrived last, so merging a batch again changes nothing, even
    after later batches.  Returns the stored table after the merge.
    """
    merge_latest(store, ORDERS, latest_per_order(batch, arrival), "order_id", arrival, run_id)
    return store.read(ORDERS)
