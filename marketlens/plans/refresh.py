"""Refresh of the stored warehouse with new exports, without reading earlier ones again.

The warehouse keeps every distinct typed row: the kept ones in the star tables,
the others with the rule that rejected them.  That is all a refresh needs.  Going
through the tables parents first, it judges anew only

* the rows that share a key with a new row, since a different row with its key
  rejects a stored one, and
* the rows that refer to a parent which came or went, since a late parent admits
  its children and a lost one takes them with it.

Everything else stays as it is, and so do the folders that hold none of these rows.
So the work follows the new exports and what they change, not the warehouse's size,
apart from a scan of the key columns.

The parents that came or went are stored before the parent table is published, and
are forgotten only when all tables are done.  A refresh that stopped half-way is
therefore finished by any later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.enforce import REJECT, annotate_large
from ..operators.joins import broadcast_if_small
from ..operators.transforms import build_typed_tables, customer_rows, reduce_reviews
from ..schemas import ENFORCEMENT_ORDER, RULES, STAR_SCHEMAS
from ..session import ensure_checkpoint_dir
from ..sources.store import FOLDER, TableStore, new_run_id
from .maintenance import BROADCAST_KEYS, having_keys, replace_rows, written_keys
from .stored_views import publish_tables
from .warehouse import BUILD_REPORT, BUILD_REPORT_SCHEMA, build_warehouse, rejected_table_name

PARENTS = tuple(dict.fromkeys(fk.parent for rules in RULES.values() for fk in rules.foreign_keys))
WENT = "went"
#: A parent table's keys that came or went, and those that went.
Changes = tuple[DataFrame, DataFrame]


def _changes_name(table: str) -> str:
    return f"changed_keys_{table}"


def _stored_rows(store: TableStore, name: str) -> DataFrame:
    """Every distinct row of a table so far, with the rule that rejected it, if any, and its folder."""
    schema = STAR_SCHEMAS[name]
    kept = store.read_folders(name, schema).withColumn(REJECT, F.lit(None).cast("string"))
    rejected = StructType([*schema.fields, StructField(REJECT, StringType())])
    return kept.unionByName(store.read_folders(rejected_table_name(name), rejected))


def _changes(store: TableStore, name: str) -> Changes:
    rows = store.read(_changes_name(name))
    return tuple(broadcast_if_small(keys.drop(WENT), BROADCAST_KEYS) for keys in (rows, rows.where(WENT)))


def _keys_to_judge(store: TableStore, name: str, batch: DataFrame, changed: dict[str, Changes]) -> DataFrame:
    """Keys of the new rows, and of stored rows whose parents came or went.

    A row rejected for its own values or for its key is so whatever its parents, and
    a kept row has all its parents, so only those that went matter to it.
    """
    rules = RULES[name]
    keys = batch.select(*rules.key)
    stored = _stored_rows(store, name)
    for fk in rules.foreign_keys:
        if fk.parent in changed:
            either, went = changed[fk.parent]
            for rows, parents in ((stored.where(F.col(REJECT).startswith("fk:")), either),
                                  (stored.where(F.col(REJECT).isNull()), went)):
                keys = keys.unionByName(having_keys(rows, parents, "left_semi").select(*rules.key))
    return written_keys(keys)


def _refresh_table(store: TableStore, name: str, typed: DataFrame, changed: dict[str, Changes], run_id: str) -> None:
    """Judge the affected rows of one table anew; add the keys that came or went to ``changed``."""
    rules, schema = RULES[name], STAR_SCHEMAS[name]
    columns, reduced = schema.fieldNames(), name == "fact_reviews"
    batch = typed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if reduced:
        batch = batch.checkpoint()
    keys = _keys_to_judge(store, name, batch, changed)
    before = having_keys(_stored_rows(store, name), keys, "left_semi").checkpoint()
    rows = reduce_reviews(before.select(*columns).unionByName(batch)).select(*columns) if reduced else batch

    # Each distinct row once, with the rule it had if it is stored.  A reduced row replaces the stored one.
    known = before.select(*columns, F.col(REJECT).alias("_rule"), F.lit(True).alias("_stored"), F.lit(not reduced).alias("_now"))
    new = rows.select(*columns, F.lit(None).cast("string").alias("_rule"), F.lit(False).alias("_stored"), F.lit(True).alias("_now"))
    rows = known.unionByName(new).groupBy(*columns).agg(
        *[F.max(c).alias(c) for c in ("_rule", "_stored", "_now")]).where("_now").drop("_now").checkpoint()
    if not any(fk.parent in changed for fk in rules.foreign_keys) and rows.where("NOT _stored").isEmpty():
        return
    after = annotate_large(rows, rules, {fk.parent: store.read(fk.parent) for fk in rules.foreign_keys}).checkpoint()

    # Rows judged as before, such as those of an export sent again, are left alone unless they share a changed row's key.
    same = F.col("_stored") & F.col("_rule").eqNullSafe(F.col(REJECT))
    differing = after.where(~same)
    news = written_keys(differing.select(*rules.key))
    if news.isEmpty():
        return
    if name in PARENTS:
        was_kept, is_kept = F.col("_stored") & F.col("_rule").isNull(), F.col(REJECT).isNull()
        came_or_went = differing.where(was_kept != is_kept).select(*rules.key, was_kept.alias(WENT))
        if name in changed:
            came_or_went = came_or_went.union(store.read(_changes_name(name)))
        store.write(_changes_name(name), came_or_went, run_id)
        changed[name] = _changes(store, name)
    after = differing.unionByName(having_keys(after.where(same), news, "left_semi")).select(*columns, REJECT)
    held = having_keys(before, news, "left_semi").select(FOLDER, F.col(REJECT).isNull().alias("kept")).distinct().collect()
    replace_rows(store, rejected_table_name(name), news,
                 after.where(F.col(REJECT).isNotNull()).withColumn("table_name", F.lit(name)), run_id,
                 folders=[r[FOLDER] for r in held if not r.kept])
    replace_rows(store, name, news, after.where(F.col(REJECT).isNull()).drop(REJECT), run_id,
                 folders=[r[FOLDER] for r in held if r.kept])


def refresh_warehouse(spark: SparkSession, staging: dict[str, DataFrame], store: TableStore,
                      run_id: str | None = None) -> DataFrame:
    """Add new exports to the stored warehouse; the first ones build it.

    ``staging`` holds the new rows of every export and the whole category
    translation.  Afterwards the star tables and the rejected rows are those of
    one build from all exports so far, however these were cut; sending an export
    again changes nothing.  Returns ``table_name, rows_written, rows_rejected``.
    """
    if not all(store.exists(name) for name in ENFORCEMENT_ORDER):
        return build_warehouse(spark, staging, store, run_id)
    ensure_checkpoint_dir(spark)
    run_id = run_id or new_run_id()
    unfinished = [name for name in PARENTS if store.exists(_changes_name(name))]
    changed = {name: _changes(store, name) for name in unfinished if not store.read(_changes_name(name)).isEmpty()}
    # Repeated customer rows are found with the keys, as in the other tables.
    typed = build_typed_tables(staging) | {"dim_customers": customer_rows(staging["stg_customers"])}
    for name in ENFORCEMENT_ORDER:
        _refresh_table(store, name, typed[name], changed, run_id)
    counts = [(name, store.read(name).count(), store.read(rejected_table_name(name)).count()) for name in ENFORCEMENT_ORDER]
    for name in changed:
        store.write(_changes_name(name), spark.createDataFrame([], store.read(_changes_name(name)).schema))
    store.write(BUILD_REPORT, spark.createDataFrame(counts, BUILD_REPORT_SCHEMA).coalesce(1), run_id)
    publish_tables(store)
    return store.read(BUILD_REPORT)
