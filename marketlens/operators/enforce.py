"""Key enforcement: which typed rows may enter the star schema.

For each table, in order:

1. exact repeated rows are kept once;
2. rows with a NULL in a required column are rejected (rule ``null``);
3. rows whose primary key still occurs more than once are all rejected
   (rule ``duplicate_key``);
4. rows whose reference matches no kept parent key are rejected
   (rule ``fk:<parent table>``), parents being enforced first, so a
   rejection cascades from customers to orders to items.

The result is one DataFrame per table with every distinct row and a
``reject_rule`` column that is NULL for kept rows.

Plan shape: ``enforce_keys`` finds the least and greatest row of each key in one
aggregate, so steps 1 to 3 cost a single shuffle; ``annotate_keys`` needs every
distinct row and shuffles twice.  Both combine repeated rows before they
shuffle.  Rows with a NULL key part never enter the key exchange, so neither
repeats nor a flood of NULL keys can gather in one task.
Each reference check is one join against the parent's kept keys (unique
by construction); adaptive execution broadcasts small parents and splits
hot keys of the child side.  ``enforce_keys`` builds only the kept rows
(filters and semi joins); ``annotate_keys`` labels every row in one chain.
``annotate_large`` gives the same rows and shuffles only key columns, as long as
few keys repeat or lack their parent; it suits tables read straight from files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ENFORCEMENT_ORDER, RULES, TableRules
from .joins import row_count_at_most

REJECT = "reject_rule"
_MATCH = "_parent_match"
_HASH = "_key_hash"
_SHORT = "_short_key"
#: Keys that ``annotate_large`` broadcasts at most, per check.
FEW_KEYS = 500_000


def _any_null(columns: tuple[str, ...]):
    return reduce(or_, [F.col(c).isNull() for c in columns])


def enforce_keys(df: DataFrame, rules: TableRules,
                 parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Only the kept rows of ``df``: filters, one aggregate per key and semi joins.

    Rows missing a required value are filtered before the key exchange, so
    NULL keys never gather in one task.  A key's rows are all equal when the
    least and the greatest are, and those two are found map-side, so a row
    that repeats very often costs each task one row to pass on.
    """
    key = list(rules.key)
    columns = df.columns
    complete = df.where(~_any_null(rules.required))
    rest = [c for c in columns if c not in key]
    if rest:
        row = F.struct(*rest)
        kept = (complete.groupBy(*key).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
                .where(F.col("_least").eqNullSafe(F.col("_greatest"))).select(*key, "_least.*").select(*columns))
    else:
        kept = complete.distinct()
    for fk in rules.foreign_keys:
        if parents is None or fk.parent not in parents:
            raise ValueError(f"parent table {fk.parent} is needed to check {fk.table}.{fk.column}")
        # Kept parent keys are unique; a semi join keeps children with a parent.
        kept = kept.join(parents[fk.parent].select(F.col(fk.column)), fk.column, "left_semi")
    return kept


def annotate_keys(df: DataFrame, rules: TableRules,
                  parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every distinct row of ``df`` with the rule rejecting it, or NULL if kept.

    ``parents`` maps a parent table name to its kept rows; the parent's key
    column is the referencing column's name.

    One chain, each step computed once: rows with a NULL key part are set
    aside first (they are rejected anyway, and hashing them on the key would
    gather them all in one task); the rest are de-duplicated, which starts
    map-side, and counted per key; each reference is one left join that only
    marks rows not yet rejected.
    """
    key = list(rules.key)
    columns = df.columns
    key_complete = reduce(and_, [F.col(k).isNotNull() for k in key])
    no_key = (df.where(~key_complete).distinct()
              .withColumn(REJECT, F.lit("null")))
    deduped = df.where(key_complete).distinct()
    missing_required = _any_null(rules.required)
    holders = F.count(F.when(~missing_required, F.lit(1))).over(Window.partitionBy(*key))
    rule = (F.when(missing_required, F.lit("null"))
            .when(holders > 1, F.lit("duplicate_key")))
    annotated = deduped.select(*columns, rule.alias(REJECT))
    for fk in rules.foreign_keys:
        if parents is None or fk.parent not in parents:
            raise ValueError(f"parent table {fk.parent} is needed to check {fk.table}.{fk.column}")
        # Kept parent keys are unique, so the join cannot multiply child rows.
        parent_keys = parents[fk.parent].select(F.col(fk.column), F.lit(True).alias(_MATCH))
        joined = annotated.join(parent_keys, fk.column, "left")
        orphan = F.when(F.col(_MATCH).isNull(), F.lit(f"fk:{fk.parent}"))
        annotated = joined.select(*columns, F.coalesce(F.col(REJECT), orphan).alias(REJECT))
    return annotated.unionByName(no_key)


def short_key(key: Column) -> Column:
    """A key as bytes: two lower-case hex digits take one byte, other text stays as it is.

    The first byte tells the two apart, so different keys stay different.
    """
    is_hex = F.lower(F.hex(F.unhex(key))) == key  # NULL or false for other text
    return F.when(is_hex, F.concat(F.lit(b"\1"), F.unhex(key))).otherwise(F.concat(F.lit(b"\0"), key.cast("binary")))


def long_key(short: Column) -> Column:
    """The text that ``short_key`` made shorter."""
    rest = F.substring(short, 2, 2**31 - 1)
    return F.when(F.substring(short, 1, 1) == F.lit(b"\1"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def mark_orphans(annotated: DataFrame, df: DataFrame, rules: TableRules, parents: dict[str, DataFrame] | None,
                 few: int = FEW_KEYS, rule: str = REJECT) -> DataFrame:
    """Name the missing parent table in column ``rule`` of rows that no rule rejected so far.

    ``df`` holds the same references and is read once for each of them.  Those that
    match no parent are broadcast to the rows unless there are more than ``few``.
    References and parent keys are shuffled in their short form.
    """
    columns = [c for c in annotated.columns if c != rule]
    for fk in rules.foreign_keys:
        if parents is None or fk.parent not in parents:
            raise ValueError(f"parent table {fk.parent} is needed to check {fk.table}.{fk.column}")
        parent_keys = parents[fk.parent].select(F.col(fk.column))
        short = short_key(F.col(fk.column)).alias(_SHORT)
        lost = (df.where(F.col(fk.column).isNotNull()).select(short).distinct()
                .join(parent_keys.select(short), _SHORT, "left_anti")
                .select(long_key(F.col(_SHORT)).alias(fk.column)).checkpoint())
        if row_count_at_most(lost, few):
            joined = annotated.join(F.broadcast(lost.withColumn(_MATCH, F.lit(True))), fk.column, "left")
            is_orphan = F.col(_MATCH).isNotNull() | F.col(fk.column).isNull()
        else:
            joined = annotated.join(parent_keys.withColumn(_MATCH, F.lit(True)), fk.column, "left")
            is_orphan = F.col(_MATCH).isNull()
        orphan = F.when(is_orphan, F.lit(f"fk:{fk.parent}"))
        annotated = joined.select(*columns, F.coalesce(F.col(rule), orphan).alias(rule))
    return annotated


def annotate_large(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame] | None = None,
                   few: int = FEW_KEYS, merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows of ``annotate_keys``, with full rows shuffled only where their key repeats.

    The keys that occur more than once, and the references that match no parent, are
    found from the key columns alone and written to the checkpoint folder.  Up to
    ``few`` of them are broadcast to the rows; if there are more, the check falls back
    to the shuffles of ``annotate_keys``.  ``df`` is read once for each of these steps,
    so it should be a plain projection of stored files.

    Repeated keys are looked for by hash, which is shorter than most keys.  Equal keys
    have equal hashes, and the rows behind a repeated hash are compared by the keys
    themselves, so two keys that share a hash do no harm.

    ``merge``, if given, makes one row of all rows that share a key and leaves a row
    with a key of its own as it is.  The result is that of ``annotate_keys`` over the
    merged rows, but only rows with repeated keys pass through ``merge``.
    """
    merge = merge or (lambda rows: rows)
    key = list(rules.key)
    columns = df.columns
    key_complete = reduce(and_, [F.col(k).isNotNull() for k in key])
    hashed = df.where(key_complete).withColumn(_HASH, F.xxhash64(*key))
    repeated = hashed.groupBy(_HASH).count().where("count > 1").select(_HASH).checkpoint()
    if not row_count_at_most(repeated, 4 * few):  # a hash takes a quarter of a key's room or less
        return annotate_keys(merge(df), rules, parents)
    own_rules = TableRules(rules.key, rules.required)
    single = hashed.join(F.broadcast(repeated), _HASH, "left_anti").select(
        *columns, F.when(_any_null(rules.required), F.lit("null")).alias(REJECT))
    several = annotate_keys(merge(hashed.join(F.broadcast(repeated), _HASH, "left_semi").select(*columns)), own_rules)
    annotated = mark_orphans(single.unionByName(several), df, rules, parents, few)
    no_key = merge(df.where(~key_complete)).distinct().withColumn(REJECT, F.lit("null"))
    return annotated.unionByName(no_key)


def kept_rows(annotated: DataFrame) -> DataFrame:
    """The rows of an annotated table that enter the star schema."""
    return annotated.where(F.col(REJECT).isNull()).drop(REJECT)


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """The rejected rows of an annotated table, with their rule."""
    return annotated.where(F.col(REJECT).isNotNull())


def enforce_all(typed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Lazily keep the valid rows of all seven typed tables, parents first.

    Children are checked against the parents' kept rows, so rejections
    cascade.  Nothing is computed until an action runs.
    """
    kept: dict[str, DataFrame] = {}
    for name in ENFORCEMENT_ORDER:
        kept[name] = enforce_keys(typed[name], RULES[name], kept)
    return kept
