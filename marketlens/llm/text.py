"""Text expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Most keys of ``listed_rows``, of 16 bytes each, that are broadcast.
LISTED_ROWS = 2_000_000


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """All words of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def count_matches(text: Column, pattern: str) -> Column:
    """How often ``pattern`` occurs in ``text``, as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def listed_rows(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are in ``listed`` (left_semi) or not (left_anti).

    ``listed`` has doc_id and text_hash, as ``text_hash`` gives it.  It is
    broadcast when short, else both sides are shuffled.  All columns of
    ``docs`` stay, whatever their names.
    """
    keys = listed.select(F.col("doc_id").alias("listed_id"), F.col("text_hash").alias("listed_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_hash().alias("hash"))
    same = F.col("id").eqNullSafe(F.col("listed_id")) & (F.col("hash") == F.col("listed_hash"))
    return rows.join(broadcast_if_small(keys.checkpoint(), LISTED_ROWS), same, how).select("doc.*")


def text_hash() -> Column:
    """Tells texts apart that share a doc_id."""
    return F.xxhash64("text")
