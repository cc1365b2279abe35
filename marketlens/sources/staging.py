"""Readers of the raw exports into all-text staging DataFrames.

Staging tables always use the declared all-text schema; nothing is type
inferred.  Inputs may be single files, folders or glob patterns.

* ``read_staging_table`` reads a converted (Parquet) export.
* ``load_staging_csv`` reads the comma-separated exports of orders, items,
  payments, customers, products, sellers and translations: one header line,
  double-quoted fields, backslash escapes and LF line ends.
* ``load_review_csv`` reads the review export, whose records end in CRLF
  and whose quoted comments (with doubled quotes) may span lines.

Both read a large file with many tasks, whether or not line breaks lie in quotes
(see ``csv_records``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAGING_SCHEMAS, STAGING_TABLES
from .csv_records import read_records
from .store import COMPRESSION


def _schema_for(table: str):
    try:
        return STAGING_SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown staging table {table!r}") from None


def read_staging_table(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read a Parquet export of ``table`` with its declared text schema."""
    schema = _schema_for(table)
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*[F.col(f.name) for f in schema.fields])


def staging_path(folder: str, table: str) -> str:
    """Location of ``table`` inside a folder of Parquet exports."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_staging(spark: SparkSession, folder: str,
                 tables: Iterable[str] = STAGING_TABLES) -> dict[str, DataFrame]:
    """All staging tables of a folder holding one ``<table>.parquet`` each."""
    return {t: read_staging_table(spark, staging_path(folder, t), t) for t in tables}


def _parse_csv(spark: SparkSession, path: str | list[str], table: str, escape: str, line_end: str,
               null_value: str | None = None) -> DataFrame:
    schema = _schema_for(table)
    options = {"sep": ",", "quote": '"', "escape": escape, "mode": "PERMISSIVE", "multiLine": "true",
               "charToEscapeQuoteEscaping": "\0",  # a double backslash stays double
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if null_value is not None:
        options["nullValue"] = null_value
    records = read_records(spark, [path] if isinstance(path, str) else list(path), escape, line_end)
    return records.select(F.from_csv("record", schema.toDDL(), options).alias("r")).select("r.*")


def load_staging_csv(spark: SparkSession, path: str | list[str], table: str, *,
                     escape: str = "\\", null_value: str | None = None) -> DataFrame:
    """Read a comma-separated export into the all-text staging table.

    Columns bind by position to the declared names, the header line is
    skipped, missing fields stay missing (NULL or blank, both mean missing
    downstream) and all other text is kept byte for byte: no trimming, and
    only an escaped quote is rewritten.  Quoted fields may hold line breaks.
    """
    return _parse_csv(spark, path, table, escape, "\n", null_value)


def load_review_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the review export: CRLF records, doubled quotes, multi-line text.

    Line breaks inside quoted comments (CR, LF or CRLF) stay part of the
    field, as do leading and trailing spaces and a trailing CR inside a
    quoted answer time.
    """
    return _parse_csv(spark, path, "stg_reviews", '"', "\r\n")


def load_csv_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All staging tables of a folder holding one sub-folder of CSV files per table."""
    folder = folder.rstrip("/")
    return {t: load_review_csv(spark, f"{folder}/{t}") if t == "stg_reviews"
            else load_staging_csv(spark, f"{folder}/{t}", t) for t in STAGING_TABLES}


def convert_to_parquet(df: DataFrame, path: str) -> None:
    """Write a staging DataFrame once as Parquet so later reads can split."""
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
