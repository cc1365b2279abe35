"""The star schema: built lazily from staging, or written and read back.

``Warehouse`` holds the seven kept tables.  ``Warehouse.from_staging``
gives them as one lazy plan over the staging tables (typing, de-duplication
and key enforcement included), which is what a single report needs.
``build_warehouse`` writes them once, with the rejected rows, into a
``TableStore``; ``Warehouse.from_store`` then reads the written tables, so
many reports can share one build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.enforce import REJECT, annotate_large, enforce_all, enforce_keys, kept_rows, short_key
from ..operators.transforms import build_typed_tables, customer_rows, reduce_reviews, review_rows
from ..schemas import ENFORCEMENT_ORDER, RULES, STAR_SCHEMAS
from ..session import ensure_checkpoint_dir, scratch_folder
from ..sources.staging import convert_to_parquet, load_csv_exports, read_staging, staging_path
from ..sources.store import TableStore, new_run_id
from .stored_views import publish_views

BUILD_REPORT = "build_report"
OUTCOME = "outcome"
BUILD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_written", LongType(), False),
    StructField("rows_rejected", LongType(), False),
])


def rejected_table_name(table: str) -> str:
    return f"rejected_{table}"


@dataclass(frozen=True)
class Warehouse:
    """The seven kept star tables (keys unique, every reference resolved)."""

    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        return cls(customers=tables["dim_customers"], products=tables["dim_products"],
                   sellers=tables["dim_sellers"], orders=tables["fact_orders"],
                   items=tables["fact_order_items"], payments=tables["fact_payments"],
                   reviews=tables["fact_reviews"])

    @classmethod
    def from_staging(cls, staging: dict[str, DataFrame]) -> "Warehouse":
        """Kept tables as a lazy plan over the staging tables."""
        return cls.from_tables(enforce_all(build_typed_tables(staging)))

    @classmethod
    def from_large_exports(cls, staging: dict[str, DataFrame], checked: tuple[str, ...]) -> "Warehouse":
        """The tables of ``from_staging``, with the keys of those named in ``checked`` checked at once.

        This runs jobs over their key columns.  Reading such a table then costs a scan
        of the columns in use and no shuffle, as long as few keys repeat or lack their parent.
        """
        ensure_checkpoint_dir(staging["stg_orders"].sparkSession)
        typed = build_typed_tables(staging)
        kept: dict[str, DataFrame] = {}
        for name in ENFORCEMENT_ORDER:
            if name in checked:
                rows = customer_rows(staging["stg_customers"]) if name == "dim_customers" else typed[name]
                kept[name] = kept_rows(annotate_large(rows, RULES[name], kept))
            else:
                kept[name] = enforce_keys(typed[name], RULES[name], kept)
        return cls.from_tables(kept)

    @classmethod
    def from_store(cls, store: TableStore) -> "Warehouse":
        """Kept tables as last written by ``build_warehouse``."""
        return cls.from_tables({name: store.read(name) for name in ENFORCEMENT_ORDER})

    def with_short_ids(self) -> "Warehouse":
        """The same rows with every id in its short form, for joins and counts that shuffle ids (see ``short_key``)."""
        return self.from_tables({
            name: df.withColumns({c: short_key(F.col(c)) for c, kind in df.dtypes if c.endswith("_id") and kind == "string"})
            for name, df in self.tables().items()})

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.customers, "dim_products": self.products,
                "dim_sellers": self.sellers, "fact_orders": self.orders,
                "fact_order_items": self.items, "fact_payments": self.payments,
                "fact_reviews": self.reviews}


def build_warehouse(spark: SparkSession, staging: dict[str, DataFrame], store: TableStore,
                    run_id: str | None = None) -> DataFrame:
    """Type, de-duplicate and key-check the exports and write the star schema.

    Tables are written parents first; each child is checked against the
    parent as written, which cuts the lineage between stages.  Each table is
    written once: its kept and rejected rows (with the rule that rejected them)
    leave in a single partitioned write and are published as two tables.
    Publishing is atomic, so a rerun after a stop leaves exactly the tables
    of one clean run.  Returns ``table_name, rows_written, rows_rejected``.
    """
    ensure_checkpoint_dir(spark)
    run_id = run_id or new_run_id()
    # Repeated customer and review rows are found with the keys, as in the other tables.
    typed = build_typed_tables(staging) | {"dim_customers": customer_rows(staging["stg_customers"]),
                                           "fact_reviews": review_rows(staging["stg_reviews"])}
    counts = []
    for name in ENFORCEMENT_ORDER:
        parents = {fk.parent: store.read(fk.parent) for fk in RULES[name].foreign_keys}
        annotated = annotate_large(typed[name], RULES[name], parents,
                                   merge=reduce_reviews if name == "fact_reviews" else None)
        columns = [f.name for f in STAR_SCHEMAS[name].fields]
        outcome = F.when(F.col(REJECT).isNull(), "kept").otherwise("rejected")
        typed_columns = [F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS[name].fields]
        store.write_split(
            annotated.select(*typed_columns, F.lit(name).alias("table_name"), REJECT, outcome.alias(OUTCOME)),
            OUTCOME,
            {"kept": (name, columns),
             "rejected": (rejected_table_name(name), [*columns, "table_name", REJECT])},
            run_id)
        counts.append((name, store.read(name).count(),
                       store.read(rejected_table_name(name)).count()))
    report = spark.createDataFrame(counts, BUILD_REPORT_SCHEMA)
    store.write(BUILD_REPORT, report.coalesce(1), run_id)
    publish_views(store)
    return store.read(BUILD_REPORT)


def build_from_csv(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Build the warehouse from a folder with one sub-folder of CSV files per export.

    The text files are read once, into Parquet under the shared scratch folder,
    since the build reads some exports several times.
    """
    converted = scratch_folder(spark, "converted-exports")
    for table, df in load_csv_exports(spark, folder).items():
        convert_to_parquet(df, staging_path(converted, table))
    return build_warehouse(spark, read_staging(spark, converted), store)
