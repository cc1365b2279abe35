"""Continuous ingest of arriving export files with Structured Streaming.

Export files land in a watched folder.  A file stream reads them with the
declared all-text schema; progress (which files were processed) lives in
the query's checkpoint, so a restarted job resumes where it stopped.

* ``start_order_ingest`` upserts each micro-batch of order rows into the
  stored orders table by ``order_id`` (later rows win).  The upsert is
  idempotent, so a micro-batch replayed after a failure has no further
  effect: the stored table is affected exactly once per file.
* ``start_staging_capture`` appends each micro-batch of a staging table to
  a captured copy, one committed folder per batch id; a replayed batch
  replaces its own folder's commit instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.maintenance import merge_order_exports
from ..schemas import STAGING_SCHEMAS
from ..sources.store import TableStore

ARRIVAL = "_arrival"


def read_export_stream(spark: SparkSession, table: str, source: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one staging table with an arrival-order column.

    ``_arrival`` orders rows by file modification time, file name and row
    position, which is the order in which the export system wrote them.
    """
    reader = spark.readStream.schema(STAGING_SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", "\\")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source)
    position = (F.col("_metadata.row_index") if fmt == "parquet"
                else F.monotonically_increasing_id())
    arrival = F.struct(F.col("_metadata.file_modification_time").alias("mtime"),
                       F.col("_metadata.file_name").alias("file"), position.alias("row"))
    return stream.select(*STAGING_SCHEMAS[table].fieldNames(), arrival.alias(ARRIVAL))


def start_order_ingest(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       fmt: str = "parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that upserts arriving order files into ``store``."""
    stream = read_export_stream(spark, "stg_orders", source, fmt, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_order_exports(store, batch, ARRIVAL)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


class CapturedStaging:
    """Staging tables captured from streams, one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def batch_name(self, table: str, batch_id: int) -> str:
        return f"{table}/batches/b{batch_id:012d}"

    def append(self, table: str, batch: DataFrame, batch_id: int) -> None:
        self.store.write(self.batch_name(table, batch_id),
                         batch.select(*STAGING_SCHEMAS[table].fieldNames()))

    def read(self, table: str) -> DataFrame:
        """Every committed batch of ``table`` (each batch id once)."""
        batches = [b for b in self.store.tables_under(f"{table}/batches")]
        schema = STAGING_SCHEMAS[table]
        if not batches:
            return self.spark.createDataFrame([], schema)
        paths = [self.store.path_of(f"{table}/batches/{b}") for b in batches]
        return self.spark.read.schema(schema).parquet(*paths)

    def staging(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in STAGING_SCHEMAS}


def start_staging_capture(spark: SparkSession, table: str, source: str, captured: CapturedStaging,
                          checkpoint: str, fmt: str = "parquet", available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that captures arriving files of ``table``."""
    stream = read_export_stream(spark, table, source, fmt, max_files_per_trigger)

    def capture(batch: DataFrame, batch_id: int) -> None:
        captured.append(table, batch, batch_id)

    writer = stream.writeStream.foreachBatch(capture).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
