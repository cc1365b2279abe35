"""CSV records with line breaks in quoted fields, read by many tasks per file.

Spark splits text files into byte ranges, but a line may lie inside a quoted
field, so a range alone doesn't show where records start.  ``read_records`` finds
out by counting quotes:

1. per range, count the lines with an odd number of quotes, which open or close a
   quoted field (one number per range);
2. add up these counts along each file: an odd sum means that a range starts inside
   a quoted field;
3. read the ranges again, each joining its lines to whole records.  Only the pieces
   of records that cross a range's edge, at most two per range, are shuffled.

Memory is bounded by a batch of lines and the longest record.  Lines may end in LF
or CRLF.  Quotes must stand only around fields and, escaped, inside quoted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import row_count_at_most
from ..session import ensure_checkpoint_dir

#: A byte range has one row of about 100 bytes; up to this many are broadcast.
MAX_BROADCAST_RANGES = 1_000_000


def _changes_quoting(line: Column, escape: str) -> Column:
    """True if the line holds an odd number of quotes that aren't escaped."""
    if escape != '"':  # doubled quotes are even in number anyway
        line = F.replace(line, F.lit(escape + '"'), F.lit(""))
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def _ranges(lines: DataFrame) -> DataFrame:
    """Per byte range: a number, whether it starts inside a quoted field, and the range that field's record began in."""
    counts = lines.groupBy("file", "start").agg(F.count_if("changes").alias("changes"))
    # One row per range from here on.
    upto = Window.partitionBy("file").orderBy("start")
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    numbered = counts.select(
        "file", "start", F.row_number().over(Window.orderBy("file", "start")).alias("range"),
        (F.coalesce(F.sum("changes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
        ((F.sum("changes").over(upto) % 2 == 1) & (F.col("changes") > 0)).alias("leaves_open"))
    began = F.last(F.when(F.col("leaves_open"), F.col("range")), ignorenulls=True).over(before)
    return numbered.withColumn("began", F.when(F.col("inside"), began))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each range's lines, which come in order, to records; a file's first line is its header.

    A whole record has a NULL ``began``; a piece has the range in which its record began.
    """
    current, inside, began, held = None, False, None, []

    def found(records: list[str], owners: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(records, pa.string()), pa.array(owners, pa.int32()), pa.array([current] * len(records), pa.int32())],
            ["record", "began", "range"])

    for batch in batches:
        ranges = batch["range"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)] if len(ranges) else []
        for low, high in zip(cuts, cuts[1:]):
            part = batch.slice(low, high - low)
            if ranges[low] != current:
                if held:  # the range before ended inside a record
                    yield found(["\n".join(held)], [began])
                current, held = int(ranges[low]), []
                inside, began = part["inside"][0].as_py(), part["began"][0].as_py()
                part = part.slice(1) if part["heads_file"][0].as_py() else part
            lines = part["value"].to_pylist()
            records, owners, at = [], [], 0
            for change in np.flatnonzero(part["changes"].to_numpy(zero_copy_only=False)).tolist():
                if inside:
                    records.append("\n".join(held + lines[at:change + 1]))
                    owners.append(None if began == current else began)
                    held = []
                else:
                    records += lines[at:change]
                    owners += [None] * (change - at)
                    held, began = [lines[change]], current
                inside, at = not inside, change + 1
            if inside:
                held += lines[at:]
            else:
                records += lines[at:]
                owners += [None] * (len(lines) - at)
            yield found(records, owners)
    if held:
        yield found(["\n".join(held)], [began])


def _records_of(lines: DataFrame, ranges: DataFrame, small: bool) -> DataFrame:
    """``_join_lines`` over the lines of the given ranges."""
    columns = ["value", "changes", "range", "inside", "began", (F.col("start") == 0).alias("heads_file")]
    if small:  # lines stay in order
        ordered = lines.join(F.broadcast(ranges), ["file", "start"]).select(*columns)
    else:
        placed = lines.withColumn("line", F.monotonically_increasing_id()).join(ranges, ["file", "start"])
        ordered = placed.repartition("range").sortWithinPartitions("range", "line").select(*columns)
    return ordered.mapInArrow(_join_lines, "record string, began int, range int")


def read_records(spark: SparkSession, paths: list[str], escape: str, line_end: str) -> DataFrame:
    """One row ``record`` per CSV record under ``paths``, without header lines and line ends.

    ``escape`` is what stands before a quote inside a quoted field: a backslash or
    another quote.  Records end in ``line_end``, LF or CRLF; empty ones are left out.
    """
    ensure_checkpoint_dir(spark)
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select("value", _changes_quoting(F.col("value"), escape).alias("changes"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    ranges = _ranges(lines).checkpoint()
    small = row_count_at_most(ranges, MAX_BROADCAST_RANGES)
    records = _records_of(lines, ranges, small).where("began IS NULL").select("record")
    crossed = ranges.where("inside OR leaves_open")
    if not crossed.isEmpty():  # only these ranges are read once more
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("range", "record"))), lambda p: p["record"]), "\n")
        pieces = _records_of(lines, crossed, small).where("began IS NOT NULL")
        records = records.unionAll(pieces.groupBy("began").agg(joined.alias("record")).select("record"))
    if line_end == "\r\n":
        records = records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    return records.where("record != ''")
