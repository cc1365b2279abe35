"""Documents as token ids in binary files, in ascending doc_id order.

The documents are range-partitioned and sorted by doc_id; every partition
becomes one or more files of limited size, committed by Spark's own writer.  A
file is a row of segments of little-endian 64-bit words::

    documents, ids, blocks, words | doc_id ... | ids per document ... |
    words per block ... | Simple-8b words ... | END

so each segment, and each block in it, can be read alone.  ``NO_ID`` stands for
a NULL doc_id.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.joins import broadcast_if_small
from ..session import ensure_checkpoint_dir
from . import simple8b
from .text import whole_text

END = "\nS8BEND\n"
NO_ID = -(1 << 63)
#: A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 20
#: Segments in a file: 0.3 GB at most, unless single documents are longer than a segment.
FILE_SEGMENTS = 32
#: Chunks of text whose ids are remembered; as many again may be kept from before.
REMEMBERED = 450_000

_SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")
_SPLIT = re.compile(r" (?=\S)")
#: What the tokenizer cuts inside a chunk: marks after a word, and a single line break.
_WORD_AND_MARKS = re.compile(r"(\w+)([^\w\s]+)")
_TWO_LINES = re.compile(r"(.*\S)\n(\S.*)", re.DOTALL)
#: The byte-level alphabet: printable bytes stand for themselves, the others for what follows 255.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: b if b in _PRINTABLE else 256 + sum(c not in _PRINTABLE for c in range(b)) for b in range(256)}


class _Chunks(dict):
    """The ids, as bytes, of ``lead`` and a chunk of text, worked out when first asked for.

    When too many are known, those not asked for since the last time are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, bare: "_Chunks | None" = None):
        super().__init__()
        self.tokenizer, self.lead, self.bare, self.older = tokenizer, lead, self if bare is None else bare, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk) or self._encode(chunk)
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()
        self[chunk] = ids
        return ids

    def _encode(self, chunk: str) -> bytes:
        if chunk.isalpha():  # one word, so no need to look for more
            spelled = (self.lead + chunk).encode().decode("latin-1").translate(_ALPHABET)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if (parts := _WORD_AND_MARKS.fullmatch(chunk)) and parts[1].isalpha():
            return self[parts[1]] + self.bare[parts[2]]
        if parts := _TWO_LINES.fullmatch(chunk):
            return self[parts[1]] + self.bare["\n"] + self.bare[parts[2]]
        return self.whole(self.lead + chunk)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class ByteLevelEncoder:
    """Encodes texts as a byte-level BPE ``Tokenizer`` does, remembering the ids of words.

    Such a tokenizer never joins a space and the word after it to what stands
    before them, so the text can be cut there and most chunks are known.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = False
        self.first = _Chunks(self.tokenizer, "")
        self.spaced = _Chunks(self.tokenizer, " ", self.first)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if not text:
            return b""
        if "<|" in text:  # may hold a special token, which could span a cut
            return self.first.whole(text)
        first, *rest = _SPLIT.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest)) if first else b"".join(
            map(self.spaced.__getitem__, rest))


def _segment(doc_ids: list, parts: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(parts), "<u4").astype(np.uint64)
    words, per_block = simple8b.encode(ids)
    head = [len(parts), len(ids), len(per_block), len(words)]
    named = [NO_ID if doc is None else doc for doc in doc_ids]
    sizes = [len(p) // 4 for p in parts]
    return np.concatenate([np.array(x, "<i8") for x in (head, named, sizes, per_block)]).tobytes() + words.astype("<u8").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                 segment_ids: int = SEGMENT_IDS, file_segments: int = FILE_SEGMENTS) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text), each ended by ``end_id``, under ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.  A
    NULL text is empty, a NULL doc_id sorts first, rows that repeat a doc_id
    follow each other in the order of their texts, and other columns are ignored.
    A segment ends once it holds ``segment_ids`` ids, a file with ``file_segments``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, parts, size = ByteLevelEncoder(tokenizer_json), [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc)
                parts.append(encoder.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= segment_ids:
                    yield pa.RecordBatch.from_pydict({"segment": pa.array([_segment(doc_ids, parts)], pa.binary())})
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield pa.RecordBatch.from_pydict({"segment": pa.array([_segment(doc_ids, parts)], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", END).option("maxRecordsPerFile", file_segments).text(path))


def read_segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """doc_ids, ids per document and all ids of each segment of a file."""
    at = 0
    while at < len(content):
        documents, ids, blocks, words = np.frombuffer(content, "<i8", 4, at).tolist()
        head = np.frombuffer(content, "<i8", 2 * documents + blocks, at + 32)
        packed = np.frombuffer(content, "<u8", words, at + 32 + head.nbytes)
        yield head[:documents], head[documents:2 * documents], simple8b.decode(packed)
        at += 32 + head.nbytes + packed.nbytes + len(END)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files under ``path``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ids_crc32 is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    ensure_checkpoint_dir(spark)
    schema = "file string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def documents(content: bytes) -> Iterable[tuple]:
        start = 0
        for doc_ids, sizes, ids in read_segments(content):
            ids, at = ids.astype("<u4"), 0
            for doc, size in zip(doc_ids.tolist(), sizes.tolist()):
                yield None if doc == NO_ID else doc, start, size, zlib.crc32(ids[at:at + size])
                at, start = at + size, start + size

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = pd.DataFrame(documents(content), columns=["doc_id", "start", "n_tokens", "ids_crc32"], dtype="Int64")
                rows.insert(0, "file", file)
                yield rows

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInPandas(read, schema).checkpoint()
    # Names hold the number of the partition and that of the file in it.  One row per file.
    number = [F.regexp_extract("file", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("bigint") for i in (1, 2)]
    in_order = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(in_order), F.lit(0)).alias("before"))
    return rows.join(broadcast_if_small(before, 1_000_000), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
