"""Near duplicates: a Jaccard join of documents on their word n-grams.

1. ``_sketch`` turns each text into its set of n-grams and MinHash bands.  The
   table is written once, so later steps read only the columns they need.
2. Documents with equal sets form one class, which goes on as a single node.
3. Nodes that share a band hash meet in a bucket.  Buckets with the same members
   count once.  A large bucket is cut into blocks, and each pair of blocks is a
   group of its own, so no task holds more than two blocks.
4. Each group compares its members' full sets and returns one row per member:
   its number of links and the smallest member it is connected to.  Pairs are
   never rows.  A pair that meets in several buckets counts in its first band.
5. ``components`` joins those rows to the final classes.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import ensure_checkpoint_dir, scratch_folder
from .text import listed_rows, text_hash, whole_text

NGRAM = 5
SIMILARITY = 0.8
#: Chance that a pair at exactly ``SIMILARITY`` shares a band.
RECALL = 0.9999
MAX_BANDS = 24
#: Most members of a block; two blocks are compared at a time.
BLOCK = 500
#: Narrow rows of bucket members that are broadcast rather than shuffled.
BROADCAST_ROWS = 2_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL,
                 max_bands: int = MAX_BANDS) -> tuple[int, int]:
    """(bands, rows): the most rows per band that reach ``recall`` within ``max_bands`` bands.

    More rows let fewer dissimilar pairs meet.
    """
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands > max_bands:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_bands} bands can't reach a recall of {recall}")
    return best


def ngram_set(text: str, n: int = NGRAM) -> np.ndarray:
    """The sorted 32-bit hashes of the n-grams of words; a shorter text is one n-gram."""
    words = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint64)
    if not len(words):
        return np.empty(0, np.uint32)
    n = min(n, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ words[i:len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def band_hashes(items: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` minima under random linear maps."""
    rng = np.random.default_rng(11)
    factor = rng.integers(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 62, bands * rows, dtype=np.uint64)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):  # keeps a long text's table small
        part = items[at:at + 4096].astype(np.uint64)
        np.minimum(least, (factor[:, None] * part + shift[:, None]).min(axis=1), out=least)
    minima = (least >> np.uint64(20)).reshape(bands, rows)
    mixed = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        mixed = (mixed ^ minima[:, row]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _sketch(n: int, bands: int, rows: int):
    @F.pandas_udf("digest binary, bands array<bigint>, items array<int>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [ngram_set(text, n) for text in texts]
        return pd.DataFrame({
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "bands": [band_hashes(s, bands, rows) for s in sets],
            "items": [s.view(np.int32) for s in sets],
        })

    return sketch


def shared_items(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many items each two of ``sets`` share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column = np.cumsum(common) - 1
    owner, item = owner[common[item]], column[item[common[item]]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = min(4096, max(1, int(common.sum())))
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(item, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], item[a:b] - low] = 1
        shared += table @ table.T
    return shared.astype(np.float64)


def _linker(similarity: float):
    def link(group: pa.Table) -> pa.Table:
        """One row per member with links: node, hub (its connected part of the group), links."""
        node, block, copies = (group[c].to_numpy() for c in ("node", "block", "copies"))
        own, other, band = (group[c][0].as_py() for c in ("own", "other", "band"))
        sets = group["items"].to_numpy()
        size = np.array([len(s) for s in sets])
        shared = shared_items(sets)
        similar = shared >= similarity * (size[:, None] + size - shared) - 1e-9
        if own != other:
            similar &= block[:, None] != block
        a, b = np.nonzero(np.triu(similar, 1))
        bands = np.stack(group["bands"].to_numpy())
        first = np.concatenate([(bands[a[i:i + 65536]] == bands[b[i:i + 65536]]).argmax(axis=1)
                                for i in range(0, len(a), 65536)] or [np.empty(0, int)])
        a, b = a[first == band], b[first == band]
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        hub, before = node.copy(), None
        while before is None or (hub != before).any():
            before = hub.copy()
            np.minimum.at(hub, a, before[b])
            np.minimum.at(hub, b, before[a])
        linked = links > 0
        return pa.table({"node": node[linked], "hub": hub[linked], "links": links[linked]})

    return link


def components(edges: DataFrame) -> DataFrame:
    """Node and ``label`` (the smallest node connected to it) for edges (node, hub) between nodes.

    Every round takes the smallest label among neighbours and then the label of
    that label, so long chains shorten fast.  Rounds end when nothing changes.
    """
    both = edges.select("node", "hub").union(edges.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("hub").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "hub"), "hub")
                .groupBy("node").agg(F.min("label").alias("near")))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        moved = (labels.join(near, "node").join(up, "label")
                 .select("node", F.least("label", "near", "up").alias("new"), "label")).checkpoint()
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            return labels


def _classes(docs: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, row, ``label`` of its class and ``links``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    bands, rows = choose_bands(similarity, recall)
    path = f"{scratch_folder(spark, 'near-duplicates')}/sketches"
    text = whole_text()
    (docs.select("doc_id", text_hash().alias("text_hash"), _sketch(n, bands, rows)(text).alias("s"))
     .select("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), "s.*").write.parquet(path))
    sketches = spark.read.parquet(path)

    nodes = sketches.groupBy("digest").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    banded = (sketches.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
              .select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "hash")))
    buckets = (banded.groupBy("band", "hash")
               .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("x"),
                    F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
               .where("members > 1").groupBy("members", "x", "y")
               .agg(F.min(F.struct("band", "hash")).alias("b")).select("b.*", "members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    places = (banded.join(buckets, ["band", "hash"]).withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).checkpoint())
    sets = sketches.select(F.col("row").alias("node"), "bands", "items")
    met = (sets.join(broadcast_if_small(places, BROADCAST_ROWS), "node")
           .join(nodes.select("node", "copies"), "node")
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("own", F.least("block", "with")).withColumn("other", F.greatest("block", "with")))
    linked = (met.select("band", "hash", "own", "other", "node", "block", "copies", "bands", "items")
              .groupBy("band", "hash", "own", "other")
              .applyInArrow(_linker(similarity), "node bigint, hub bigint, links bigint").checkpoint())

    found = (nodes.join(components(linked), "node", "left")
             .join(linked.groupBy("node").agg(F.sum("links").alias("others")), "node", "left")
             .select("digest", F.coalesce("label", "node").alias("label"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return sketches.select("doc_id", "text_hash", "row", "digest").join(found, "digest")


def near_duplicates(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """Per row of ``docs``: doc_id, ``class_id`` and ``links``.

    ``links`` counts the other rows whose n-gram sets have at least this Jaccard
    similarity; rows connected by links share the class, named by its smallest
    doc_id.  Texts without words (or NULL) equal each other.  Repeated rows count
    as copies, rows without doc_id take part, and other columns are ignored.
    """
    rows = _classes(docs, n, similarity, recall).checkpoint()
    names = rows.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "label").select("doc_id", "class_id", "links")


def keep_one_of_each(docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY,
                     recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` with one document of each class: that with the smallest doc_id.

    Rows that repeat both doc_id and text stay or go together.
    """
    rows = _classes(docs, n, similarity, recall).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = rows.groupBy("label").agg(F.min(order).alias("k")).select("k.doc_id", "k.text_hash")
    return listed_rows(docs, kept, "left_semi")
