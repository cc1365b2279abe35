"""Two tokenizers' tokens of the same texts, aligned by the bytes they cover.

Both sides' tokens have byte positions.  A merge on positions gives each token the
other side's token that covers its first byte, and the two directions together
give all tokens that overlap.  Where tokens of both sides end at once, a group
ends: the smallest pieces of text that both cut out whole.  Every token of a group
is linked to all of the other side's in it.

How many documents link two ids tells which of a token's counterparts is the usual
one.  Each document passes on its distinct id pairs.  The most frequent pairs, of
which there is a fixed number, go to every task with their counts; the others join
by shuffle, so no frequent pair becomes a hot key.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ensure_checkpoint_dir, scratch_folder
from .text import whole_text
from .token_files import _ALPHABET

SPACE = "▁"
#: Bytes of text that are aligned together; a longer text is aligned alone.
GROUP_BYTES = 1 << 20
#: Chunks of text whose ids are remembered.
REMEMBERED = 300_000
#: Most id pairs that go to every task with their counts.
FREQUENT_PAIRS = 500_000

#: How the byte-level tokenizer cuts a text before it merges bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_AFTER_SPACE = re.compile(r" ( *[^ ]*)")


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE tokenizer."""
    byte_of = {chr(code): byte for byte, code in _ALPHABET.items()}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    names = dict(zip(vocabulary.values(), vocabulary))
    return [bytes(map(byte_of.__getitem__, names.get(i, ""))) for i in range(max(names) + 1)]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)]


def _gather(content: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``content`` that start at ``first`` and have ``sizes``, joined."""
    ends = np.cumsum(sizes)
    return content[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())]


class Stretches:
    """Arrays of numbers, stored one after another."""

    def __init__(self, arrays: list, dtype: type):
        self.sizes = np.fromiter(map(len, arrays), np.int64, len(arrays))
        self.content = np.fromiter(chain.from_iterable(arrays), dtype, self.sizes.sum())
        self.first = np.cumsum(self.sizes) - self.sizes

    def append(self, other: "Stretches") -> None:
        self.first = np.concatenate([self.first, other.first + len(self.content)])
        self.sizes = np.concatenate([self.sizes, other.sizes])
        self.content = np.concatenate([self.content, other.content])

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The arrays of these numbers, joined."""
        return _gather(self.content, self.first[numbers], self.sizes[numbers])


class Encoders:
    """Encodes texts with both tokenizers, each distinct chunk of a text once.

    Side A is a byte-level BPE tokenizer whose merges are in the order of their
    ids, side B a sentencepiece BPE model with byte pieces.  Neither has tokens
    that go on past the end of a word, so a text can be cut before every space
    that follows something else.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        tokens = byte_level_tokens(tokenizer_json)
        special = {t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(tokens) if i not in special})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = Stretches(tokens, np.uint8), Stretches(piece_tokens(self.pieces), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = Stretches([], np.int64), Stretches([], np.int64)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Parts of a space and ``text`` that are encoded alone, each without the first space."""
        if not text or SPACE in text:  # the pieces' sign for a space
            return [text] if text else []
        return _AFTER_SPACE.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")

    def _learn(self, chunks: list[str]) -> None:
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.ids[0].append(Stretches([self.byte_level.encode_ordinary(" " + chunk) for chunk in chunks], np.int64))
        space = [self.pieces.piece_to_id(SPACE)]
        self.ids[1].append(Stretches([ids or space for ids in self.pieces.encode(chunks, num_threads=1)], np.int64))

    def encode(self, texts: list[str]) -> tuple["Side", "Side"]:
        """Both sides' tokens of a space and each text; none where a side does not spell the text."""
        cut = [self._chunks(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([*set().union(*cut) - self.known.keys()])
        n_chunks = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, n_chunks.sum())
        content = [f" {text}".encode() if text else b"" for text in texts]
        expected, sizes = np.frombuffer(b"".join(content), np.uint8), np.array(list(map(len, content)))
        sides, wrong = [], np.zeros(len(texts), bool)
        for ids, spelled in zip(self.ids, self.bytes):
            side = Side(ids.joined(numbers), _sums(ids.sizes[numbers], n_chunks), spelled.sizes)
            sides.append(side)
            wrong |= _sums(spelled.sizes[side.ids], side.counts) != sizes
            if not wrong.any():
                differ = np.flatnonzero(spelled.joined(side.ids) != expected)
                wrong[np.searchsorted(np.cumsum(sizes), differ, "right")] = True
        if wrong.any():
            if len(texts) > 1:  # tell the others apart from texts of another length
                return tuple(map(Side.joined, zip(*(self.encode([text]) for text in texts))))
            return tuple(Side(side.ids[:0], np.zeros(1, np.int64), side.sizes) for side in sides)
        return tuple(sides)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of stretches of ``counts`` values each."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


class Side:
    """The tokens of one tokenizer in several texts, with the text each is from and its first byte."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        self.ids, self.counts, self.sizes = ids, counts, sizes
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.starts = np.cumsum(sizes[ids]) - sizes[ids]

    @classmethod
    def joined(cls, sides: tuple["Side", ...]) -> "Side":
        return cls(np.concatenate([s.ids for s in sides]), np.concatenate([s.counts for s in sides]), sides[0].sizes)

    def covering(self, other: "Side") -> tuple[np.ndarray, np.ndarray]:
        """For each token, the other side's token that covers its first byte, and whether that starts there too."""
        mine = pd.DataFrame({"text": self.text, "start": self.starts})
        theirs = pd.DataFrame({"text": other.text, "start": other.starts, "other_start": other.starts,
                               "other": np.arange(len(other.ids))})
        found = pd.merge_asof(mine, theirs, on="start", by="text")
        return found["other"].to_numpy(), (found["other_start"] == found["start"]).to_numpy()


class Alignment:
    """Groups and overlaps of two sides that cover the same bytes of each text."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        b_of_a, self.a_opens = a.covering(b)
        a_of_b, self.b_opens = b.covering(a)
        inside = np.flatnonzero(~self.b_opens)  # tokens that start together are paired already
        self.overlaps = (np.concatenate([np.arange(len(a.ids)), a_of_b[inside]]), np.concatenate([b_of_a, inside]))
        self.group_a, self.group_b = np.cumsum(self.a_opens) - 1, np.cumsum(self.b_opens) - 1
        self.groups = int(self.a_opens.sum())
        self.n_a, self.n_b = (np.bincount(g, minlength=self.groups) for g in (self.group_a, self.group_b))
        self.group_text = a.text[self.a_opens]

    def id_pairs(self, factor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair (a's id times ``factor`` plus b's) and number of links of all distinct pairs, in order.

        Where one side has a single token, all tokens of the group overlap.
        Other groups pair their distinct ids, each as often as both occur.
        """
        wide = (self.n_a > 1) & (self.n_b > 1)
        at_a, at_b = self.overlaps
        narrow = ~wide[self.group_a[at_a]]
        at_a, at_b = at_a[narrow], at_b[narrow]
        texts, pairs = [self.a.text[at_a]], [self.a.ids[at_a] * factor + self.b.ids[at_b]]
        times = [np.ones(len(at_a), np.int64)]
        distinct = []
        for side, group in ((self.a, self.group_a), (self.b, self.group_b)):
            inside = wide[group]
            keys, n = np.unique((group[inside] << 32) | side.ids[inside], return_counts=True)
            distinct.append((keys >> 32, keys & 0xFFFFFFFF, n))
        (group, ids, n), (other_group, other_ids, other_n) = distinct
        first, last = (np.searchsorted(other_group, group, way) for way in ("left", "right"))
        mine = np.repeat(np.arange(len(group)), last - first)
        theirs = np.arange(len(mine)) - np.repeat(np.cumsum(last - first) - last, last - first)
        texts.append(self.group_text[group[mine]])
        pairs.append(ids[mine] * factor + other_ids[theirs])
        times.append(n[mine] * other_n[theirs])
        keys, which = np.unique((np.concatenate(texts) << 32) | np.concatenate(pairs), return_inverse=True)
        links = np.zeros(len(keys), np.int64)
        np.add.at(links, which, np.concatenate(times))
        return keys >> 32, keys & 0xFFFFFFFF, links

    def spelled(self, names_a: list[str], names_b: list[str]) -> list[str]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``; each name list has ids before a comma, then those that end a side."""
        order = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        ends_a, ends_b = (np.append(opens[1:], True)[:len(opens)] for opens in (self.a_opens, self.b_opens))
        earlier_b, upto_a = np.cumsum(self.n_b) - self.n_b, np.cumsum(self.n_a)
        order[np.arange(len(self.a.ids)) + earlier_b[self.group_a]] = self.a.ids + ends_a * (len(names_a) // 2)
        order[np.arange(len(self.b.ids)) + upto_a[self.group_b]] = len(names_a) + self.b.ids + ends_b * (len(names_b) // 2)
        names, at, texts = [*names_a, *names_b], 0, []
        for size in (self.a.counts + self.b.counts).tolist():
            texts.append("".join(map(names.__getitem__, order[at:at + size].tolist()))[:-1])
            at += size
        return texts


def _names(n: int, end: str) -> list[str]:
    return [f"{i}," for i in range(n)] + [f"{i}{end}" for i in range(n)]


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """The aligned tokens of every text: side A by a byte-level BPE tokenizer, side B by a sentencepiece model.

    ``docs`` has doc_id and text; the arguments are the contents of the
    tokenizers' files.  Both sides read a space before the text, and special
    tokens in it are plain text.  Returns doc_id, n_a, n_b, n_groups, n_links,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), and the distinct linked ``pairs``
    (A's id times B's vocabulary size plus B's id) with their ``times``.  NULL
    and empty texts, and those that a tokenizer does not spell byte by byte,
    have no tokens.  Texts are aligned whole, however long; rows that repeat a
    doc_id are aligned alike, and other columns are ignored.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
              "n_links bigint, groups string, pairs array<bigint>, times array<bigint>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(tokenizer_json, model)
        size_a, size_b = (len(side.sizes) for side in encoders.bytes)
        names = _names(size_a, "|"), _names(size_b, ";")

        def aligned(doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            (a, b), n = encoders.encode(texts), len(texts)
            found = Alignment(a, b)
            text, pairs, times = found.id_pairs(size_b)
            offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
            per_text = lambda x: np.bincount(found.group_text, x, n).astype(np.int64)
            columns = [doc_ids, a.counts, b.counts, per_text(None), per_text(found.n_a * found.n_b),
                       found.spelled(*names), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, times))]
            return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns],
                                              ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

        for batch in batches:
            group, first, size = [], 0, 0
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                if group and size + len(text) > GROUP_BYTES:
                    yield aligned(batch["doc_id"][first:row], group)
                    group, first, size = [], row, 0
                group.append(text)
                size += len(text)
            if group:
                yield aligned(batch["doc_id"][first:], group)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(align, schema)


def _frequent(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, in order, and the documents of each; FREQUENT_PAIRS at most."""
    sizes = pairs.groupBy(F.floor(F.log2("docs")).alias("log")).count().orderBy(F.desc("log")).collect()
    total, least = 0, None
    for size in sizes:
        total += size["count"]
        if total > FREQUENT_PAIRS:
            break
        least = 2 ** size["log"]
    listed = pairs.where(F.col("docs") >= least).orderBy("pair").toPandas() if least else pd.DataFrame({"pair": [], "docs": []})
    return listed["pair"].to_numpy(np.int64), listed["docs"].to_numpy(np.int64)


def weigh_links(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """Replace ``pairs`` and ``times`` of aligned texts by how usual their links are.

    A pair counts as often as rows hold it.  ``n_best`` is the number of links
    whose count is the highest of their A id, ties included, and ``count_sum``
    the sum of the counts of all links.  ``vocabulary`` is the size of side B's.
    ``aligned`` is read twice, so it should be a written table.
    """
    spark = aligned.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    # One row per id of side A's vocabulary at most.
    highest = pairs.groupBy(F.expr(f"pair div {vocabulary}").alias("a")).agg(F.max("docs").alias("most")).toPandas()
    most = np.zeros(int(highest["a"].max()) + 1 if len(highest) else 1, np.int64)
    most[highest["a"].to_numpy(np.int64)] = highest["most"]
    sent = spark.sparkContext.broadcast((*_frequent(pairs), most))

    @F.arrow_udf("n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: bigint>>")
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        listed, docs, most = sent.value
        sizes = pairs.value_lengths().to_numpy(zero_copy_only=False)
        pair, n = (x.flatten().to_numpy(zero_copy_only=False) for x in (pairs, times))
        place = np.minimum(np.searchsorted(listed, pair), max(len(listed) - 1, 0))
        known = listed[place] == pair if len(listed) else np.zeros(len(pair), bool)
        count = np.where(known, docs[place] if len(listed) else 0, 0)
        ends = np.cumsum(sizes)
        per_row = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])])
        best = known & (count == most[pair // vocabulary])
        rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(n[~known])], ["pair", "times"])
        offsets = np.concatenate([[0], np.cumsum(per_row(~known))])
        return pa.StructArray.from_arrays(
            [pa.array(per_row(n * best)), pa.array(per_row(n * count)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)], ["n_best", "count_sum", "rare"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = aligned.select(*kept, weigh("pairs", "times").alias("w")).select(
        F.monotonically_increasing_id().alias("row"), *kept, "w.*").checkpoint()
    highest = F.broadcast(spark.createDataFrame(pd.DataFrame({"a": np.arange(len(most)), "most": most})))
    rare = (rows.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(pairs, "pair")
            .withColumn("a", F.expr(f"pair div {vocabulary}")).join(highest, "a").groupBy("row")
            .agg(F.sum(F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("docs")).alias("more_sum")))
    return rows.join(rare, "row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def align_and_weigh(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Aligned tokens of every text with the weights of their links and a checksum of the groups.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and
    groups_sha256 ('' for a text without tokens); see ``align_tokens`` and
    ``weigh_links``.  The alignment is written once, to the shared scratch folder.
    """
    written = f"{scratch_folder(docs.sparkSession, 'token-alignment')}/aligned"
    checksum = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (align_tokens(docs, tokenizer_json, model).withColumn("groups_sha256", checksum).drop("groups").write.parquet(written))
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    return weigh_links(docs.sparkSession.read.parquet(written), vocabulary).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
