"""Likelihood of documents under a unigram model of subwords, over all segmentations.

The pieces come from an existing subword vocabulary; their probabilities are
estimated from the training documents.  A word can be cut into pieces in many
ways, and its probability is the sum over all of them, by forward recursion in
log space.  Pieces never cross white space, so a text's probability is the
product over its words and one end token, and each distinct word needs the
recursion only once.

Word counts and word scores are tables that grow with the corpus.  The most
frequent words, of which there is a fixed number, go to every task; the others
join by shuffle, so no frequent word becomes a hot key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .text import whole_text

SPACE = "▁"
END_PIECE = "</s>"
#: Most words that go to every task with their scores.
FREQUENT_WORDS = 200_000
#: Distinct words a task counts before it passes the counts on.
COUNTED_WORDS = 300_000


def tokens(text: str) -> list[bytes]:
    """The words of ``text``, with A to Z in lower case."""
    return text.encode().lower().split()


class Pieces:
    """The pieces of a sentencepiece model and their log10 probabilities."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.longest = max(map(len, self.names))

    def __reduce__(self):
        return Pieces, (self.model,)

    def log_probabilities(self, counts: dict[int, int]) -> dict[str, float]:
        """From counts by piece number; every piece counts once more."""
        total = sum(counts.values()) + len(self.names)
        return {name: math.log10((counts.get(i, 0) + 1) / total) for i, name in enumerate(self.names)}

    def log_likelihood(self, word: str, scores: dict[str, float]) -> float:
        """log10 of the summed probability of all segmentations of ``word``.

        A character that is no piece is spelled by the pieces of its bytes.
        """
        text = SPACE + word
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                score = scores.get(text[start:end])
                if score is not None:
                    ways.append(forward[start] + score)
            if text[end - 1] not in scores:
                ways.append(forward[end - 1] + sum(scores[f"<0x{b:02X}>"] for b in text[end - 1].encode()))
            best = max(ways)
            forward.append(best + math.log10(sum(10 ** (w - best) for w in ways)) if len(ways) > 1 else best)
        return forward[-1]


def _word_counts(docs: DataFrame) -> DataFrame:
    """Per distinct word: occurrences ``n`` in all texts and ``c`` in those for training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words = [*(everywhere := counts[0] + counts[1])]
            columns = {"word": pa.array(words, pa.binary()), "n": pa.array([everywhere[w] for w in words], pa.int64()),
                       "c": pa.array([counts[0][w] for w in words], pa.int64())}
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_pydict(columns)

        counts = (Counter(), Counter())
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                counts[held_out].update(tokens(text.as_py()))
                if len(counts[0]) + len(counts[1]) >= COUNTED_WORDS:
                    yield flush()
        yield flush()

    return (docs.select("text", "held_out").mapInArrow(count, "word binary, n bigint, c bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def _piece_counts(words: DataFrame, pieces: Pieces) -> dict[int, int]:
    """How often each piece occurs in the training words as the vocabulary's own tokenizer cuts them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.names), np.int64)
        for batch in batches:
            cut = pieces.processor.encode([w.decode() for w in batch["word"].to_pylist()], num_threads=1)
            times = np.repeat(batch["c"].to_numpy(), [len(ids) for ids in cut])
            np.add.at(total, np.fromiter((i for ids in cut for i in ids), np.int64, len(times)), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used), "times": pa.array(total[used])})

    counted = words.where("c > 0").select("word", "c").mapInArrow(count, "piece bigint, times bigint")
    # One row per piece of the vocabulary at most.
    return {r.piece: r.times for r in counted.groupBy("piece").agg(F.sum("times").alias("times")).collect()}


def _scored_words(words: DataFrame, pieces: Pieces, scores: dict[str, float]) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces.log_likelihood(w.decode(), scores) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["word", "n", "c", "score"])

    return words.mapInArrow(score, "word binary, n bigint, c bigint, score double")


def _frequent(words: DataFrame) -> dict[bytes, tuple[int, float]]:
    """Training count and score of the most frequent words, FREQUENT_WORDS at most."""
    sizes = words.groupBy(F.floor(F.log2("n")).alias("log")).count().orderBy(F.desc("log")).collect()
    total, least = 0, None
    for size in sizes:
        total += size["count"]
        if total > FREQUENT_WORDS:
            break
        least = 2 ** size["log"]
    if least is None:
        return {}
    return {bytes(r.word): (r.c, r.score) for r in words.where(F.col("n") >= least).select("word", "c", "score").collect()}


def score_documents(docs: DataFrame, model: bytes, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text under the subword model and a word model.

    ``model`` is the content of a sentencepiece model file with byte pieces.
    Both models learn from the rows where ``held_out`` is false.  Returns per
    row: doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, base_score (words with add-one counts)
    and score.  A NULL text is empty, a NULL ``held_out`` counts as false, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = Pieces(model)
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), whole_text().alias("text"))
    counts = _word_counts(texts).checkpoint()
    ends = texts.where(~F.col("held_out")).count()
    piece_counts = _piece_counts(counts, pieces)
    scores = pieces.log_probabilities(piece_counts | {pieces.names.index(END_PIECE): ends})
    words = _scored_words(counts, pieces, scores).checkpoint()
    learned = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    train_tokens, distinct = learned.n + ends, learned.v + (ends > 0)
    mass = math.log10(train_tokens + distinct + 1)
    frequent = spark.sparkContext.broadcast(_frequent(words))

    @F.pandas_udf("n_tokens bigint, n_known bigint, base double, score double, rare array<binary>")
    def known_part(texts: pd.Series) -> pd.DataFrame:
        table, rows = frequent.value, []
        for text in texts:
            found = tokens(text)
            hits = [table[w] for w in found if w in table]
            c = np.array([h[0] for h in hits], np.float64)
            rows.append((len(found) + 1, int((c > 0).sum()), float(np.log10(c + 1).sum()), math.fsum(h[1] for h in hits),
                         [w for w in found if w not in table] if len(hits) < len(found) else []))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    rows = (texts.select("doc_id", "held_out", known_part("text").alias("k"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "k.*").checkpoint())
    rare = (rows.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.count_if(F.col("c") > 0).alias("more_known"), F.sum(F.log10(F.col("c") + 1)).alias("more_base"),
                 F.sum("score").alias("more_score")))
    more = lambda name: F.coalesce(f"more_{name}", F.lit(0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + more("known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more("base") + math.log10(ends + 1) - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("score") + more("score") + scores[END_PIECE]).alias("score"))
