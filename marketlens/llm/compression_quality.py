"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text is compressed with both, in pieces so that a long text can't
learn from itself; the difference of the sizes, divided by the larger, is its
one feature.  A logistic curve fitted on other labelled texts turns it into the
probability that the text is good.

The fit uses a bounded number of labelled texts, whole, on the driver.  Scoring reads
every text whole, row by row, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .text import whole_text

#: Labelled documents per class in the sample.
EXAMPLES = 2000
#: Every so manieth example fits the curve, the others the dictionaries.
CURVE_SHARE = 3
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 1024
LEVEL = 3


class Model(NamedTuple):
    """Dictionary contents for good and bad text, and the logistic curve."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; the texts themselves where they are too few to train one."""
    pieces = [p for text in texts for p in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)


def size_differences(texts: list[str], model: Model) -> np.ndarray:
    """From -1 to 1 per text: how much smaller the good dictionary makes it; 0 for an empty text."""

    def sizes(dictionary: bytes) -> np.ndarray:
        data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)
        return np.array([sum(len(packer.compress(p)) for p in _pieces(text)) for text in texts], float)

    good, bad = sizes(model.good), sizes(model.bad)
    return (bad - good) / np.maximum(np.maximum(good, bad), 1)


def _curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression, slightly held towards zero."""
    rows, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        gradient = rows.T @ (weight * (y - p)) - 1e-3 * beta
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    Takes up to ``examples`` labelled documents per class with their whole texts,
    spread by a hash of doc_id; the bound also holds where rows repeat a doc_id.
    The curve keeps the true shares of the classes.  Without labels every text
    scores one half.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    total = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    spread = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == k).orderBy(spread, "doc_id").limit(examples) for k in (0, 1)]
    rows = docs.select("doc_id", whole_text().alias("example")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").checkpoint()
    of = {k: [r.example for r in rows.where(F.col("quality") == k).orderBy(spread, "doc_id", "example").limit(examples).collect()]
          for k in (0, 1)}
    model = Model(*[_dictionary([t for i, t in enumerate(of[k]) if i % CURVE_SHARE]) for k in (1, 0)])
    curve = [(t, k, total[k] / len(of[k])) for k in (0, 1) for t in of[k][::CURVE_SHARE]]
    if not curve:
        return model
    texts, y, weight = zip(*curve)
    weight = np.array(weight) * len(weight) / sum(weight)
    return model._replace(**dict(zip(("intercept", "slope"), _curve(size_differences(list(texts), model), np.array(y), weight))))


def quality_score(text: Column, model: Model) -> Column:
    """The probability that ``text`` is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = size_differences(texts.tolist(), model)
        return pd.Series(1 / (1 + np.exp(-(model.intercept + model.slope * x))))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and ``predicted`` (1 from ``threshold`` on).

    ``held_out`` is a condition on doc_id; labels where it holds are not used.
    NULL texts score as empty ones, and other columns are ignored.
    """
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
