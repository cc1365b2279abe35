"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a condition over text measures that marks a bad document.
``rule_order`` runs each rule alone on a sample of the documents and puts
first the rules that reject most per second; ``first_failure`` then chains
them in one CASE expression, so the costly rules run only on what the cheap
ones let through.  The order changes the speed, never the verdict: a document
is kept when no rule marks it.

Everything is a built-in Spark expression over one row: no shuffle, and
memory is bounded by the longest single text.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import count_matches, whole_text, words

Measures = Mapping[str, Column]

#: Words in a window; a window that occurs twice in a text marks its words as repeated.
WINDOW = 8

#: Rules that mark a bad document, each over the measures of ``measure``.
RULES: dict[str, Callable[[Measures], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "same_words": lambda m: 100 * m["n_same_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "capitals": lambda m: 10 * m["n_capitals"] > 4 * m["word_chars"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],  # a repeated heading is no fault
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
}

#: The rules that decide ``base_failed``.
BASE_RULES = ("few_words", "repeated_words")

#: The measures that ``judge`` returns for every text, whatever the verdict.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Shorter run times of a rule, in seconds, can't be told from noise.
SHORTEST = 0.005


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(word_list: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice.

    Windows are compared by a 64-bit hash built from their words' hashes.  Only
    a text with an equal pair sorts its windows to find where they are.
    """

    def paired(h: Column, apart: int) -> Column:
        return _bound(h, lambda a: F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + apart))))

    def windows(h: Column) -> Column:
        # Hashes of two, four, then eight words; the last ones reach past the end and go.
        eights = paired(paired(paired(h, 1), 2), 4)
        return F.when(F.size(h) >= WINDOW, F.slice(eights, 1, F.size(h) - (WINDOW - 1))).otherwise(
            F.array().cast("array<bigint>"))

    def starts_of_repeats(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return _bound(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: (e["x"] == F.get(s, k - 1)["x"]) | (e["x"] == F.get(s, k + 1)["x"])),
            lambda e: e["i"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))).cast("bigint"))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    return _bound(F.transform(word_list, lambda w: F.xxhash64(w)), lambda h: _bound(
        windows(h),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint"))
        .otherwise(_bound(starts_of_repeats(w), covered))))


def measure(text: Column, word_list: Column | None = None) -> dict[str, Column]:
    """The text measures that rules use, as expressions over one row.

    ``word_list`` may name a column that already holds the words of ``text``.
    """
    word_list = words(text) if word_list is None else word_list
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(word_list).cast("bigint"),
        "word_chars": F.length(F.array_join(word_list, "")).cast("bigint"),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_window_words(word_list),
        # Words equal to the one before; a few in a row fill no window twice.
        "n_same_words": _bound(word_list, lambda x: F.size(F.filter(x, lambda w, i: w == F.get(x, i - 1)))).cast("bigint"),
    }


def rule_order(docs: DataFrame, rules: Mapping[str, Callable[[Measures], Column]] = RULES,
               sample_rows: int = 1000, seed: int = 7) -> list[str]:
    """Rule names by rejected share per second of run time, highest first.

    Each rule runs alone over a random sample of about ``sample_rows`` texts,
    three times; the shortest time counts, less that of a job that only reads the
    sample.  An empty table keeps the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(whole_text().alias("text")).sample(min(1.0, sample_rows / total), seed).persist()
    try:
        sample.count()

        def run(marked: Column) -> tuple[float, float]:
            """The share of texts marked and the seconds that it takes to find it."""
            share, seconds = sample.agg(F.avg(marked.cast("double"))), []
            for _ in range(3):
                began = time.monotonic()
                found = share.first()[0] or 0.0
                seconds.append(time.monotonic() - began)
            return found, min(seconds)

        _, overhead = run(F.col("text").isNull())
        gain = {}
        for name, rule in rules.items():
            share, seconds = run(rule(measure(F.col("text"))))
            gain[name] = share / max(seconds - overhead, SHORTEST)
        return sorted(rules, key=gain.get, reverse=True)
    finally:
        sample.unpersist()


def first_failure(measures: Measures, order: list[str],
                  rules: Mapping[str, Callable[[Measures], Column]] = RULES) -> Column:
    """The name of the first rule in ``order`` that marks the row, else NULL."""
    cascade = F.lit(None).cast("string")
    for name in reversed(order):
        cascade = F.when(rules[name](measures), F.lit(name)).otherwise(cascade)
    return cascade


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule marks, with all their columns.

    A NULL text counts as empty and goes, as it has too few words; NULLs in
    other columns, repeated rows and further columns pass through unchanged.
    """
    order, text = rule_order(docs), whole_text()
    # All rules share one list of words; as a column of its own it would be copied into each rule.
    failure = _bound(words(text), lambda found: first_failure(measure(text, found), order))
    return docs.where(failure.isNull())


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the text measures, ``base_failed`` and ``kept``.

    ``base_failed`` is the verdict of the base rules alone and ``kept`` that of
    the whole cascade.  A NULL text counts as empty; every row gives one row.
    """
    order = rule_order(docs)
    split = docs.select("doc_id", whole_text().alias("text")).withColumn("words", words(F.col("text")))
    measures = measure(F.col("text"), F.col("words"))
    reported = split.select("*", *[measures[name].alias(name) for name in REPORTED])
    # The other measures stand inside the cascade and are worked out only for texts that reach their rule.
    measures |= {name: F.col(name) for name in REPORTED}
    return reported.select(
        "doc_id", *REPORTED,
        first_failure(measures, list(BASE_RULES)).isNotNull().alias("base_failed"),
        first_failure(measures, order).isNull().alias("kept"))
