"""Secrets in texts, found by one deterministic automaton for all rules.

``Automaton`` turns the rules' regular expressions into one NFA, makes it
deterministic by subset construction, merges equal states and keeps flat
transition arrays over classes of bytes that no rule tells apart.  A text is
then read once, byte by byte, whatever the number of rules.  That pass finds
where matches end; a small automaton of the reversed rule, run backwards from
there, finds the leftmost start.

Matches of a rule are leftmost, longest and do not overlap, as with
``re.finditer`` for rules that end in a fixed string or a repeated class.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from re import _constants as op
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import whole_text


class Rule(NamedTuple):
    """A kind of secret: its ASCII pattern and the least length of one of its groups.

    State a least length here rather than as ``{n,}`` after a fixed start: the
    automaton would need a state for every set of counts that can be under way.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Kinds that ``digest`` counts one by one.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


class _Nfa:
    """States with free moves (``free``) and moves on a set of bytes (``moves``)."""

    def __init__(self, backwards: bool):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.backwards = backwards

    def state(self, *before: int) -> int:
        self.free.append([])
        self.moves.append([])
        for s in before:
            self.free[s].append(len(self.free) - 1)
        return len(self.free) - 1

    def add(self, items: Iterable, at: int, fold: bool = False) -> int:
        """Append parsed regex ``items`` after state ``at``; returns the end state."""
        for kind, arg in (reversed(list(items)) if self.backwards else items):
            if kind is op.LITERAL:
                at = self._on(self._bytes([(kind, arg)], fold), at)
            elif kind is op.IN:
                at = self._on(self._bytes(arg, fold), at)
            elif kind is op.BRANCH:
                at = self.state(*[self.add(branch, self.state(at), fold) for branch in arg[1]])
            elif kind is op.SUBPATTERN:
                at = self.add(arg[3], at, fold or bool(arg[1] & re.IGNORECASE))
            elif kind is op.MAX_REPEAT:
                low, high, body = arg
                for _ in range(low):
                    at = self.add(body, at, fold)
                if high is op.MAXREPEAT:
                    loop = self.state(at)
                    self.free[self.add(body, loop, fold)].append(loop)
                    at = self.state(loop)
                else:
                    ends = [at]
                    for _ in range(high - low):
                        ends.append(self.add(body, ends[-1], fold))
                    at = self.state(*ends)
            else:
                raise ValueError(f"rules can't use {kind}")
        return at

    def _on(self, chars: frozenset, at: int) -> int:
        to = self.state()
        self.moves[at].append((chars, to))
        return to

    @staticmethod
    def _bytes(items: Iterable, fold: bool) -> frozenset:
        chars: set[int] = set()
        for kind, arg in items:
            if kind is op.RANGE:
                chars.update(range(arg[0], arg[1] + 1))
            elif kind is op.LITERAL:
                chars.add(arg)
            else:
                raise ValueError(f"rules can't use {kind} in a class")
        if fold:
            chars |= {ord(c) for x in chars for c in (chr(x).lower(), chr(x).upper())}
        if max(chars) > 127:
            raise ValueError("rules match ASCII text only")
        return frozenset(chars)

    def closure(self, states: Iterable[int]) -> frozenset:
        found, left = set(), list(states)
        while left:
            s = left.pop()
            if s not in found:
                found.add(s)
                left += self.free[s]
        return frozenset(found)


class Automaton:
    """Transition arrays for patterns: from state ``s``, byte class ``c`` leads to ``steps[s + c]``.

    States are numbered in steps of the number of classes.  Those from
    ``accepting`` on end a match, of the patterns in ``ends[state]``.  A
    searching automaton lets a match start anywhere; others start at the first byte.
    """

    def __init__(self, patterns: Iterable[str], searching: bool = True, backwards: bool = False):
        nfa = _Nfa(backwards)
        starts, final = [], {}
        for i, pattern in enumerate(patterns):
            starts.append(nfa.state())
            final[nfa.add(regex_parser.parse(pattern), starts[-1])] = i
        sets = {chars for moves in nfa.moves for chars, _ in moves}
        alike: dict[tuple, int] = {}
        self.classes = bytes(alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256))
        steps, accepts = self._subsets(nfa, nfa.closure(starts), final, searching, len(alike))
        self._number(*self._merged(steps, accepts), len(alike))

    def _subsets(self, nfa: _Nfa, start: frozenset, final: dict, searching: bool, classes: int):
        """Every set of NFA states that a text can lead to, with its moves by byte class."""
        reach: list[dict[int, frozenset]] = [{} for _ in nfa.moves]
        for s, moves in enumerate(nfa.moves):
            for chars, to in moves:
                for c in {self.classes[b] for b in chars}:
                    reach[s][c] = reach[s].get(c, frozenset()) | nfa.closure([to])
        number, order, steps = {start: 0}, [start], []
        for subset in order:
            to: list[set[int]] = [set(start) if searching else set() for _ in range(classes)]
            for s in subset:
                for c, reached in reach[s].items():
                    to[c] |= reached
            for reached in map(frozenset, to):
                if reached not in number:
                    number[reached] = len(order)
                    order.append(reached)
            steps.append([number[frozenset(x)] for x in to])
        return np.array(steps), [tuple(sorted({final[s] for s in subset if s in final})) for subset in order]

    @staticmethod
    def _merged(steps: np.ndarray, accepts: list[tuple]):
        """The same automaton with states that no text tells apart merged; state 0 stays the start."""
        kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
        block = np.array([kinds[a] for a in accepts])
        while True:
            _, first, finer = np.unique(np.column_stack([block, block[steps]]), axis=0,
                                        return_index=True, return_inverse=True)
            finer = finer.reshape(-1)
            if len(first) == block.max() + 1:
                return finer[steps[first]], [accepts[i] for i in first], int(finer[0])
            block = finer

    def _number(self, steps: np.ndarray, accepts: list[tuple], start: int, classes: int) -> None:
        """Accepting states last, so that one comparison finds them."""
        order = sorted(range(len(accepts)), key=lambda s: bool(accepts[s]))
        place = np.empty(len(order), dtype=int)
        place[order] = np.arange(len(order))
        self.steps = (place[steps[order]] * classes).reshape(-1).tolist()
        self.start = int(place[start]) * classes
        self.accepting = sum(not a for a in accepts) * classes
        self.ends = {int(place[s]) * classes: a for s, a in enumerate(accepts) if a}
        closed = [s for s, a in enumerate(accepts) if not a and (steps[s] == s).all()]
        self.dead = int(place[closed[0]]) * classes if closed else -1

    def match_ends(self, data: bytes) -> list[tuple[int, int]]:
        """Where matches end in ``data``, each with the state reached there."""
        steps, accepting, state, found = self.steps, self.accepting, self.start, []
        for end, c in enumerate(data.translate(self.classes), 1):
            state = steps[state + c]
            if state >= accepting:
                found.append((end, state))
        return found


class SecretScanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: Iterable[Rule] = RULES):
        self.rules = tuple(rules)
        self.forward = Automaton([r.pattern for r in self.rules])
        self.back = [Automaton([r.pattern], searching=False, backwards=True) for r in self.rules]
        self.exact = [re.compile(r.pattern.encode()) for r in self.rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, by start and then by the order of the rules."""
        data = text.encode()
        last: list[dict[int, None]] = [{} for _ in self.rules]
        for end, state in self.forward.match_ends(data):
            for rule in self.forward.ends[state]:
                last[rule].pop(end - 1, None)  # the match goes on
                last[rule][end] = None
        found = []
        for i, ends in enumerate(last):
            free_from = 0
            for end in ends:
                start = self._start(i, data, free_from, end)
                if start is not None:
                    free_from = end
                    if self._long_enough(i, data[start:end]):
                        found.append((start, i, end))
        found.sort()
        plain = len(data) == len(text)
        place = (lambda at: at) if plain else (lambda at: len(data[:at].decode()))
        return [(self.rules[i].kind, place(start), place(end)) for start, i, end in found]

    def _start(self, rule: int, data: bytes, free_from: int, end: int) -> int | None:
        """The leftmost start of a match that ends at ``end``; reads back as far as one can reach."""
        back = self.back[rule]
        state, start = back.start, None
        for at in range(end - 1, free_from - 1, -1):
            state = back.steps[state + back.classes[data[at]]]
            if state >= back.accepting:
                start = at
            elif state == back.dead:
                break
        return start

    def _long_enough(self, rule: int, secret: bytes) -> bool:
        return len(self.exact[rule].fullmatch(secret)[self.rules[rule].group]) >= self.rules[rule].least


def secret_spans(rules: Iterable[Rule] = RULES) -> Callable[[Column], Column]:
    """A function of a text column that gives its spans, an array of (kind, start, end)."""
    scanner = SecretScanner(rules)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in scanner.spans(text)]
                          for text in texts], dtype=object)

    return scan


def find_secrets(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """doc_id and ``spans`` of each row of ``docs``; a NULL text has none."""
    return docs.select("doc_id", secret_spans(rules)(whole_text()).alias("spans"))


def digest(found: DataFrame) -> DataFrame:
    """Counts of the base kinds and all spans as text, per row of ``find_secrets``."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
