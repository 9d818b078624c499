"""Stretches of text that repeat themselves: "word for word for word for word for".

A run is a stretch of words with a smallest period that no neighbouring word
extends.  For each period, places on a grid are compared with the places one
period later.  The grid is so wide that every run with enough repeats still
holds a place of it, which keeps the comparisons to n log n for n words, and in
ordinary text nearly all of them end at the first word.

How far two places agree is read off a few words.  If those are all alike, it
comes from an index of sampled suffixes: samples lie on a difference cover, so
both places reach one after the same few words, and the rest is a range minimum
over the common prefixes of neighbours in sorted order.

Texts are independent of each other, so nothing is shuffled, and memory grows
with the longest text only.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumtone.llm.columns import text_bytes, with_columns

#: Any two places reach places of the cover, modulo CYCLE, after the same number of words, which is under CYCLE.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
_IN_COVER = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
_STEPS = np.array([[next(d for d in range(CYCLE) if _IN_COVER[a + d] and _IN_COVER[b + d]) for b in range(CYCLE)] for a in range(CYCLE)])
#: Matching pairs of places that are looked into together.
PAIRS = 1 << 17


class CommonPrefixes:
    """How many words the suffixes at two places of ``words`` have in common, for many pairs of places at once."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.words = np.concatenate((words + 1, np.zeros(CYCLE + 1, words.dtype)))  # what follows the end is no word

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a < b <= n."""
        found, alike = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(CYCLE):
            alike = alike[self.words[a[alike] + k] == self.words[b[alike] + k]]
            if not len(alike):
                return found
            found[alike] = k + 1
        steps = _STEPS[a[alike] % CYCLE, b[alike] % CYCLE]
        found[alike] = steps + self._sampled(self._number(a[alike] + steps), self._number(b[alike] + steps))
        return found

    @staticmethod
    def _number(places: np.ndarray) -> np.ndarray:
        """The numbers of sampled places."""
        return places // CYCLE * len(COVER) + np.searchsorted(COVER, places % CYCLE)

    @cached_property
    def _index(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each sampled suffix, and the least common prefix of 1, 2, 4, ... neighbours from each rank on."""
        places = (np.arange(self.n // CYCLE + 1)[:, None] * CYCLE + COVER).ravel()
        places = places[places <= self.n]
        windows = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[places].astype(">u4")
        levels = [np.unique(windows.view(f"S{4 * CYCLE}").ravel(), return_inverse=True)[1]]
        while levels[-1].max() < len(places) - 1:  # ranks by twice as many words each time
            last, shift = levels[-1], len(COVER) << (len(levels) - 1)
            later = np.zeros(len(places), np.int64)
            later[:-shift] = last[shift:] + 1
            levels.append(np.unique(last * (len(places) + 1) + later, return_inverse=True)[1])
        order = np.argsort(levels[-1])
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(places) - 1, np.int64)
        for number, ranks in reversed(list(enumerate(levels))):
            alike = np.flatnonzero(ranks[a] == ranks[b])
            a[alike] += len(COVER) << number
            b[alike] += len(COVER) << number
            common[alike] += CYCLE << number
        a, b, alike = places[a], places[b], np.arange(len(a))
        for k in range(CYCLE):
            alike = alike[self.words[a[alike] + k] == self.words[b[alike] + k]]
            common[alike] += 1
        least = [common]
        while 2 << (len(least) - 1) <= len(common):
            half = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        return levels[-1], least

    def _sampled(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of the suffixes at samples a and b, given by number."""
        ranks, least = self._index
        first, last = np.minimum(ranks[a], ranks[b]), np.maximum(ranks[a], ranks[b])
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(least[k][first[at]], least[k][last[at] - (1 << int(k))])
        return found


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[Run]:
    """Runs of at least ``repeats`` periods and ``least`` words, by start and then period.

    Equal words are equal numbers from 0 on.  ``repeats`` is 2 at least.
    """
    n, ends = len(words), {}
    ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
    places, periods, pending = [], [], 0

    def extend() -> None:
        at, period = np.concatenate(places), np.repeat([q for q, _ in periods], [k for _, k in periods])
        start = at - behind.lengths(n - at - period, n - at)
        end = at + period + ahead.lengths(at, at + period)
        long = end - start >= np.maximum(least, repeats * period)
        for s, e, q in zip(start[long].tolist(), end[long].tolist(), period[long].tolist()):
            ends.setdefault((s, e), q)  # multiples of the smallest period come later

    for period in range(1, n // repeats + 1):
        step = (repeats - 1) * period
        hits = np.flatnonzero(words[:n - period:step] == words[period::step])
        if len(hits):
            places.append(hits * step)
            periods.append((period, len(hits)))
            pending += len(hits)
            if pending > PAIRS:
                extend()
                places, periods, pending = [], [], 0
    if pending:
        extend()
    return sorted((Run(s, e - s, q) for (s, e), q in ends.items()), key=lambda r: (r.start, r.period))


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and with ``text`` reduced to the first period of each run.

    ``runs`` holds start, length and period of each run in words, by start and
    then period.  A word goes if any run holds it after that run's first period;
    words are then joined by one space.  Words are what stands between ASCII
    white space.  A null or empty text has no runs and becomes an empty text.  A column
    named ``runs`` is replaced.
    """

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            columns = [], []
            for body in text_bytes(batch, text):
                words, numbers = body.split(), {}
                found = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)), repeats, least)
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in found:
                        change[run.start + run.period] += 1
                        change[run.start + run.length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                columns[0].append([r._asdict() for r in found])
                columns[1].append(b" ".join(words).decode())
            return list(columns)

        return compute

    order = docs.columns
    found = with_columns(docs, f"runs array<struct<start: long, length: long, period: long>>, `{text}` string", make)
    return found.select(*[c for c in order if c.lower() != "runs"], "runs")
