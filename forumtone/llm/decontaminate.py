"""Removal of benchmark passages from training documents.

The word windows of the benchmark items form a hash table that is broadcast;
documents are scanned in place, without a shuffle.  A document's words are
first looked up in the benchmark's vocabulary.  Only where a full window of
them is known is the window itself looked up, as its exact sequence of word
numbers, so a hit needs no further check.

A benchmark over ``BLOCK_BYTES`` is broadcast in blocks of at most that size,
each scanned by its own pass.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.columns import text_bytes, with_columns

WINDOW = 10
#: Benchmark text in one broadcast.
BLOCK_BYTES = 32 << 20

#: Words are runs of ASCII letters, digits and all characters beyond ASCII; other bytes become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Windows:
    """The windows of a block of benchmark items: ``window`` consecutive words, or all of a shorter item."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        lengths = set()
        for item_id, text in items:
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int32)
            size = min(window, len(numbers))
            if size:
                lengths.add(size)
                for i in range(len(numbers) - size + 1):
                    self.items.setdefault(numbers[i:i + size].tobytes(), set()).add(item_id)
        self.lengths = sorted(lengths)

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Marks of the words inside any window, and the items whose windows occur."""
        hit, found = np.zeros(len(words), bool), set()
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        known = np.zeros(len(words) + 1, np.int64)
        np.cumsum(numbers > 0, out=known[1:])
        for size in self.lengths:
            for i in np.flatnonzero(known[size:] - known[:-size] == size).tolist() if len(words) >= size else ():
                items = self.items.get(numbers[i:i + size].tobytes())
                if items:
                    hit[i:i + size] = True
                    found |= items
        return hit, found


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of True as (start, end)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def without_words(text: bytes, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple[str, bytes]]]:
    """The benchmark in blocks that are small enough to broadcast; always one at least."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"),
                             F.coalesce(F.col(text), F.lit("")).alias("t"))
    size = items.agg(F.sum(F.octet_length("t") + F.octet_length("i"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("i", "t"), F.lit(n))
    return ([(r["i"], r["t"].encode()) for r in items.where(part == k).collect()] for k in range(n))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, hit_spans (word ranges, end excluded) and item_ids (sorted, no repeats).

    Those names replace columns of ``docs``.  A null text has no words.  A null
    item id counts as the empty id; items with the same id count as one.  An
    empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    found = docs.withColumns({"hit_spans": F.expr("CAST(array() AS array<array<int>>)"),
                              "item_ids": F.expr("CAST(array() AS array<string>)")})
    for block in _blocks(benchmark, item_id, item_text):
        windows = spark.sparkContext.broadcast(Windows(block, window))

        def scan(batch: pa.RecordBatch, windows=windows) -> list:
            n_words, all_spans, all_items = [], [], []
            earlier = zip(batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist())
            for body, (spans, items) in zip(text_bytes(batch, text), earlier):
                words = words_of(body)
                hit, more = windows.value.scan(words)
                for first, end in spans:
                    hit[first:end] = True
                n_words.append(len(words))
                all_spans.append(runs(hit) if spans or more else [])
                all_items.append(sorted({*items, *more}))
            return [n_words, all_spans, all_items]

        found = with_columns(found, "n_words long, hit_spans array<array<int>>, item_ids array<string>", lambda scan=scan: scan)
    return found


def remove_contamination(found: DataFrame, text: str = "text", whole_documents: bool = False) -> DataFrame:
    """The result of ``find_contamination`` with benchmark passages cut out of ``text``.

    Documents without any word left go; with ``whole_documents`` all
    contaminated ones go instead.
    """
    if whole_documents:
        return found.where(F.size("hit_spans") == 0)
    hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    kept = found.where((F.size("hit_spans") == 0) | (hit < F.col("n_words")))
    order = kept.columns

    def cut(batch: pa.RecordBatch) -> list:
        spans, bodies = batch.column("hit_spans").to_pylist(), batch.column(text).to_pylist()
        return [[without_words(b.encode(), s) if s else b for b, s in zip(bodies, spans)]]

    return with_columns(kept, f"`{text}` string", lambda: cut).select(*order)
