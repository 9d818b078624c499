"""How document filters interact: what each removes in every order, and its fair share of all removals.

Documents are counted by the set of filters that they fail.  From these counts
follows how many documents each coalition of filters removes, and the
difference between two coalitions is what one more filter removes.

A filter's fair share is its Shapley value.  It is found exactly, as the
solution of the least-squares problem that weights coalitions by the Shapley
kernel and makes the shares add up to all removals, solved in rationals.

Only counts leave the tasks that read the texts: one row for each document
while copies are looked for, and afterwards 32 rows for each part of the corpus.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumtone.llm.columns import text_bytes, with_columns

#: The filters: too short, repetitive, too many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))

_UPPER, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))


def failures(text: bytes) -> int:
    """The filters, as bits, that a UTF-8 text fails by itself."""
    words, capitals = text.split(), len(text) - len(text.translate(None, _UPPER))
    characters = len(text.translate(None, _CONTINUATION))
    return (SHORT * (len(words) < 100) | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
            | CAPITALS * (100 * capitals > 10 * characters) | SYMBOLS * (len(text.translate(None, _SYMBOLS)) < len(text)))


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, failed, good, toxic, n): documents by failed filters and labels.

    A document is a copy if a document with a smaller id has the same text,
    wherever that stands; a null text equals an empty one.  Rows that share id
    and text aren't copies of each other.  A document without an id has no
    order, so it is no copy and has none.  A null ``part`` counts as the empty
    string, and a document without labels is neither good nor toxic.
    """

    def make():
        def measure(batch: pa.RecordBatch) -> list:
            bodies = text_bytes(batch, "text")
            return [[hashlib.sha256(b).digest() for b in bodies], [failures(b) for b in bodies]]

        return measure

    rows = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    rows = with_columns(rows, "copy binary, failed int", make, without=("text",))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").withColumns({
        "copy": F.when(F.col("doc_id").isNotNull(), F.col("copy")),
        "good": F.coalesce("good", F.lit(False)), "toxic": F.coalesce("toxic", F.lit(False))})
    kinds = ["copy", "part", "failed", "good", "toxic"]
    # combined before each shuffle, so that a text with very many copies is a few rows by the time they meet
    alike = marked.groupBy("doc_id", *kinds).count().groupBy(*kinds).agg(
        F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("copy"))
    split = alike.withColumn("originals", F.when(F.col("first.doc_id").eqNullSafe(earliest), F.col("first.count")).otherwise(0))
    counted = split.select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
    return counted.groupBy("part", "c.failed", "good", "toxic").agg(F.sum("c.n").alias("n"))


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given as its coefficients and its right side."""
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k, row in enumerate(rows):
            if k != i and row[i]:
                rows[k] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[-1] for row in rows]


def fair_shares(removed: Sequence[int]) -> list[Fraction]:
    """The Shapley value of each filter, from what each coalition (by its bits) removes."""
    n = (len(removed) - 1).bit_length()
    total = [[Fraction(0)] * (n + 2) for _ in range(n)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            for k in members:
                total[i][k] += weight
            total[i][-1] += weight * removed[coalition]
    for row in total:
        row[n] = Fraction(1)  # the multiplier of the condition below
    return solve([*total, [Fraction(1)] * n + [Fraction(0), Fraction(removed[-1])]])[:n]


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter does there.

    ``counts`` holds (part, failed, good, toxic, n).  ``kept`` documents are left
    after the step and ``removed`` go in it; ``redundant`` ones fail the filter
    too but went before; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are the removed ones with that label.  ``shapley`` is the sum
    of ``removed`` over all orders.  Parts without documents have no rows.
    """
    everything = (1 << len(filters)) - 1

    def lost(which=None):
        hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
        return F.sum(F.when(hit if which is None else hit & F.col(which), F.col("n")).otherwise(0))

    coalitions = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everything)))).groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), lost().alias("removed"), lost("good").alias("good"), lost("toxic").alias("toxic"))

    def orders(table: pa.Table) -> pa.Table:
        table = table.sort_by("coalition").to_pydict()
        removed, good, toxic, total = (table[c] for c in ("removed", "good", "toxic", "total"))
        shares = [int(s * math.factorial(len(filters))) for s in fair_shares(removed)]
        rows = []
        for order in permutations(range(len(filters))):
            name, before = "".join(filters[i] for i in order), 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                gone = removed[after] - removed[before]
                rows.append((table["part"][0], name, step, total[0] - removed[after], gone, removed[1 << i] - gone,
                             removed[-1] - removed[everything ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i]))
                before = after
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return coalitions.groupBy("part").applyInArrow(
        orders, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[3:]))
