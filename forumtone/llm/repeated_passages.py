"""Removal of word passages that an earlier document holds already.

Every window of ``length`` words gets a Rabin-Karp hash.  Spark counts the
hashes and finds the first document of each; in all later documents the words
of the window go, and overlapping windows merge into maximal intervals.
Windows whose seed occurs once (see ``shared_seeds``) aren't sent.

Windows count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.llm.shared_seeds import deal, id_ranks, is_shared, prefix_sums, seeds_of_passages, shared_seeds, window_hashes


class Part:
    """The windows of a part's documents.  ``inside`` marks those that don't cross into another document."""

    def __init__(self, part: pa.Table, text: str, length: int):
        self.words = [(x or b"").split() for x in part[text].cast(pa.binary()).to_pylist()]
        counts = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(counts)
        digest = xxhash.xxh64_intdigest
        symbols = np.fromiter((digest(w) for words in self.words for w in words), np.uint64, int(counts.sum()))
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.sums, self.length = prefix_sums(symbols), length
        self.inside = self.doc[length - 1:] == self.doc[:max(0, len(symbols) - length + 1)]
        self.seeds = seeds_of_passages(self.sums, length)

    def seed_places(self) -> np.ndarray:
        """A seed for each run of windows of a document that it serves."""
        seeds, doc = self.seeds[self.inside], self.doc[:len(self.inside)][self.inside]
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (doc[1:] != doc[:-1])
        return seeds[new]


def remove_repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and ``text`` without repeated passages, its words joined by one space.

    A word goes if a window of ``length`` words around it also starts in a
    document with a smaller id.  All windows are judged on the input.  A null
    text has no words and becomes empty.  Rows with equal ids don't count as
    earlier than each other; rows without an id count as later than all others.
    """
    dealt, parts = deal(docs.drop("n_words", "n_removed"), doc_id, text)
    seeds = shared_seeds(dealt, parts, lambda part: Part(part, text, length).seed_places())
    id_type = docs.schema[doc_id].dataType

    def candidates(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return pa.table({"sender": pa.array([], pa.int64()), "hash": pa.array([], pa.int64()), "first": part[doc_id]})
        part = part.take(np.argsort(id_ranks(part[doc_id]), kind="stable"))
        own = Part(part, text, length)
        places = np.flatnonzero(own.inside)
        places = places[is_shared(own.seeds[places], answers, parts)]
        hashes, first = np.unique(window_hashes(own.sums, length)[places], return_index=True)
        return pa.table({"sender": pa.array(np.full(len(hashes), part["_part"][0].as_py(), np.int64)),
                         "hash": pa.array(hashes.view(np.int64)), "first": part[doc_id].take(own.doc[places[first]])})

    sent = dealt.groupBy("_part").cogroup(seeds.groupBy("_part")).applyInArrow(
        candidates, T.StructType([T.StructField("sender", T.LongType()), T.StructField("hash", T.LongType()),
                                  T.StructField("first", id_type)]))
    # a window comes once from each part at most, so no hash has many rows
    earlier = sent.withColumn("earliest", F.min("first").over(Window.partitionBy("hash"))).where(
        "earliest < first OR first IS NULL AND earliest IS NOT NULL").select(F.col("sender").alias("_part"), "hash")

    kept = [f for f in dealt.schema if f.name != "_part"]
    schema = T.StructType(kept + T._parse_datatype_string("n_words long, n_removed long").fields)

    def remove(part: pa.Table, earlier: pa.Table) -> pa.Table:
        part = part.take(np.argsort(id_ranks(part[doc_id]), kind="stable"))
        own, rank = Part(part, text, length), np.sort(id_ranks(part[doc_id]))
        places = np.flatnonzero(own.inside)
        hashes = window_hashes(own.sums, length)[places]
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ranks = rank[own.doc[places]]
        gone = places[(ranks > ranks[first][which]) | np.isin(hashes, earlier["hash"].to_numpy().view(np.uint64))]
        change = np.zeros(len(own.doc) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        texts, removed, at = [], [], 0
        for words, end in zip(own.words, own.ends.tolist()):
            marks = keep[at:end]
            left = words if marks.all() else [words[i] for i in np.flatnonzero(marks).tolist()]
            texts.append(b" ".join(left))
            removed.append(len(words) - len(left))
            at = end
        new = {text: pa.array(texts, pa.binary()).cast(pa.string()), "n_removed": pa.array(removed, pa.int64()),
               "n_words": pa.array([len(w) for w in own.words], pa.int64())}
        return pa.table({f.name: new[f.name] if f.name in new else part[f.name] for f in schema})

    return dealt.groupBy("_part").cogroup(earlier.groupBy("_part")).applyInArrow(remove, schema)
