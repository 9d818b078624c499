"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through a Hamming index: they are sorted by their
rank in Gray order, so that neighbours share most bits; runs of neighbours
form nodes that hold the bits all members agree on, and upper nodes take over
what their children share.  A search adds up differences from the top down and
leaves out a whole node once they exceed the distance.

To spread the work, the 64 bits are cut into blocks, of which two linked
fingerprints share all but ``distance``.  Each choice of shared blocks is a
table, and fingerprints with the same values there meet in one group with an
index of its own.  A group over ``GROUP`` fingerprints is split into shards and
each pair of shards compared by a task of its own.  Groups report a spanning
forest of their links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.columns import text_bytes, with_columns
from forumtone.llm.components import connected_components, cut_lineage

BITS = 64
#: Fingerprints that one task compares with each other.
GROUP = 20_000
#: Mean fingerprints in a group when it gathers several block values.
PACKED_GROUP = 4_000
FANOUT = 16
#: Fingerprints searched for at once.
QUERIES = 512
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, a 64-bit number, in place of the text; a null text has no words."""
    return with_columns(docs, "fingerprint long", lambda: lambda batch: [[fingerprint(t, shingle) for t in text_bytes(batch, text)]],
                        without=(text,))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class HammingIndex:
    """Levels of nodes over codes in Gray order.

    ``levels`` runs from the top to the codes themselves.  Each node has a
    pattern and the bits of it that its parent doesn't hold yet.
    """

    def __init__(self, codes: np.ndarray, exact: np.uint64):
        """Codes that agree on the ``exact`` bits stand together, in Gray order."""
        self.codes = codes[np.lexsort((gray_rank(codes), gray_rank(codes & exact)))]
        both, either = self.codes, self.codes
        shared = [(self.codes, np.full(len(codes), ~np.uint64(0)))]
        while len(both) > FANOUT:
            starts = np.arange(0, len(both), FANOUT)
            both, either = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)
            shared.append((both, ~(both ^ either)))
        self.levels, above = [], None
        for pattern, mask in reversed(shared):
            own = mask if above is None else mask & ~np.repeat(above, FANOUT)[:len(mask)]
            self.levels.append((pattern, own))
            above = mask

    def search(self, queries: np.ndarray, distance: int, exact: np.uint64, skip=None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, code number) within ``distance`` that agree on all ``exact`` bits.

        ``skip(level, queries, nodes)`` marks pairs that need no search.
        """
        nodes = len(self.levels[0][0])
        q, node = np.repeat(np.arange(len(queries)), nodes), np.tile(np.arange(nodes), len(queries))
        differences = np.zeros(len(q), np.int64)
        for depth, (pattern, own) in enumerate(self.levels):
            if depth:
                q, differences = np.repeat(q, FANOUT), np.repeat(differences, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(pattern)
                q, node, differences = q[inside], node[inside], differences[inside]
            unlike = (queries[q] ^ pattern[node]) & own[node]
            differences = differences + np.bitwise_count(unlike)
            near = (differences <= distance) & (unlike & exact == 0)
            if skip is not None:
                near &= ~skip(depth, q, node)
            q, node, differences = q[near], node[near], differences[near]
        return q, node


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (the smallest member's number) after linking ``a`` with ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def forest(codes: np.ndarray, distance: int, exact: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, representative) that connect whatever codes within ``distance`` connect."""
    index = HammingIndex(codes, exact)
    codes, n = index.codes, len(index.codes)
    labels = np.arange(n)
    for step in (1, 2, 3):  # Gray neighbours first: dense groups join at once, and later searches leave them out
        near = np.flatnonzero(np.bitwise_count(codes[step:] ^ codes[:-step]) <= distance)
        labels = merge_labels(labels, near, near + step)
    for first in range(0, n, QUERIES):
        common = [labels]  # by level from below: the label that all codes under a node have, else -1
        for _ in index.levels[1:]:
            starts = np.arange(0, len(common[-1]), FANOUT)
            least, most = np.minimum.reduceat(common[-1], starts), np.maximum.reduceat(common[-1], starts)
            common.append(np.where(least == most, least, -1))
        common.reverse()
        own = labels[first:first + QUERIES]
        q, found = index.search(codes[first:first + QUERIES], distance, exact,
                                lambda depth, q, node, own=own, common=common: common[depth][node] == own[q])
        labels = merge_labels(labels, q + first, found)
    linked = np.flatnonzero(labels != np.arange(n))
    return codes[linked], codes[labels[linked]]


def tables_for(n: int, distance: int) -> list[list[tuple[int, int]]]:
    """The tables for ``n`` fingerprints: each a list of the bit ranges (start, width) that must agree.

    More blocks give longer keys, so groups stay small however many
    fingerprints there are.
    """
    blocks = distance + 1
    while n >> (BITS * (blocks - distance) // blocks) > GROUP and comb(blocks + 1, distance) <= 500:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return [[(edges[i], edges[i + 1] - edges[i]) for i in chosen] for chosen in combinations(range(blocks), blocks - distance)]


def _mask(ranges: list[tuple[int, int]]) -> int:
    return sum(((1 << width) - 1) << start for start, width in ranges)


def link_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect the distinct numbers of ``codes.fingerprint`` within ``distance`` bits."""
    n = codes.count()
    masks = [_mask(t) for t in tables_for(n, distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("t", "mask")).select(
        "fingerprint", "t", F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    large = keyed.groupBy("t", "key").count().where(F.col("count") > GROUP).select(
        "t", "key", F.ceil(F.col("count") / GROUP).alias("shards"))
    shard = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("shards"))
    dealt = keyed.join(large, ["t", "key"], "left").withColumn("shards", F.coalesce("shards", F.lit(1))).withColumn(
        "shard", shard).withColumn("other", F.explode(F.expr("sequence(0, shards - 1)"))).select(
        "fingerprint", "t", F.least("shard", "other").alias("i"), F.greatest("shard", "other").alias("j"),
        F.when(F.col("shards") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(n // PACKED_GROUP + 1))).alias("bucket"))

    def compare(group: pa.Table) -> pa.Table:
        codes = np.unique(group["fingerprint"].to_numpy().view(np.uint64))
        a, b = forest(codes, distance, np.uint64(masks[group["t"][0].as_py()]))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # little data but much work: a number of tasks that grows with the groups, which adaptive execution leaves alone
    tasks = len(masks) * (n // PACKED_GROUP + 1) // 4 + 1
    return dealt.repartition(tasks, "t", "bucket", "i", "j").groupBy("t", "bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(``doc_id``, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``distance`` bits at
    most; ``component_id`` is the smallest id that links lead to, itself
    included.  Documents without words have fingerprint 0.  Rows without an id
    link others but give a component no name; it is null if no member has one.
    """
    marked = cut_lineage(with_fingerprints(docs.select(doc_id, text), text, shingle))
    codes = cut_lineage(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    links = connected_components(link_fingerprints(codes, distance))
    grouped = codes.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_first_of_each_group(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without those that ``near_duplicate_groups`` places behind a smaller id of their group.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    later = groups.where(F.col("component_id") < F.col(doc_id)).select(doc_id).distinct()
    return docs.join(later, doc_id, "left_anti").select(*[f"`{c}`" for c in docs.columns])
