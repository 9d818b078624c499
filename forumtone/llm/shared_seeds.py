"""Finds the places of a corpus that can hold repeated passages.

Every passage of ``length`` symbols (words or bytes) has a seed: the smallest
hash of the shorter runs inside it.  Equal passages have equal seeds, and one
seed serves about a quarter of a passage's length, so there are far fewer seeds
than passages.  A passage whose seed occurs only once can't be repeated.

Documents are dealt into parts of about the same size.  Each part sends its
seeds, sorted and packed, to buckets by their value; a bucket answers each part
with those that occur twice or more.  A seed that is common in the corpus is
sent twice by a part at most.  The bucket also tells which seeds serve so many
places that one task shouldn't compare all their passages.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in a part, and parts to a bucket of seeds.
PART_BYTES, PARTS_PER_BUCKET = 2 << 20, 4
#: Places from which a seed is crowded, and places in a part from which they are counted.
CROWDED, COUNTED = 4096, 4

_BASE = 0x9E3779B97F4A7C15  # odd, so that powers have inverses modulo 2**64
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept for the next call."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(1 << n.bit_length(), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` reads the Rabin-Karp hash of any run of symbols."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], dtype=np.uint64, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` symbols."""
    n = max(0, len(sums) - size)
    return (sums[size:] - sums[:n]) * powers(len(sums))[1][:n]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def seeds_of_passages(sums: np.ndarray, length: int) -> np.ndarray:
    """The seed of the passage at each place: the least hash of the runs of half its length."""
    run = length // 2
    return sliding_min(window_hashes(sums, run), length - run + 1) if len(sums) > length else np.zeros(0, np.uint64)


def deal(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """``docs`` with ``_part``, the number of one of the parts, and how many parts there are."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    return docs.withColumn("_part", F.pmod(F.xxhash64(doc_id, text), F.lit(parts))), parts


def _codes(seeds: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket number and 32 more bits of each seed in one number."""
    return (seeds % np.uint64(buckets)) << np.uint64(32) | seeds >> np.uint64(32)


def by_bucket(buckets: np.ndarray) -> list[tuple[int, slice]]:
    """Each bucket number in a sorted array with the places where it stands."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:].tolist(), len(buckets)])]


def shared_seeds(dealt: DataFrame, parts: int, seeds_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """(_part, bucket, seeds, crowded): which of its seeds a part shares with another part or holds twice, and which are crowded.

    ``seeds_of`` returns a part's seeds, one for each place where a seed begins
    to serve.  ``is_shared`` and ``is_crowded`` read the result.
    """
    buckets = parts // PARTS_PER_BUCKET + 1

    def send(part: pa.Table) -> pa.Table:
        codes, times = np.unique(_codes(seeds_of(part), buckets), return_counts=True)
        many = times >= COUNTED
        often, places = codes[many], times[many].astype("<u4")
        codes = np.repeat(codes, np.minimum(times, 2))
        found = by_bucket((codes >> np.uint64(32)).astype(np.int64))
        low = codes.astype("<u4")
        ends = np.searchsorted(often >> np.uint64(32), np.array([[b, b + 1] for b, _ in found], np.uint64).reshape(-1, 2)).tolist()
        return pa.table({"bucket": pa.array([b for b, _ in found], pa.int64()),
                         "sender": pa.array([part["_part"][0].as_py()] * len(found), pa.int64()),
                         "seeds": pa.array([low[s].tobytes() for _, s in found], pa.binary()),
                         "often": pa.array([often[a:b].astype("<u4").tobytes() for a, b in ends], pa.binary()),
                         "places": pa.array([places[a:b].tobytes() for a, b in ends], pa.binary())})

    def answer(bucket: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, "<u4") for x in bucket["seeds"].to_pylist()]
        values = np.sort(np.concatenate(sent))
        shared = np.append(np.unique(values[1:][values[1:] == values[:-1]]), np.uint32(0xFFFFFFFF))
        both = lambda x: np.unique(x[shared[np.searchsorted(shared[:-1], x)] == x])
        often, places = (np.frombuffer(b"".join(bucket[name].to_pylist()), "<u4") for name in ("often", "places"))
        often, which = np.unique(often, return_inverse=True)
        crowded = often[np.bincount(which, places, len(often)) >= CROWDED]
        return pa.table({"_part": bucket["sender"], "bucket": bucket["bucket"],
                         "seeds": pa.array([both(x).tobytes() for x in sent], pa.binary()),
                         "crowded": pa.array([crowded[np.isin(crowded, x)].tobytes() for x in sent], pa.binary())})

    sent = dealt.groupBy("_part").applyInArrow(send, "bucket long, sender long, seeds binary, often binary, places binary")
    return sent.groupBy("bucket").applyInArrow(answer, "_part long, bucket long, seeds binary, crowded binary")


def _is_among(seeds: np.ndarray, answers: pa.Table, name: str, parts: int) -> np.ndarray:
    found = [np.frombuffer(x, "<u4").astype(np.uint64) | np.uint64(b << 32)
             for b, x in zip(answers["bucket"].to_pylist(), answers[name].to_pylist())]
    return np.isin(_codes(seeds, parts // PARTS_PER_BUCKET + 1), np.concatenate(found)) if found else np.zeros(len(seeds), bool)


def is_shared(seeds: np.ndarray, answers: pa.Table, parts: int) -> np.ndarray:
    """Which ``seeds`` are in the answers to their part.  One in some thousands is marked by chance."""
    return _is_among(seeds, answers, "seeds", parts)


def is_crowded(seeds: np.ndarray, answers: pa.Table, parts: int) -> np.ndarray:
    """Which ``seeds`` serve ``CROWDED`` places or more.  All parts that hold a seed agree on it."""
    return _is_among(seeds, answers, "crowded", parts)


def id_ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """The order of ids as numbers; equal ids have equal ranks, and null comes last."""
    import pyarrow.compute as pc

    return pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
