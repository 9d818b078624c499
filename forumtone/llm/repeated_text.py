"""Removal of byte strings that an earlier document holds already, found with suffix arrays.

A suffix array over the whole corpus brings equal strings together wherever
they stand.  It is built in buckets: every string of ``length`` bytes goes to
the bucket of its seed (see ``shared_seeds``), so equal strings meet, and
neighbouring strings with one seed travel as one context, a piece of text that
holds them all.  A bucket sorts the suffixes of its contexts by the
difference-cover method and compares the prefixes of neighbours in that order.

Strings of a crowded seed, such as those around a line that very many documents
share, travel one by one and go to buckets by their own hash, so that no bucket
holds them all.

A context that a part of the corpus holds many times is sent once.  Strings
whose seed occurs once aren't sent.  Contexts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from forumtone.llm.shared_seeds import (
    by_bucket, deal, id_ranks, is_crowded, is_shared, powers, prefix_sums, seeds_of_passages, shared_seeds, span_hash,
)
from forumtone.llm.suffix_arrays import suffix_order

#: Text bytes whose seeds are computed at once.
BLOCK = 1 << 20
#: Strings in a context, so that one fits each bit of a mask.
STARTS = 32
#: Parts to a bucket of contexts.
PARTS_PER_BUCKET = 2
#: Text bytes that are sorted at once, which takes some 300 bytes of memory for each.
SORTED_BYTES = 1 << 19
#: No UTF-8 text has this byte.
END = b"\xff"

_SYMBOLS = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _slices(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text number, offset, bytes) of about a block.  Long texts are cut so that no string is lost."""
    block, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), BLOCK):
            block.append((i, at, text[at:at + BLOCK + length - 1]))
            size += len(block[-1][2])
            if size >= BLOCK:
                yield block
                block, size = [], 0
    yield block


class Contexts:
    """The contexts of a part's texts, in order: seed, text number, first byte, number of strings and hash."""

    def __init__(self, texts: list[bytes], length: int):
        found = [self._of(block, length) for block in _slices(texts, length) if block]
        self.seed, self.doc, self.start, self.count, self.hash = (
            np.concatenate(x) for x in zip(*found, (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))))

    @staticmethod
    def _of(block: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(x[2]) for x in block])
        part = np.repeat(np.arange(len(block)), sizes)
        sums = prefix_sums(_SYMBOLS[np.frombuffer(b"".join(x[2] for x in block), np.uint8)])
        seeds = seeds_of_passages(sums, length)
        places = np.flatnonzero(part[length - 1:] == part[:len(seeds)])
        seeds, part = seeds[places], part[places]
        new = np.ones(len(places), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (part[1:] != part[:-1])
        runs = np.flatnonzero(new)
        new |= (places - np.repeat(places[runs], np.diff(runs, append=len(places)))) % STARTS == 0
        first = np.flatnonzero(new)
        starts, counts = places[first], np.diff(first, append=len(places))
        part = part[first]
        offset = np.array([x[1] for x in block]) - (np.cumsum(sizes) - sizes)
        return (seeds[first], np.array([x[0] for x in block])[part], starts + offset[part], counts,
                span_hash(sums, starts, starts + counts + length - 1))


    def take(self, some: np.ndarray) -> None:
        """Keeps ``some`` of the contexts."""
        self.seed, self.doc, self.start, self.count, self.hash = (x[some] for x in (self.seed, self.doc, self.start, self.count, self.hash))

    def split(self, crowded: np.ndarray, texts: list[bytes], length: int) -> None:
        """Cuts the marked contexts into single strings, whose seed is their hash."""
        if not crowded.any():
            return
        counts = self.count[crowded]
        doc, start = np.repeat(self.doc[crowded], counts), expand(self.start[crowded], counts)
        used, which = np.unique(doc, return_inverse=True)
        sizes = np.fromiter((len(texts[i]) for i in used.tolist()), np.int64, len(used))
        symbols = np.frombuffer(b"".join([texts[i] for i in used.tolist()]), np.uint8)
        places = (np.cumsum(sizes) - sizes)[which] + start
        hashes = np.zeros(len(places), np.uint64)
        for i, power in enumerate(powers(length)[0]):
            hashes += _SYMBOLS[symbols[places + i]] * power
        self.take(~crowded)
        new = (hashes, doc, start, np.ones(len(doc), np.int64), hashes)
        self.seed, self.doc, self.start, self.count, self.hash = (
            np.concatenate(x) for x in zip((self.seed, self.doc, self.start, self.count, self.hash), new))
        self.take(np.argsort(self.doc, kind="stable"))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all runs, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def earliest_of_equals(contexts: list[bytes], counts: np.ndarray, ranks: np.ndarray, length: int) -> np.ndarray:
    """For every string of the contexts, the least rank among the contexts that hold an equal one."""
    text = np.frombuffer(END.join(contexts) + bytes(8), np.uint8)
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) + 1
    places = expand(np.cumsum(sizes) - sizes, counts)
    number = np.full(len(text), -1)
    number[places] = np.arange(len(places))
    ordered = number[suffix_order(text[:-8].astype(np.int64) + 1)]
    ordered = ordered[ordered >= 0]
    # adjacent prefixes are compared eight bytes at a time; the last step may overlap the one before
    words = np.ndarray(len(text) - 7, "<u8", text.data, strides=(1,))
    new = np.zeros(len(ordered), bool)
    new[:1] = True
    for at in [*range(0, length - 8, 8), length - 8]:
        eight = words[places[ordered] + at]
        new[1:] |= eight[1:] != eight[:-1]
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(np.repeat(ranks, counts)[ordered], groups)
    found = np.empty(len(ordered), np.int64)
    found[ordered] = np.repeat(least, np.diff(groups, append=len(ordered)))
    return found


def earliest_in_bucket(contexts: list[bytes], seeds: np.ndarray, counts: np.ndarray, ranks: np.ndarray, length: int,
                       limit: int = SORTED_BYTES) -> np.ndarray:
    """``earliest_of_equals`` with a suffix array for as many seeds at a time as have ``limit`` bytes.

    A seed with more text than that is sorted in several passes, each over the
    strings that begin with certain bytes.
    """
    found = np.empty(counts.sum(), np.int64)
    at = np.cumsum(counts) - counts
    order = np.argsort(seeds, kind="stable")
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))[order] + 1
    groups = np.append(np.flatnonzero(np.diff(seeds[order].astype(np.int64), prepend=-1)), len(order))
    ends = np.concatenate(([0], np.cumsum(sizes)))[groups]
    first = 0
    while first < len(groups) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        chosen = order[groups[first]:groups[last]]
        size, first = int(ends[last] - ends[first]), last
        if size <= limit:
            found[expand(at[chosen], counts[chosen])] = earliest_of_equals(
                [contexts[i] for i in chosen.tolist()], counts[chosen], ranks[chosen], length)
            continue
        single = [(contexts[i][j:j + length], i, j) for i in chosen.tolist() for j in range(counts[i])]
        passes = 2 * len(single) * (length + 1) // limit + 1
        dealt = [[] for _ in range(passes)]
        for x in single:
            dealt[xxhash.xxh64_intdigest(x[0]) % passes].append(x)
        for some in filter(None, dealt):
            texts, i, j = zip(*some)
            found[at[list(i)] + np.array(j)] = earliest_of_equals(list(texts), np.ones(len(i), np.int64), ranks[list(i)], length)
    return found


def remove_repeated_text(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                         as_bytes: bool = False) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and ``text`` without repeated strings.

    A byte of the UTF-8 text goes if a string of ``length`` bytes around it also
    starts in a document with a smaller id.  All strings are judged on the
    input.  What is left of a character goes too, unless ``as_bytes`` asks for
    the remaining bytes as they are, in a binary column.  A null text counts as
    empty.  Rows with equal ids don't count as earlier than each other; rows
    without an id count as later than all others.
    """
    if length < 16:
        raise ValueError("strings of 16 bytes at least are told apart by their seeds")
    dealt, parts = deal(docs.drop("n_bytes", "n_removed", "n_spans"), doc_id, text)
    buckets = parts // PARTS_PER_BUCKET + 1
    bodies = lambda part: [x or b"" for x in part[text].cast(pa.binary()).to_pylist()]
    in_order = lambda part: part.take(np.argsort(id_ranks(part[doc_id]), kind="stable"))
    id_type = docs.schema[doc_id].dataType

    def send(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = in_order(part)
        texts = bodies(part)
        own = Contexts(texts, length)
        own.take(is_shared(own.seed, answers, parts))
        crowded = is_crowded(own.seed, answers, parts)
        split = np.unique(own.seed[crowded]).tobytes()
        own.split(crowded, texts, length)
        shared = np.unique(own.hash, return_index=True)[1]
        bucket = (own.seed[shared] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        shared, rows = shared[order], []
        for number, s in by_bucket(bucket[order]):
            some = shared[s]
            places = zip(own.doc[some].tolist(), own.start[some].tolist(), (own.start[some] + own.count[some] + length - 1).tolist())
            joined = b"".join([texts[d][a:b] for d, a, b in places])
            rows.append((number, len(joined), pa.compress(joined, "zstd", asbytes=True), own.count[some].astype(np.uint8).tobytes(),
                         (own.seed[some] >> np.uint64(32)).astype("<u4").tobytes(), own.hash[some].tobytes()))
        number, size, joined, counts, seeds, hashes = zip(*rows) if rows else [()] * 6
        ends = np.cumsum([0, *map(len, counts)])
        return pa.table({
            "bucket": pa.array(number, pa.int64()), "sender": pa.array([part["_part"][0].as_py()] * len(rows) if rows else [], pa.int64()),
            "size": pa.array(size, pa.int64()), "contexts": pa.array(joined, pa.binary()), "counts": pa.array(counts, pa.binary()),
            "seeds": pa.array(seeds, pa.binary()), "hashes": pa.array(hashes, pa.binary()),
            "split": pa.array([split, *[b""] * (len(rows) - 1)][:len(rows)], pa.binary()),
            "first": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), part[doc_id].take(own.doc[shared]).combine_chunks())})

    def compare(bucket: pa.Table) -> pa.Table:
        joined = b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(bucket["contexts"].to_pylist(), bucket["size"].to_pylist()))
        read = lambda name, kind: np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
        counts, seeds, hashes = read("counts", np.uint8).astype(np.int64), read("seeds", "<u4"), read("hashes", np.uint64)
        ranks = id_ranks(pa.chunked_array([x.flatten() for x in bucket["first"].chunks]))
        _, some, which = np.unique(hashes, return_index=True, return_inverse=True)
        ends = np.cumsum(counts + length - 1)
        contexts = [joined[a:b] for a, b in zip((ends - counts - length + 1)[some].tolist(), ends[some].tolist())]
        earliest = np.full(len(some), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, ranks)
        found = earliest_in_bucket(contexts, seeds[some], counts[some], earliest, length)
        starts = (np.cumsum(counts[some]) - counts[some])[which]
        earlier = found[expand(starts, counts)] < np.repeat(ranks, counts)
        bits = earlier.astype(np.uint32) << expand(np.zeros(len(counts), np.int64), counts).astype(np.uint32)
        masks = np.bitwise_or.reduceat(bits, np.cumsum(counts) - counts)
        answers, at = [], 0
        for n in map(len, bucket["counts"].to_pylist()):
            gone = np.flatnonzero(masks[at:at + n]) + at
            answers.append((hashes[gone].tobytes(), masks[gone].tobytes()))
            at += n
        return pa.table({"_part": bucket["sender"], "hashes": pa.array([a for a, _ in answers], pa.binary()),
                         "masks": pa.array([m for _, m in answers], pa.binary()), "split": bucket["split"]})

    kept = [T.StructField(f.name, T.BinaryType()) if as_bytes and f.name == text else f for f in dealt.schema if f.name != "_part"]
    schema = T.StructType(kept + T._parse_datatype_string("n_bytes long, n_removed long, n_spans long").fields)

    def remove(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = in_order(part)
        texts, rank = bodies(part), np.sort(id_ranks(part[doc_id]))
        own = Contexts(texts, length)
        own.split(np.isin(own.seed, np.frombuffer(b"".join(answers["split"].to_pylist()), np.uint64)), texts, length)
        _, first, which = np.unique(own.hash, return_index=True, return_inverse=True)
        known = np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64)
        order = np.argsort(known)
        known, masks = known[order], np.frombuffer(b"".join(answers["masks"].to_pylist()), np.uint32)[order]
        place = np.searchsorted(known, own.hash)
        place[place == len(known)] = 0
        mask = np.where(known[place] == own.hash, masks[place], 0) if len(known) else np.zeros(len(own.hash), np.uint32)
        mask = np.where(rank[own.doc] > rank[own.doc[first]][which], np.uint32(0xFFFFFFFF), mask.astype(np.uint32))
        some = np.flatnonzero(mask)
        counts, sizes = own.count[some], np.fromiter(map(len, texts), np.int64, len(texts))
        base = np.cumsum(sizes) - sizes
        gone = expand(base[own.doc[some]] + own.start[some], counts)
        bit = expand(np.zeros(len(some), np.int64), counts).astype(np.uint32)
        gone = gone[(np.repeat(mask[some], counts) >> bit & np.uint32(1)).astype(bool)]
        change = np.zeros(sizes.sum() + 1, np.int32)
        change[gone] += 1
        change[gone + length] -= 1
        covered = np.cumsum(change[:-1], dtype=np.int32) > 0
        removed, spans = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i in np.unique(np.searchsorted(base + sizes, gone, "right")).tolist():
            marks = covered[base[i]:base[i] + sizes[i]]
            removed[i], spans[i] = np.count_nonzero(marks), np.count_nonzero(np.diff(marks, prepend=False) & marks)
            texts[i] = np.frombuffer(texts[i], np.uint8)[~marks].tobytes()
            if not as_bytes:
                texts[i] = texts[i].decode(errors="ignore").encode()
        left = pa.array(texts, pa.binary())
        new = {text: left if as_bytes else left.cast(pa.string()), "n_bytes": pa.array(sizes), "n_removed": pa.array(removed),
               "n_spans": pa.array(spans)}
        return pa.table({f.name: new[f.name] if f.name in new else part[f.name] for f in schema})

    by_part = dealt.groupBy("_part")
    seeds = shared_seeds(dealt, parts, lambda part: Contexts(bodies(part), length).seed)
    sent = by_part.cogroup(seeds.groupBy("_part")).applyInArrow(send, T.StructType(T._parse_datatype_string(
        "bucket long, sender long, size long, contexts binary, counts binary, seeds binary, hashes binary, split binary").fields
        + [T.StructField("first", T.ArrayType(id_type))]))
    answers = sent.groupBy("bucket").applyInArrow(compare, "_part long, hashes binary, masks binary, split binary")
    return by_part.cogroup(answers.groupBy("_part")).applyInArrow(remove, schema)
