"""Packing of documents into training sequences of one length.

Documents are placed online by the sum-of-squares rule: of all windows that
still have room, a document goes to the fill level that leaves the smallest
sum of squared counts of partly filled windows per level.  Such a packing keeps
all levels in stock and so finds an exact fit for most documents.

Every task packs its own documents, so nothing is shuffled.  Documents longer
than a window fill whole windows first.  When a task ends, or holds
``MAX_OPEN`` partly filled windows, the emptiest are cut up to fill the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from forumtone.llm.columns import texts
from forumtone.llm.tokenizers_cache import packed, text_encoder

#: Partly filled windows that a task may hold.
MAX_OPEN = 8_192
#: Pieces in one output batch.
BATCH = 2_000


class Piece(NamedTuple):
    """Consecutive tokens of a document; ``ids`` are little-endian unsigned 32-bit numbers."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n:])


def _size(window: list[Piece]) -> int:
    return sum(len(p.ids) for p in window) // 4


class Packer:
    """Partly filled windows by fill level, and the number of them at each level."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def level_for(self, n: int) -> int:
        """The level to which ``n`` tokens should be added; 0 opens a window.  Ties go to the fullest."""
        levels = np.flatnonzero(self.counts[:self.size - n + 1])
        after = np.where(levels + n == self.size, 0, 2 * self.counts[levels + n] + 1)
        change = after - 2 * self.counts[levels] + 1
        best = len(levels) - 1 - int(np.argmin(change[::-1])) if len(levels) else -1
        return 0 if best < 0 or 2 * self.counts[n] + 1 < change[best] else int(levels[best])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a document's tokens; yields the windows that this fills."""
        while piece.length > self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        n = piece.length
        if n == self.size:
            yield [piece]
            return
        level = self.level_for(n)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + n == self.size:
            yield window
        else:
            self.windows[level + n].append(window)
            self.counts[level + n] += 1
            if self.counts.sum() >= MAX_OPEN:
                yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Fills the fullest windows with what the emptiest hold.

        One window at most stays partly filled.  The last one is cut into
        sequences whose lengths are powers of two, which need no padding.
        """
        left = [w for level in self.windows for w in level]
        self.__init__(self.size)
        first, end = 0, len(left)
        while first < end:
            window = left[end - 1]
            end -= 1
            room = self.size - _size(window)
            while room and first < end:
                piece = left[first].pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    left[first].append(rest)
                window.append(piece)
                room -= piece.length
                first += not left[first]
            if not room:
                yield window
            elif last:
                yield from powers_of_two(window, self.size - room)
            else:
                self.windows[self.size - room].append(window)
                self.counts[self.size - room] += 1


def powers_of_two(window: list[Piece], n: int) -> Iterator[list[Piece]]:
    """A window's pieces as sequences whose lengths are the powers of two in ``n``, largest first."""
    rest = window[::-1]
    while n:
        room = 1 << (n.bit_length() - 1)
        n -= room
        sequence = []
        while room:
            piece = rest.pop()
            if piece.length > room:
                piece, more = piece.cut(room)
                rest.append(more)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def pack_documents(docs: DataFrame, path: str, size: int = 1024, end_token: int = 0, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, start, length, ids, doc_tokens, sequence_id and offset.

    ``path`` names a tokenizer file that every machine can read.  A document is
    its tokens and then ``end_token``; a null text has only the latter.  ``ids``
    holds little-endian unsigned 32-bit numbers.  Rows with the same id are
    packed as documents of their own.  Sequences hold ``size`` tokens, but for a
    few in each task, whose lengths are powers of two.
    """
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType), *T._parse_datatype_string(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").fields])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = text_encoder(path), Packer(size), packed([end_token])

        def filled() -> Iterator[list[Piece]]:
            for batch in batches:
                for key, body in zip(batch.column(0).to_pylist(), texts(batch, text)):
                    ids = encode(body) + end
                    yield from packer.add(Piece(key, 0, ids, len(ids) // 4))
            yield from packer.close()

        rows, number = [], TaskContext.get().partitionId() << 40
        for window in filled():
            offset = 0
            for piece in window:
                rows.append((piece.doc, piece.start, piece.length, piece.ids, piece.doc_tokens, number, offset))
                offset += piece.length
            number += 1
            if len(rows) >= BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return docs.select(doc_id, text).mapInArrow(pack, schema)
