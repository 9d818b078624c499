"""Number of tokens of every document, by a lookup in two tiers.

The token counts of frequent words come from a small table that is broadcast;
each worker encodes other words when it first meets them and remembers them.
No word leaves its task, so there is no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.columns import texts, with_columns
from forumtone.llm.tokenizers_cache import CACHED_CHARS, PIECE, PieceCache, encode_pieces, load

#: Entries of the broadcast table, and about how many documents it is chosen from.  The counts that
#: ``count_tokens`` returns don't depend on either.
FREQUENT_PIECES, SAMPLED_DOCS = 30_000, 2_000


def frequent_piece_lengths(docs: DataFrame, path: str, text: str = "text") -> dict[str, int]:
    """Token counts of the pieces that are most frequent in a random sample of documents."""
    if not load(path)[1]:
        return {}
    sample = docs.select(F.col(text).alias("t")).sample(min(1.0, SAMPLED_DOCS / max(1, docs.count())), seed=1)
    pieces = sample.select(F.explode(F.regexp_extract_all("t", F.lit(PIECE), F.lit(0))).alias("piece"))
    top = pieces.where(F.length("piece") <= CACHED_CHARS).groupBy("piece").count().orderBy(F.desc("count"), "piece")
    found = [row["piece"] for row in top.limit(FREQUENT_PIECES).collect()]
    return dict(zip(found, map(len, encode_pieces(path, found)))) if found else {}


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes and n_tokens, which replace columns of those names.

    ``path`` names a tokenizer file (.json or .model) that every machine can
    read.  No special tokens are added; their strings inside a text are treated
    as the library does by default.  A null text counts as empty.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_piece_lengths(docs, path, text))

    def make():
        cache = PieceCache(path, len, frequent.value)

        def count(batch: pa.RecordBatch) -> list:
            bodies = texts(batch, text)
            return [[len(b.encode()) for b in bodies], [sum(cache.values(b)) for b in bodies]]

        return count

    return with_columns(docs, "n_bytes long, n_tokens long", make)
