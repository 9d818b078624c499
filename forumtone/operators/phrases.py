"""List entries of several words, found wherever their tokens follow each other in a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest phrase list that is broadcast: rows, and bytes of text, both measured.
BROADCAST_PHRASES = 1_000_000
BROADCAST_BYTES = 64 << 20


def phrase_matches(texts: DataFrame, phrases: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per occurrence of a phrase: the columns of ``texts`` but its tokens, then position, phrase, pos and neg.

    ``phrases`` holds (phrase, pos, neg): tokens joined by single spaces, and 0 or 1
    for each list; every phrase stands there once.  ``position`` is that of the
    first token, from 0.  Occurrences may overlap and lie within each other.

    Each text is cut into its runs of as many tokens as the phrases have, and
    these are looked up.  A list within the measured bounds is sent to the texts,
    which then aren't shuffled; with a longer one both sides meet by phrase, and
    as each phrase stands there once, Spark can split those that are very frequent.
    """
    words = F.size(F.split("phrase", " "))
    entries, size, lengths = phrases.agg(F.count(F.lit(1)), F.sum(F.octet_length("phrase")), F.collect_set(words)).first()
    carried = [c for c in texts.columns if c != tokens]
    lengths = F.array(*[F.lit(n) for n in sorted(lengths)]) if lengths else F.array().cast("array<int>")
    starts = texts.select(*carried, tokens, F.explode(lengths).alias("__n")).where(F.size(tokens) >= F.col("__n")).select(
        *carried, tokens, "__n", F.explode(F.sequence(F.lit(0), F.size(tokens) - F.col("__n"))).alias("position"))
    runs = starts.select(*carried, "position", F.array_join(F.slice(tokens, F.col("position") + 1, F.col("__n")), " ").alias("phrase"))
    small = entries <= BROADCAST_PHRASES and (size or 0) <= BROADCAST_BYTES
    found = runs.join(F.broadcast(phrases) if small else phrases, "phrase")
    return found.select(*carried, "position", "phrase", "pos", "neg")
