"""Positive and negative word lists.

A word list is one entry per line, used exactly as written: no trimming and
no case folding, so entries with capitals, hyphens, apostrophes or trailing
spaces can never equal a token.  An entry listed twice counts once, and a word
on both lists counts on both sides.

The lists are small and of bounded size, so scoring ships them to every task
as literal hash sets (see ``Lexicon``) after checking their size.  Beyond the
bound, scoring falls back to a join against the lexicon table.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.functions.sentiment import in_list_sql

POSITIVE = "positive"
NEGATIVE = "negative"

# Largest lexicon (distinct entries over both lists) shipped to tasks as
# literal sets; a larger one is scored by a join instead.
MAX_INLINE_WORDS = 200_000

WORD_LISTS_SCHEMA = "list_name STRING, line_no INT, entry STRING"


def read_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """A stored word-list table (list_name, line_no, entry)."""
    return spark.read.parquet(path).select("list_name", "line_no", "entry")


def read_word_list_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """Word-list text files as (list_name, line_no, entry).

    Each file is read whole so that lines can be numbered; word lists are
    small.  CRLF and LF line ends are both accepted, and a final line end
    does not make an extra empty entry.
    """
    def one(path: str, name: str) -> DataFrame:
        text = spark.read.text(path, wholetext=True)
        body = F.regexp_replace(F.col("value"), r"(\r?\n)$", "")
        lines = F.split(body, r"\r?\n")
        return text.select(F.posexplode(lines).alias("pos", "entry")).select(
            F.lit(name).alias("list_name"),
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "entry",
        )

    return one(positive_path, POSITIVE).unionByName(one(negative_path, NEGATIVE))


def lexicon_table(word_lists: DataFrame) -> DataFrame:
    """One row per distinct entry: (word, pos, neg) with a flag per list."""
    return word_lists.groupBy(F.col("entry").alias("word")).agg(
        F.max(F.col("list_name") == POSITIVE).alias("pos"),
        F.max(F.col("list_name") == NEGATIVE).alias("neg"),
    )


def swap_lists(word_lists: DataFrame) -> DataFrame:
    """The same lines with the positive and negative lists exchanged."""
    swapped = (
        F.when(F.col("list_name") == POSITIVE, F.lit(NEGATIVE))
        .when(F.col("list_name") == NEGATIVE, F.lit(POSITIVE))
        .otherwise(F.col("list_name"))
    )
    return word_lists.withColumn("list_name", swapped)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Word lists ready for scoring.

    ``table`` is the (word, pos, neg) DataFrame.  ``positive`` and
    ``negative`` hold the words as Python sets when the lexicon is within
    ``MAX_INLINE_WORDS``; otherwise they are None and scoring joins against
    ``table``.
    """

    table: DataFrame
    positive: frozenset[str] | None
    negative: frozenset[str] | None

    @property
    def inline(self) -> bool:
        return self.positive is not None

    @functools.cached_property
    def positive_sql(self) -> str:
        return in_list_sql(self.positive or ())

    @functools.cached_property
    def negative_sql(self) -> str:
        return in_list_sql(self.negative or ())

    def swapped(self) -> "Lexicon":
        table = self.table.select(
            "word", F.col("neg").alias("pos"), F.col("pos").alias("neg")
        )
        return Lexicon(table, self.negative, self.positive)


def load_lexicon(word_lists: DataFrame, max_inline_words: int = MAX_INLINE_WORDS) -> Lexicon:
    """Build a ``Lexicon``; the words come to the driver only after a size check."""
    table = lexicon_table(word_lists)
    size = table.count()
    if size > max_inline_words:
        return Lexicon(table, None, None)
    rows = table.collect()
    positive = frozenset(r.word for r in rows if r.pos)
    negative = frozenset(r.word for r in rows if r.neg)
    return Lexicon(table, positive, negative)
