"""Tokenize texts and score them against a ``Lexicon``.

The main path keeps scoring stateless and shuffle-free: each text's token
array is filtered against the word sets, which Spark evaluates as hash-set
lookups inside the task.  Tokens are computed once, in their own projection,
and reused by every count.

When a lexicon is too large to ship to tasks, ``polarity_counts`` explodes
the tokens of each distinct text, joins them with the lexicon table, sums per
text and joins the counts back.  A count depends on the text alone, so no row
id is needed, and adaptive execution splits a text that very many rows share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions import sentiment as N
from forumtone.functions.text import tokenize
from forumtone.sources.lexicon import Lexicon

SCORE_COLUMNS = ["pos_score", "neg_score", "n_tokens", "tot_score", "avg_score", "sentiment_label"]


def with_tokens(df: DataFrame, text: str, out: str = "tokens") -> DataFrame:
    """Add the token array of column ``text``."""
    return df.withColumn(out, tokenize(F.col(text)))


def polarity_counts(df: DataFrame, lexicon: Lexicon, tokens: str = "tokens") -> DataFrame:
    """Add ``pos_score`` and ``neg_score``: list matches per text, repeats counted."""
    if lexicon.inline:
        return df.withColumns({
            "pos_score": N.count_in(tokens, lexicon.positive_sql),
            "neg_score": N.count_in(tokens, lexicon.negative_sql),
        })
    df = df.withColumn("__text", F.sha2(F.array_join(tokens, " "), 256))
    words = lexicon.table.select(
        F.col("word").alias("__word"), F.col("pos").cast("int").alias("__pos"), F.col("neg").cast("int").alias("__neg")
    )
    hits = (
        df.select("__text", tokens).dropDuplicates(["__text"]).select("__text", F.explode(F.col(tokens)).alias("__word"))
        .join(words, "__word")
        .groupBy("__text")
        .agg(F.sum("__pos").cast("int").alias("__p"), F.sum("__neg").cast("int").alias("__n"))
    )
    zero = F.when(F.col(tokens).isNotNull(), F.lit(0))
    return (
        df.join(hits, "__text", "left")
        .withColumn("pos_score", F.coalesce(F.col("__p"), zero))
        .withColumn("neg_score", F.coalesce(F.col("__n"), zero))
        .drop("__p", "__n", "__text")
    )


def sentiment_scores(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add ``n_tokens``, ``tot_score``, ``avg_score`` and ``sentiment_label``."""
    n = N.token_count(F.col(tokens))
    tot = N.total_score(F.col("pos_score"), F.col("neg_score"))
    df = df.withColumns({"n_tokens": n, "tot_score": tot})
    return df.withColumns({
        "avg_score": N.average_score(F.col("tot_score"), F.col("n_tokens")),
        "sentiment_label": N.sentiment_label(F.col("tot_score"), F.col("n_tokens")),
    })


def score_text(df: DataFrame, text: str, lexicon: Lexicon,
               keep_tokens: bool = False) -> DataFrame:
    """Tokenize ``text`` and add every score column."""
    scored = sentiment_scores(polarity_counts(with_tokens(df, text), lexicon))
    return scored if keep_tokens else scored.drop("tokens")


def lexicon_match(df: DataFrame, lexicon: Lexicon, tokens: str = "tokens",
                  carry: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: carried columns, position, token, pos, neg.

    ``pos`` and ``neg`` are 1 when the token equals an entry of that list.
    Texts without tokens give no rows.
    """
    carry = carry or []
    exploded = df.select(*carry, F.posexplode(F.col(tokens)).alias("position", "token"))
    exploded = exploded.withColumn("position", F.col("position").cast("int"))
    if lexicon.inline:
        return exploded.withColumns({
            "pos": N.is_in("token", lexicon.positive_sql),
            "neg": N.is_in("token", lexicon.negative_sql),
        })
    words = lexicon.table.select(
        F.col("word").alias("token"), F.col("pos").cast("int").alias("__pos"), F.col("neg").cast("int").alias("__neg")
    )
    return (
        exploded.join(words, "token", "left")
        .withColumn("pos", F.coalesce(F.col("__pos"), F.lit(0)))
        .withColumn("neg", F.coalesce(F.col("__neg"), F.lit(0)))
        .drop("__pos", "__neg")
    )
