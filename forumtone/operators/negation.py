"""Scores in which a list word behind a negation counts for the other side: "not a good day" isn't positive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions.sentiment import in_list_sql
from forumtone.sources.lexicon import Lexicon

# How many tokens a negation reaches ahead.
REACH = 3


def negated_counts(df: DataFrame, lexicon: Lexicon, negators: Sequence[str], reach: int = REACH, tokens: str = "tokens") -> DataFrame:
    """Add ``pos_score``, ``neg_score`` and ``turned``: list matches per text after negation.

    A match is turned to the other side if any of the ``reach`` tokens before it
    is a negator, once however many there are.  Negators can be list words too.
    ``turned`` counts the tokens turned that are on a list; without negators the plain
    counts result.
    """
    negated = "false"
    if negators:
        negated = f"exists(slice(`{tokens}`, greatest(i + 1 - {reach}, 1), least(i, {reach})), x -> x IN {in_list_sql(negators)})"
    df = df.withColumn("__negated", F.expr(f"transform(`{tokens}`, (w, i) -> {negated})"))
    if lexicon.inline:
        on = {side: "false" if words == "()" else f"w IN {words}" for side, words in (("pos", lexicon.positive_sql), ("neg", lexicon.negative_sql))}
        count = lambda test: F.expr(f"CAST(size(filter(`{tokens}`, (w, i) -> {test})) AS INT)")
        return df.withColumns({
            "pos_score": count(f"if(__negated[i], {on['neg']}, {on['pos']})"),
            "neg_score": count(f"if(__negated[i], {on['pos']}, {on['neg']})"),
            "turned": count(f"__negated[i] AND ({on['pos']} OR {on['neg']})"),
        }).drop("__negated")
    # counts depend on the text alone, so texts that repeat are met with the word list once
    df = df.withColumn("__text", F.sha2(F.array_join(tokens, " "), 256))
    words = df.dropDuplicates(["__text"]).select("__text", F.explode(F.arrays_zip(F.col(tokens).alias("word"), F.col("__negated").alias("turn"))).alias("t"))
    hits = words.select("__text", "t.word", "t.turn").join(lexicon.table, "word").groupBy("__text").agg(
        F.count_if(F.when(F.col("turn"), F.col("neg")).otherwise(F.col("pos"))).alias("__p"),
        F.count_if(F.when(F.col("turn"), F.col("pos")).otherwise(F.col("neg"))).alias("__n"),
        F.count_if(F.col("turn") & (F.col("pos") | F.col("neg"))).alias("__t"))
    filled = {name: F.coalesce(F.col(c), F.lit(0)).cast("int") for name, c in (("pos_score", "__p"), ("neg_score", "__n"), ("turned", "__t"))}
    return df.join(hits, "__text", "left").withColumns(filled).drop("__p", "__n", "__t", "__text", "__negated")
