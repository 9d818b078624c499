"""Column expressions that score token arrays against two word lists.

A text's score is built from three integers: the number of tokens that are on
the positive list, the number on the negative list (a word on both lists
counts on both sides) and the number of tokens.  From them:

* ``tot_score = pos_score - neg_score``;
* ``avg_score = tot_score / n_tokens`` as a 32-bit float, NULL for no tokens;
* one of six labels, decided with integer arithmetic so that the boundaries
  behave exactly as the original float comparisons did: -0.05 is NEGATIVE and
  -0.3 is VERY_NEGATIVE, while 0.05 is POSITIVE and 0.3 is VERY_POSITIVE.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six sentiment labels, from no tokens through most negative.
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
VERY_POSITIVE = "VERY_POSITIVE"
POSITIVE = "POSITIVE"
NEUTRAL = "NEUTRAL"
NEGATIVE = "NEGATIVE"
VERY_NEGATIVE = "VERY_NEGATIVE"

LABELS = (NOT_UNDERSTOOD, VERY_POSITIVE, POSITIVE, NEUTRAL, NEGATIVE, VERY_NEGATIVE)

# Each label and the label it becomes when the two word lists are swapped.
MIRRORED_LABEL = {
    NOT_UNDERSTOOD: NOT_UNDERSTOOD,
    VERY_POSITIVE: VERY_NEGATIVE,
    POSITIVE: NEGATIVE,
    NEUTRAL: NEUTRAL,
    NEGATIVE: POSITIVE,
    VERY_NEGATIVE: VERY_POSITIVE,
}


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_sql(words: Iterable[str]) -> str:
    """``(w1, w2, ...)`` for an ``IN`` test; sorted so plans are repeatable."""
    return "(" + ", ".join(sql_string(w) for w in sorted(set(words))) + ")"


def count_in(tokens: str, words: Iterable[str] | str) -> Column:
    """Number of elements of array column ``tokens`` found in ``words``, repeats counted.

    The word set becomes an ``InSet`` hash lookup inside the lambda, so the
    count needs no shuffle, no state and no join.  The expression is built
    from SQL text in one call, which keeps plan construction fast for lists
    of thousands of words.  ``words`` may be given pre-rendered by
    ``in_list_sql``.  An empty set counts 0.
    """
    listed = words if isinstance(words, str) else in_list_sql(words)
    if listed == "()":
        return F.when(F.col(tokens).isNotNull(), F.lit(0))
    return F.expr(f"CAST(size(filter(`{tokens}`, w -> w IN {listed})) AS INT)")


def is_in(column: str, words: Iterable[str] | str) -> Column:
    """1 when the string column ``column`` equals one of ``words``, else 0."""
    listed = words if isinstance(words, str) else in_list_sql(words)
    if listed == "()":
        return F.lit(0)
    return F.expr(f"CAST(`{column}` IN {listed} AS INT)")


def token_count(tokens: Column) -> Column:
    """Number of tokens as an INT."""
    return F.size(tokens).cast("int")


def total_score(pos_score: Column, neg_score: Column) -> Column:
    return (pos_score - neg_score).cast("int")


def average_score(tot_score: Column, n_tokens: Column) -> Column:
    """``tot / n`` as a 32-bit float; NULL rather than NaN when ``n`` is 0."""
    return F.try_divide(tot_score.cast("double"), n_tokens.cast("double")).cast("float")


def sentiment_label(tot_score: Column, n_tokens: Column) -> Column:
    """One of the six labels; the first matching rule wins."""
    t = tot_score.cast("long")
    n = n_tokens.cast("long")
    return (
        F.when(n == 0, F.lit(NOT_UNDERSTOOD))
        .when(t * 10 >= n * 3, F.lit(VERY_POSITIVE))
        .when(t * 20 >= n, F.lit(POSITIVE))
        .when(t * 20 > -n, F.lit(NEUTRAL))
        .when(t * 10 > n * -3, F.lit(NEGATIVE))
        .otherwise(F.lit(VERY_NEGATIVE))
    )
