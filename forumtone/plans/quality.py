"""Data-quality reports on the inputs: word lists, user ids and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.plans.reports import NEGATIVE_LABELS, POSITIVE_LABELS
from forumtone.sources.dumps import origin_of
from forumtone.sources.lexicon import MAX_INLINE_WORDS, NEGATIVE, POSITIVE

# A list entry can equal a token only if it is made of these characters.
TOKEN_ENTRY = r"^[a-z_]+\z"


def lexicon_validation(word_lists: DataFrame) -> DataFrame:
    """Word-list lines with an issue: (list_name, line_no, entry, issue).

    The first issue that applies is reported: ``empty``, ``duplicate`` (the
    entry is on an earlier line of the same list), ``never_matches`` (it has
    a character no token can contain) or ``in_both_lists``.
    """
    # The first line of each entry per list, aggregated rather than windowed so
    # that an entry repeated on very many lines never lands in one task whole.
    # Both lookups hold one row per distinct entry; they are broadcast when
    # that count is within the bound for shipping a lexicon to every task.
    distinct_entries = word_lists.select("list_name", "entry").distinct().count()
    ship = F.broadcast if distinct_entries <= MAX_INLINE_WORDS else (lambda df: df)
    first = word_lists.groupBy(
        F.col("list_name").alias("__fl"), F.col("entry").alias("__fe")
    ).agg(F.min("line_no").alias("__first"))
    lines = word_lists.join(
        ship(first), (F.col("list_name") == F.col("__fl")) & (F.col("entry") == F.col("__fe"))
    ).drop("__fl", "__fe")
    other = word_lists.select(
        F.col("entry").alias("__entry"),
        F.when(F.col("list_name") == POSITIVE, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE)).alias("__list"),
    ).distinct().withColumn("__other", F.lit(True))
    joined = lines.join(
        ship(other), (F.col("entry") == F.col("__entry")) & (F.col("list_name") == F.col("__list")), "left"
    )
    entry = F.col("entry")
    issue = (
        F.when(entry == "", F.lit("empty"))
        .when(F.col("line_no") > F.col("__first"), F.lit("duplicate"))
        .when(~entry.rlike(TOKEN_ENTRY), F.lit("never_matches"))
        .when(F.col("__other").isNotNull(), F.lit("in_both_lists"))
    )
    return (
        joined.select("list_name", "line_no", "entry", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .orderBy("list_name", "line_no")
    )


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """User ids held by more than one record: (id, rows, distinct_rows).

    ``distinct_rows`` counts distinct (name, location) pairs with NULL equal
    to NULL.
    """
    pairs = users.where(F.col("id").isNotNull()).groupBy("id", "name", "location").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        pairs.groupBy("id")
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def lexicon_word_counts(matches: DataFrame) -> DataFrame:
    """Per (list_name, word) that matches: occurrences and distinct texts.

    ``matches`` holds one row per token occurrence with origin, token, pos
    and neg, as made by ``operators.scoring.lexicon_match``.
    """
    sides = matches.where((F.col("pos") == 1) | (F.col("neg") == 1)).select(
        "origin",
        "token",
        F.explode(
            F.array_compact(F.array(
                F.when(F.col("pos") == 1, F.lit(POSITIVE)),
                F.when(F.col("neg") == 1, F.lit(NEGATIVE)),
            ))
        ).alias("list_name"),
    )
    return sides.groupBy("list_name", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("origin").alias("texts"),
    )


def reject_counts(parsed_by_source: dict[str, DataFrame]) -> DataFrame:
    """Accepted and rejected values per source: (source, accepted, rejected).

    Each input is a parse result with a ``reject_reason`` column.  A source
    without values has a row of zeros.
    """
    parts = [
        df.select(F.lit(name).alias("source"), F.col("reject_reason").isNull().alias("__ok"))
        for name, df in parsed_by_source.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("source").agg(
        F.sum(F.col("__ok").cast("long")).alias("accepted"),
        F.sum((~F.col("__ok")).cast("long")).alias("rejected"),
    )
    names = union.sparkSession.createDataFrame([(name,) for name in parsed_by_source], "source string")
    return names.join(counts, "source", "left").fillna(0, ["accepted", "rejected"])


def first_rejects(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per dump file: accepted and rejected data lines, and the origin of the first rejected one.

    ``parsed`` is the parse result of the data lines in ``lines``, with their
    file_name and line_no.  Files without data lines have zeros.
    """
    ok = F.col("reject_reason").isNull()
    files = lines.select("file_name").distinct().select("file_name", F.lit(None).cast("bigint").alias("line_no"),
                                                        F.lit(None).cast("boolean").alias("ok"))
    per_file = parsed.select("file_name", "line_no", ok.alias("ok")).unionByName(files).groupBy("file_name").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first"))
    origin = F.when(F.col("first").isNotNull(), origin_of(F.col("file_name"), F.col("first")))
    return per_file.select("file_name", "accepted", "rejected", origin.alias("first_rejected"))


def lexicon_candidates(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """Words on neither list, with how many texts hold them and which way those lean.

    ``texts`` has a row per text with ``tokens`` and ``sentiment_label``.  Per
    word: ``texts``, ``positive_texts``, ``negative_texts`` and ``lean``, its
    share of the positive texts over its share of the negative ones, each
    count raised by one: above 1 the word keeps positive company.
    """
    label = F.col("sentiment_label")
    marked = texts.select("tokens", label.isin(POSITIVE_LABELS).alias("pos"), label.isin(NEGATIVE_LABELS).alias("neg"))
    words = marked.select(F.explode(F.array_distinct("tokens")).alias("word"), "pos", "neg").groupBy("word").agg(
        F.count(F.lit(1)).alias("texts"), F.count_if("pos").alias("positive_texts"), F.count_if("neg").alias("negative_texts"))
    totals = marked.agg(F.count_if("pos").alias("p"), F.count_if("neg").alias("n"))
    share = lambda count, total: (F.col(count) + 1) / (F.col(total) + 1)
    listed = lists.select(F.col("entry").alias("word")).distinct()
    return words.join(listed, "word", "left_anti").join(F.broadcast(totals)).select(
        "word", "texts", "positive_texts", "negative_texts",
        (share("positive_texts", "p") / share("negative_texts", "n")).alias("lean"))


def reject_reasons(rejects_by_source: dict[str, DataFrame]) -> DataFrame:
    """Quarantined values per (source, reason), to see what breaks most often."""
    parts = [df.select(F.lit(name).alias("source"), "reason") for name, df in rejects_by_source.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))
