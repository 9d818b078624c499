"""Reports over the stored posts and comments tables.

Every report is a DataFrame plan over the tables (or any DataFrame with the
same columns); aggregations are partially computed before each shuffle, so a
hot label, tag, day or author costs one small partial row per task.  Reports
that count posts per tag use distinct post ids, so repeated rows and rows
multiplied by duplicate user ids count once there; the other reports count
every stored row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.functions import sentiment as N
from forumtone.functions.text import split_tags
from forumtone.functions.timestamps import instant_literal, utc_date

POSITIVE_LABELS = [N.POSITIVE, N.VERY_POSITIVE]
NEGATIVE_LABELS = [N.NEGATIVE, N.VERY_NEGATIVE]

# The date range of the daily posts chart.
DEFAULT_RANGE = (_dt.date(2019, 3, 31), _dt.date(2019, 5, 2))


# ----------------------------------------------------------------- labels

def sentiment_distribution(table: DataFrame) -> DataFrame:
    """Rows per sentiment label as (sentiment_label, Counter), fewest first."""
    return (
        table.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("Counter"))
        .orderBy("Counter", "sentiment_label")
    )


def round_share(count: str, total: str) -> Column:
    """``100 * count / total`` rounded to 2 decimals, an exact tie going to even.

    Computed on integers (hundredths of a percent) so that exact ties are
    recognised, which floating-point division cannot guarantee.
    """
    q = f"(({count} * 10000) div {total})"
    r = f"(({count} * 10000) - {q} * {total})"
    up = f"(2 * {r} > {total} OR (2 * {r} = {total} AND {q} % 2 = 1))"
    return F.expr(f"CAST({q} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) / 100.0")


def sentiment_share(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each label's percentage of all posts and of all comments.

    Columns: rowKey, sentiment_label, Counter, share.  Posts and comments
    have separate denominators.
    """
    counts = (
        posts.select(F.lit(S.POST_KEY).alias("rowKey"), "sentiment_label")
        .unionByName(comments.select(F.lit(S.COMMENT_KEY).alias("rowKey"), "sentiment_label"))
        .groupBy("rowKey", "sentiment_label").agg(F.count(F.lit(1)).alias("Counter"))
    )
    # One row per (rowKey, label): at most twelve rows reach the window.
    with_total = counts.withColumn("__total", F.sum("Counter").over(Window.partitionBy("rowKey")))
    return with_total.select(
        "rowKey", "sentiment_label", "Counter", round_share("Counter", "__total").alias("share"),
    ).orderBy("rowKey", "sentiment_label")


# ----------------------------------------------------------------- days

def daily_counts(table: DataFrame, created: str) -> DataFrame:
    """Rows per UTC creation date as (Date, count), ordered by Date."""
    return (
        table.groupBy(utc_date(F.col(created)).alias("Date")).agg(F.count(F.lit(1)).alias("count"))
        .orderBy("Date")
    )


def daily_post_counts(posts: DataFrame) -> DataFrame:
    return daily_counts(posts, "creationDateTime")


def daily_comment_counts(comments: DataFrame) -> DataFrame:
    return daily_counts(comments, "creationDate")


def daily_posts_in_range(posts: DataFrame, start: _dt.date = DEFAULT_RANGE[0],
                         end: _dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    """Daily post counts for ``start`` <= Date <= ``end``.

    The range is applied to the creation timestamp itself, so the filter can
    reach the Parquet scan.
    """
    lo = _dt.datetime.combine(start, _dt.time(0))
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time(0))
    ts = F.col("creationDateTime")
    return daily_post_counts(posts.where((ts >= instant_literal(lo)) & (ts < instant_literal(hi))))


def daily_sentiment_mix(posts: DataFrame) -> DataFrame:
    """Posts per (UTC creation date, label) as (Date, sentiment_label, count)."""
    return (
        posts.groupBy(utc_date(F.col("creationDateTime")).alias("Date"), "sentiment_label")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("Date", "sentiment_label")
    )


# ----------------------------------------------------------------- tags

def post_tags(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per (post row, tag) with the given columns."""
    return posts.select(F.explode(split_tags(F.col("tags"))).alias("tag"), *columns)


def top_tags_by_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags carried by the most distinct posts, ties by tag."""
    per_tag = (
        post_tags(posts, "postId").distinct()
        .groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    )
    return per_tag.orderBy(F.desc("posts"), "tag").limit(k)


def top_posts_by_views(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts as (postId, title, viewCount).

    Each post id counts once, with its greatest viewCount and, among rows
    with that count, its smallest title; ties go to the smaller post id.
    """
    best = F.min(F.struct((-F.col("viewCount").cast("decimal(20,0)")).alias("neg_views"), F.col("title").alias("title")))
    per_post = posts.groupBy("postId").agg(best.alias("best")).select(
        "postId", F.col("best.title").alias("title"), (-F.col("best.neg_views")).cast("long").alias("viewCount")
    )
    return per_post.orderBy(F.desc("viewCount"), "postId").limit(k)


def _tag_post_scores(posts: DataFrame) -> DataFrame:
    """Distinct (tag, postId, avg_score) with a non-NULL score."""
    return post_tags(posts, "postId", "avg_score").where(F.col("avg_score").isNotNull()).distinct()


def tag_mean_scores(posts: DataFrame) -> DataFrame:
    """Per tag: scored distinct posts and the mean over distinct (post, score) pairs."""
    return _tag_post_scores(posts).groupBy("tag").agg(
        F.count_distinct("postId").alias("scored_posts"),
        F.avg(F.col("avg_score").cast("double")).alias("mean_score"),
    )


def extreme_sentiment_tags(posts: DataFrame, n: int = 10, min_posts: int = 1) -> DataFrame:
    """The ``n`` tags with the highest and the ``n`` with the lowest mean score.

    Each side ranks by the mean rounded to 6 decimals, ties by tag; a tag on
    both sides appears once.
    """
    means = tag_mean_scores(posts).where(F.col("scored_posts") >= min_posts)
    rounded = F.round(F.col("mean_score"), 6)
    top = means.orderBy(rounded.desc(), F.col("tag")).limit(n)
    bottom = means.orderBy(rounded.asc(), F.col("tag")).limit(n)
    return top.unionByName(bottom).select("tag", "mean_score").dropDuplicates(["tag"]).orderBy(F.desc("mean_score"), "tag")


def tag_sentiment_summary(posts: DataFrame) -> DataFrame:
    """Every tag: distinct posts, mean score, positive and negative posts.

    The mean is over distinct (post, score) pairs, as in ``tag_mean_scores``.
    """
    label, score = F.col("sentiment_label"), F.col("avg_score").cast("double")
    marks = [F.max("is_pos").alias("is_pos"), F.max("is_neg").alias("is_neg")]
    per_score = (
        post_tags(posts, "postId", "avg_score", "sentiment_label")
        .select("tag", "postId", "avg_score", label.isin(POSITIVE_LABELS).cast("int").alias("is_pos"),
                label.isin(NEGATIVE_LABELS).cast("int").alias("is_neg"))
        .groupBy("tag", "postId", "avg_score").agg(*marks)
    )
    per_post = per_score.groupBy("tag", "postId").agg(F.sum(score).alias("score"), F.count("avg_score").alias("scores"), *marks)
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.try_divide(F.sum("score"), F.sum("scores")).alias("mean_score"),
        F.sum("is_pos").cast("long").alias("positive"),
        F.sum("is_neg").cast("long").alias("negative"),
    )


# ----------------------------------------------------------------- people and places

def _both_tables(posts: DataFrame, comments: DataFrame, *columns: Column) -> DataFrame:
    p = posts.select(F.lit(S.POST_KEY).alias("rowKey"), F.col("ownerUserId").alias("author_id"), *columns)
    c = comments.select(F.lit(S.COMMENT_KEY).alias("rowKey"), F.col("userId").alias("author_id"), *columns)
    return p.unionByName(c)


def sentiment_by_location(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows per (rowKey, location, label); locations compare exactly as stored."""
    rows = _both_tables(posts, comments, F.col("location"), F.col("sentiment_label"))
    return rows.groupBy("rowKey", "location", "sentiment_label").agg(F.count(F.lit(1)).alias("Counter"))


def author_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (author_id, userName): stored posts, stored comments and mean score."""
    rows = _both_tables(posts, comments, F.col("userName"), F.col("avg_score"))
    return rows.groupBy("author_id", "userName").agg(
        F.sum((F.col("rowKey") == S.POST_KEY).cast("long")).alias("posts"),
        F.sum((F.col("rowKey") == S.COMMENT_KEY).cast("long")).alias("comments"),
        F.avg(F.col("avg_score").cast("double")).alias("mean_score"),
    )


def post_comment_sentiment(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post id found in the comments: comments, mean score, negatives, post_found.

    Comments are aggregated before the join, so a post that draws a large
    share of all comments reaches the join as a single row.
    """
    per_post = comments.groupBy("postId").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.col("avg_score").cast("double")).alias("mean_score"),
        F.sum(F.col("sentiment_label").isin(NEGATIVE_LABELS).cast("long")).alias("negative"),
    )
    known = posts.select("postId").distinct().withColumn("__found", F.lit(True))
    return per_post.join(known, "postId", "left").select(
        "postId", "comments", "mean_score", "negative",
        F.coalesce(F.col("__found"), F.lit(False)).alias("post_found"),
    )


def unmatched_authors(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Per (rowKey, author_id) that no user record has: number of stored rows."""
    per_author = _both_tables(posts, comments).groupBy("rowKey", "author_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = users.select(F.col("id").alias("author_id")).where(F.col("author_id").isNotNull()).distinct()
    return per_author.join(ids, "author_id", "left_anti").select("rowKey", "author_id", "rows")


# ----------------------------------------------------------------- threads

def sentiment_by_post_type(posts: DataFrame) -> DataFrame:
    """Rows per (postTypeId, label): how questions, answers and wiki posts differ in tone."""
    return posts.groupBy("postTypeId", "sentiment_label").agg(F.count(F.lit(1)).alias("Counter"))


def question_answer_sentiment(posts: DataFrame) -> DataFrame:
    """Per question with answers in the table: its own score and its answers' scores.

    Answers (postTypeId 2) are aggregated by parentId before the join, so a
    question with very many answers reaches the join as one row.  A question
    stored several times counts once, with its mean score over distinct
    (postId, avg_score) pairs.  Columns: postId, question_score,
    answers (distinct answer ids), answers_mean_score, negative_answers.
    """
    answers = (
        posts.where(F.col("postTypeId") == 2)
        .groupBy("parentId", "postId")
        .agg(
            F.avg(F.col("avg_score").cast("double")).alias("__score"),
            F.max(F.col("sentiment_label").isin(NEGATIVE_LABELS).cast("int")).alias("__neg"),
        )
        .groupBy(F.col("parentId").alias("postId"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.avg("__score").alias("answers_mean_score"),
            F.sum("__neg").cast("long").alias("negative_answers"),
        )
    )
    questions = (
        posts.where(F.col("postTypeId") == 1)
        .select("postId", "avg_score").distinct()
        .groupBy("postId").agg(F.avg(F.col("avg_score").cast("double")).alias("question_score"))
    )
    return questions.join(answers, "postId").select(
        "postId", "question_score", "answers", "answers_mean_score", "negative_answers"
    )
