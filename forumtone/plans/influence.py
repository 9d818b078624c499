"""Influence of authors: who is answered and commented on, where replies from influential authors count for more.

Each reply links its author to the author of the post it replies to.  An
author passes 85 % of their influence on along their links and everyone gets
the same small amount on top.  Influence that reaches an author who never
replies is shared among all, which only scales the result, so it is left out
of the rounds and made up for at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.session import keep_once

#: The part of an author's influence that goes on to those they reply to.
PASSED_ON = 0.85
#: Rounds end once no author gains more than this, where the least total is 1.
LEAST_GAIN = 1e-5


def reply_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(source, target, links): how often an author replied to another.

    Copies of a reply count once.  A post with several owners links to each.
    Replies to oneself, unknown authors and unknown posts are left out.
    """
    answers = posts.where(F.col("postTypeId") == 2).select(
        F.lit(S.POST_KEY).alias("kind"), F.col("postId").alias("id"), F.col("ownerUserId").alias("source"), F.col("parentId").alias("post"))
    remarks = comments.select(
        F.lit(S.COMMENT_KEY).alias("kind"), F.col("commentId").alias("id"), F.col("userId").alias("source"), F.col("postId").alias("post"))
    replies = answers.unionByName(remarks).where("source > 0 AND post > 0").distinct()
    owners = posts.where("ownerUserId > 0").select(F.col("postId").alias("post"), F.col("ownerUserId").alias("target")).distinct()
    # counted before the join, so that a post with very many replies sends one row for each author
    counted = replies.groupBy("source", "post").agg(F.count(F.lit(1)).alias("links"))
    return counted.join(owners, "post").where("source != target").groupBy("source", "target").agg(F.sum("links").alias("links"))


def author_influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(author_id, replies, influence) for every author with a link; the mean influence is 1.

    Links of an author are never gathered: shares are summed before the shuffle,
    and adaptive execution splits the links of authors who reply to very many.
    The rounds don't broadcast their authors, as that would send them all through the driver each time.
    """
    links = keep_once(reply_links(posts, comments))
    sent = links.groupBy("source").agg(F.sum("links").alias("sent"))
    shares = keep_once(links.join(sent, "source").select("source", "target", (PASSED_ON * F.col("links") / F.col("sent")).alias("share")))
    ends = links.select(F.col("source").alias("author_id"), F.lit(0).cast("long").alias("links")).unionByName(
        links.select(F.col("target").alias("author_id"), "links"))
    authors = ends.groupBy("author_id").agg(F.sum("links").alias("replies"))
    state = keep_once(authors.withColumns({"total": F.lit(1.0), "gain": F.lit(1.0)}))
    while (state.agg(F.max("gain")).first()[0] or 0) > LEAST_GAIN:
        giving = state.where("gain > 0").select(F.col("author_id").alias("source"), "gain")
        gained = shares.join(giving.hint("merge"), "source").groupBy(F.col("target").alias("author_id")).agg(
            F.sum(F.col("share") * F.col("gain")).alias("gained"))
        gain = F.coalesce("gained", F.lit(0.0))
        state = keep_once(state.join(gained.hint("merge"), "author_id", "left").select(
            "author_id", "replies", (F.col("total") + gain).alias("total"), gain.alias("gain")))
    mean = state.agg(F.avg("total")).first()[0] or 1.0
    return state.select("author_id", "replies", (F.col("total") / mean).alias("influence"))
