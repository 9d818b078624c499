"""Discussions in time order: a question, its answers and all their comments, with the running mean of their scores.

A discussion can hold a large share of all rows, so it isn't sorted in one
task.  All rows are cut into slices by thread and time, wherever a slice is
full; each slice is numbered and summed by itself and starts from what the
slices before it hold of the same thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.session import keep_once


def thread_rows(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(thread_id, rowKey, id, created, avg_score, sentiment_label), each once.

    An answer belongs to its question's thread and any other post to its own.
    A comment follows its post; if an id was used by posts of several threads, it
    is in each of them, and if the post isn't stored, the comment starts a thread by that id.
    """
    answer = (F.col("postTypeId") == 2) & (F.col("parentId") != S.MISSING_NUMBER)
    posts = posts.where(F.col("postId") != S.MISSING_NUMBER).withColumn(
        "thread_id", F.when(answer, F.col("parentId")).otherwise(F.col("postId")))
    comments = comments.where(~F.col("postId").isin(S.MISSING_NUMBER, S.MISSING_COMMENT_POST_ID))
    threads = posts.select("postId", "thread_id").distinct()
    columns = ["rowKey", "id", "created", "avg_score"]
    post_rows = posts.select("thread_id", F.lit(S.POST_KEY).alias("rowKey"), F.col("postId").alias("id"),
                             F.col("creationDateTime").alias("created"), "avg_score", "sentiment_label")
    comment_rows = comments.join(threads, "postId", "left").select(
        F.coalesce("thread_id", "postId").alias("thread_id"), F.lit(S.COMMENT_KEY).alias("rowKey"),
        F.col("commentId").alias("id"), F.col("creationDate").alias("created"), "avg_score", "sentiment_label")
    return post_rows.unionByName(comment_rows).groupBy("thread_id", *columns).agg(F.min("sentiment_label").alias("sentiment_label"))


def discussion_threads(posts: DataFrame, comments: DataFrame, slices: int | None = None) -> DataFrame:
    """Every thread's rows numbered by time, with the mean score so far.

    Posts come before comments of the same time, then the smaller id, then the
    lower score.  Rows without a score have a position but don't count in the mean.
    ``slices`` sets into how many tasks the rows are cut (default: the session's shuffle partitions).
    """
    rows = thread_rows(posts, comments)
    order = [F.col("created"), F.col("rowKey") != S.POST_KEY, F.col("id"), F.col("avg_score").asc_nulls_first()]
    by = ([slices] if slices else []) + ["thread_id", *order]
    # stored, because the slice that a row is in must not change any more
    cut = keep_once(rows.repartitionByRange(*by).withColumn("slice", F.spark_partition_id()))
    score = F.col("avg_score").cast("double")
    totals = cut.groupBy("thread_id", "slice").agg(
        F.count(F.lit(1)).alias("rows"), F.count("avg_score").alias("scored"), F.sum(score).alias("total"))
    earlier = Window.partitionBy("thread_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("thread_id", "slice", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in ("rows", "scored", "total")])
    # a slice can go on with one thread only, so there are fewer of these rows than slices
    carried = F.broadcast(carried.where(F.col("rows_before").isNotNull()))
    so_far = Window.partitionBy("slice", "thread_id").orderBy(*order)
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = lambda c: F.coalesce(F.col(f"{c}_before"), F.lit(0))
    return cut.join(carried, ["thread_id", "slice"], "left").select(
        "thread_id", (F.row_number().over(so_far) + before("rows")).cast("int").alias("position"), "rowKey", "id", "created",
        "sentiment_label", "avg_score",
        F.try_divide(F.coalesce(F.sum(score).over(running), F.lit(0.0)) + before("total"),
                     F.count("avg_score").over(running) + before("scored")).alias("running_score"))
