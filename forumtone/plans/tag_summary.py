"""The tag sentiment report kept up to date without reading older posts again.

What is stored is one small row for each tag, post and score, which is all that
later posts can change.  An update reads these rows and the ``dt`` folders that
aren't merged yet, and writes both the rows and the list of merged folders into
a new state; the last complete state stays valid until then.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.plans.reports import NEGATIVE_LABELS, POSITIVE_LABELS, post_tags
from forumtone.plans.warehouse import folders_in, join_path, path_exists
from forumtone.sinks.tables import read_stored


def _states(spark: SparkSession, summary: str) -> list[tuple[int, str]]:
    return sorted((int(path.rsplit("-", 1)[-1]), path) for path in folders_in(spark, summary))


def _latest(spark: SparkSession, summary: str) -> tuple[int, str] | None:
    # the folder list is written last
    return next(((n, path) for n, path in reversed(_states(spark, summary)) if path_exists(spark, join_path(path, "folders", "_SUCCESS"))), None)


def _scores(posts: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    return post_tags(posts, "postId", "avg_score", label.isin(POSITIVE_LABELS).alias("positive"), label.isin(NEGATIVE_LABELS).alias("negative"))


def merge_new_folders(spark: SparkSession, summary: str, posts_path: str) -> bool:
    """Merge the ``dt`` folders of a stored posts table that the summary doesn't hold; returns whether there were any.

    A folder must be finished when it is merged, as rows that are added later
    aren't looked for.  One update at a time may write to a summary.
    """
    last = _latest(spark, summary)
    folders = [path for path in folders_in(spark, posts_path) if path.rsplit("/", 1)[-1].startswith(f"{S.PARTITION_COLUMN}=")]
    merged = spark.read.parquet(join_path(last[1], "folders")) if last else None
    known = {r["folder"] for r in merged.collect()} if last else set()
    new = [f for f in folders if f not in known]
    stamps = [unquote(f.rsplit("=", 1)[-1]) for f in new]
    rows = _scores(read_stored(spark, posts_path, S.POSTS_COLUMNS, keep_dt=True).where(F.col(S.PARTITION_COLUMN).isin(stamps)))
    if not new or rows.isEmpty():
        return False
    number = max([n for n, _ in _states(spark, summary)], default=0) + 1
    rows = rows.withColumn("since", F.lit(number))
    if last:
        rows = rows.unionByName(spark.read.parquet(join_path(last[1], "scores")))
    path = join_path(summary, f"state-{number}")
    rows.groupBy("tag", "postId", "avg_score").agg(
        F.max("positive").alias("positive"), F.max("negative").alias("negative"), F.min("since").alias("since")
    ).write.parquet(join_path(path, "scores"))
    spark.createDataFrame([(f,) for f in sorted(known | set(new))], "folder STRING").coalesce(1).write.parquet(join_path(path, "folders"))
    return True


def read_tag_summary(spark: SparkSession, summary: str) -> DataFrame:
    """Every tag: distinct posts, mean over distinct (post, score) pairs, positive and negative posts, and new posts.

    ``new_posts`` are those that had the tag for the first time in the last update.
    """
    number, path = _latest(spark, summary)
    per_post = spark.read.parquet(join_path(path, "scores")).groupBy("tag", "postId").agg(
        F.sum(F.col("avg_score").cast("double")).alias("score"), F.count("avg_score").alias("scores"),
        F.max("positive").alias("positive"), F.max("negative").alias("negative"), F.min("since").alias("since"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.try_divide(F.sum("score"), F.sum("scores")).alias("mean_score"),
        F.count_if("positive").alias("positive"), F.count_if("negative").alias("negative"),
        F.count_if(F.col("since") == number).alias("new_posts"))
