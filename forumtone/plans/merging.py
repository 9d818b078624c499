"""The current posts table: every post once, in its newest version.

Dumps and messages repeat posts: rows are stored twice, messages are delivered
again, and an edited post is sent anew.  ``merge_posts`` brings such records
into a table that keeps the newest version of each post, in whatever order
they come.  Each stored row carries the version it was made from, so a late
message can't replace a newer one, and merging the same records again changes
nothing.

A merge writes a new snapshot next to the last one and leaves that untouched.
A snapshot counts once it is complete, so a merge that stops halfway is simply
run again.  One merge at a time may write to a table; old snapshots can be
removed when no reader uses them any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.operators.enrich import BROADCAST_ROWS, dimension_size
from forumtone.operators.partitioning import spread_small_input
from forumtone.plans.batch import POST_COLUMNS, build_posts, parse_post_records
from forumtone.plans.warehouse import folders_in, join_path, path_exists
from forumtone.sources.dumps import dump_rows, origin_of
from forumtone.sources.lexicon import Lexicon
from forumtone.sources.messages import message_origin

SNAPSHOT = "snapshot-"


def _version(from_log: bool, sent: Column, source: str, part: Column, number: str) -> Column:
    """What orders versions: messages after dump lines, then the time they were sent, then their place."""
    return F.struct(F.lit(from_log).alias("from_log"), sent.cast("timestamp").alias("sent"), F.col(source).alias("source"),
                    part.cast("int").alias("part"), F.col(number).alias("number")).alias("version")


def line_versions(lines: DataFrame) -> DataFrame:
    """Data lines of dumps as (origin, value, version); of two lines the one in the later file, or further down, is newer."""
    rows = dump_rows(spread_small_input(lines), S.POST_KEY)
    return rows.select(origin_of(F.col("file_name"), F.col("line_no")).alias("origin"), "value",
                       _version(False, F.lit(None), "file_name", F.lit(0), "line_no"))


def message_versions(decoded: DataFrame) -> DataFrame:
    """Decoded messages as (origin, value, valid_utf8, version); the one sent last is the newest."""
    # every topic has the same source, so that partition and offset decide between messages of one time
    rows = spread_small_input(decoded).withColumn("source", F.lit(""))
    return rows.select(message_origin().alias("origin"), "value", "valid_utf8",
                       _version(True, F.col("timestamp"), "source", F.col("partition"), "offset"))


def newest_versions(records: DataFrame) -> DataFrame:
    """The newest record of each entity.  Every task drops older ones before the shuffle, so often-edited posts stay small."""
    rank = F.row_number().over(Window.partitionBy("entity").orderBy(F.desc("version")))
    return records.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")


def _numbered(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """The folders of a table's snapshots and updates, in the order they were begun."""
    return sorted((int(path.rsplit("-", 1)[-1]), path) for path in folders_in(spark, table))


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest complete snapshot."""
    for _, path in reversed(_numbered(spark, table)):
        if path.rsplit("/", 1)[-1].startswith(SNAPSHOT) and path_exists(spark, join_path(path, "_SUCCESS")):
            return path
    return None


def merge_posts(table: str, records: DataFrame, users: DataFrame, lexicon: Lexicon,
                broadcast_rows: int = BROADCAST_ROWS) -> str:
    """Merge records of posts into the current posts table and return its new snapshot.

    ``records`` come from ``line_versions`` or ``message_versions``.  A record
    that can't be parsed replaces nothing.  A newer version replaces the older
    one whole, with defaults for what it lacks.  Records without a post id can't
    be told apart from new posts, so each of them is kept.
    """
    spark = records.sparkSession
    parsed = parse_post_records(records).where(F.col("reject_reason").isNull())
    entity = F.when(F.col("postId") != S.MISSING_NUMBER, F.col("postId").cast("string")).otherwise(F.concat(F.lit("record "), "origin"))
    newest = newest_versions(parsed.withColumn("entity", entity))
    rows = build_posts(newest, lexicon, users, keep=["entity", "version"], broadcast_rows=broadcast_rows,
                       users_size=dimension_size(users), salt_by="origin")
    number = max([n for n, _ in _numbered(spark, table)], default=0) + 1
    path, stored = join_path(table, f"{SNAPSHOT}{number}"), latest_snapshot(spark, table)
    if stored is None:
        rows.write.parquet(path)
        return path
    # read by both joins below, so parsed and scored once
    update = join_path(table, f"update-{number}")
    rows.write.parquet(update)
    old, new = spark.read.parquet(stored), spark.read.parquet(update)
    old_versions = old.select(F.col("entity").alias("e"), F.col("version").alias("v"))
    new_versions = new.select(F.col("entity").alias("e"), F.col("version").alias("v"))
    kept = old.join(new_versions, (F.col("entity") == F.col("e")) & (F.col("v") > F.col("version")), "left_anti")
    added = new.join(old_versions, (F.col("entity") == F.col("e")) & (F.col("v") >= F.col("version")), "left_anti")
    kept.unionByName(added).write.parquet(path)
    return path


def read_current_posts(spark: SparkSession, table: str) -> DataFrame:
    """The 21 columns of the posts in the newest complete snapshot."""
    return spark.read.parquet(latest_snapshot(spark, table)).select(*POST_COLUMNS)
