"""Alerts for posts under which negative comments pile up within a short time.

A post's negative comments form a series as long as each follows the one before
within a gap.  Comments of one gap-long slot always belong together, so the stream
keeps only the first, the last and the number of each post's comments in a slot, and
series are joined from slots.  A busy post is one row per slot, however many comments
it draws, and a late comment lengthens or joins series wherever it belongs.

The stream remembers which comments it has counted, so a redelivered one
changes nothing.  Each micro-batch stores the slots it changed with their whole
figures, and ``read_heated_threads`` joins the latest figures into alerts, those of
series that still go on included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumtone import schemas as S
from forumtone.functions.timestamps import missing_timestamp
from forumtone.operators import records as R
from forumtone.operators.scoring import score_text
from forumtone.plans.batch import clean_comments, parse_comment_records
from forumtone.plans.reports import NEGATIVE_LABELS
from forumtone.sinks.tables import write_partitioned
from forumtone.sources.lexicon import Lexicon
from forumtone.sources.messages import COMMENTS_TOPIC
from forumtone.streaming.jobs import DEFAULT_TRIGGER, StreamOutputs, parsed_messages, with_trigger

DEFAULT_GAP = _dt.timedelta(hours=24)
DEFAULT_LEAST = 3

SLOT_SCHEMA = f"postId BIGINT, slot BIGINT, first TIMESTAMP, last TIMESTAMP, comments BIGINT, batch BIGINT, {S.PARTITION_COLUMN} STRING"


def _micros(gap: _dt.timedelta) -> int:
    return gap // _dt.timedelta(microseconds=1)


def negative_slots(comments: DataFrame, gap: _dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """First, last and number of distinct negative comments for each post and gap-long slot of time.

    ``comments`` are labelled and may be a stream.  Those without a post or a date are left out.
    """
    negative = comments.where(F.col("sentiment_label").isin(NEGATIVE_LABELS) & ~F.col("postId").isin(0, S.MISSING_NUMBER)
                              & (F.col("creationDate") != missing_timestamp()))
    distinct = negative.select("postId", "commentId", "creationDate").dropDuplicates()
    written = F.unix_micros("creationDate")
    return distinct.groupBy("postId", (written - F.pmod(written, F.lit(_micros(gap)))).alias("slot")).agg(
        F.min("creationDate").alias("first"), F.max("creationDate").alias("last"), F.count(F.lit(1)).alias("comments"))


def heated_threads(slots: DataFrame, gap: _dt.timedelta = DEFAULT_GAP, least: int = DEFAULT_LEAST) -> DataFrame:
    """Series of at least ``least`` comments as (postId, started, ended, comments), from one row per post and slot."""
    in_time = Window.partitionBy("postId").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = slots.withColumn("begins", F.when(pause <= _micros(gap), 0).otherwise(1))
    series = begins.withColumn("series", F.sum("begins").over(in_time)).groupBy("postId", "series").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("comments").alias("comments"))
    return series.where(F.col("comments") >= least).drop("series")


def start_heated_stream(records: DataFrame, lexicon: Lexicon, outputs: StreamOutputs, *, gap: _dt.timedelta = DEFAULT_GAP,
                        trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                        partitions: int | None = None) -> StreamingQuery:
    """Watch a stream of message records for negative comments.  Records that can't be parsed don't count.

    With word lists too large for tasks, let ``follow_comments`` read the comments table that a comments stream writes.
    """
    if not lexicon.inline:
        raise ValueError("these word lists don't fit into tasks; follow a stored comments table instead")
    comments = clean_comments(R.accepted(parsed_messages(records, parse_comment_records, COMMENTS_TOPIC, partitions)))
    return follow_comments(score_text(comments, "text", lexicon), outputs, gap=gap, trigger=trigger, available_now=available_now)


def follow_comments(comments: DataFrame, outputs: StreamOutputs, *, gap: _dt.timedelta = DEFAULT_GAP,
                    trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Watch a stream of labelled comments."""

    def report(changed: DataFrame, number: int) -> None:
        write_partitioned(changed.withColumn("batch", F.lit(number).cast("long")), outputs.table_path)

    writer = negative_slots(comments, gap).writeStream.outputMode("update").foreachBatch(report)
    writer = writer.option("checkpointLocation", outputs.checkpoint).queryName("heated_threads")
    return with_trigger(writer, trigger, available_now).start()


def read_heated_threads(spark: SparkSession, path: str, gap: _dt.timedelta = DEFAULT_GAP, least: int = DEFAULT_LEAST) -> DataFrame:
    """The alerts as they stand; ``gap`` must be the one that the stream was started with."""
    reports = spark.read.schema(SLOT_SCHEMA).parquet(path)
    latest = reports.groupBy("postId", "slot").agg(F.max(F.struct("batch", "first", "last", "comments")).alias("latest"))
    return heated_threads(latest.select("postId", "slot", "latest.first", "latest.last", "latest.comments"), gap, least)
