"""An hourly picture of the forum's mood that stays right while messages arrive late.

A streaming aggregation keeps counts and scores of every hour in its state, so
a message counts in the hour it was written, however late it arrives.  Each
micro-batch reports the hours it changed; ``read_trend`` takes the latest
report of each.  The state has one entry for each hour of the forum's life and kind of
message, so none is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumtone import schemas as S
from forumtone.operators import records as R
from forumtone.operators.scoring import score_text
from forumtone.plans.batch import clean_comments, clean_posts, parse_comment_records, parse_post_records
from forumtone.plans.reports import NEGATIVE_LABELS, POSITIVE_LABELS
from forumtone.sinks.tables import write_partitioned
from forumtone.sources.lexicon import Lexicon
from forumtone.sources.messages import COMMENTS_TOPIC, POSTS_TOPIC
from forumtone.streaming.jobs import DEFAULT_TRIGGER, StreamOutputs, parsed_messages, with_trigger


def scored_messages(records: DataFrame, lexicon: Lexicon, partitions: int | None = None) -> DataFrame:
    """(rowKey, created, avg_score, sentiment_label) of every accepted message of both topics."""
    if not lexicon.inline:
        raise ValueError("a stream can only score word lists that fit into its tasks")
    posts = clean_posts(R.accepted(parsed_messages(records, parse_post_records, POSTS_TOPIC, partitions)))
    comments = clean_comments(R.accepted(parsed_messages(records, parse_comment_records, COMMENTS_TOPIC, partitions)))
    columns = ["rowKey", "created", "avg_score", "sentiment_label"]
    return score_text(posts, "body", lexicon).withColumnRenamed("creationDateTime", "created").select(*columns).unionByName(
        score_text(comments, "text", lexicon).withColumnRenamed("creationDate", "created").select(*columns))


def hourly_trend(scored: DataFrame) -> DataFrame:
    """Messages, mean score, positive and negative messages for each kind and UTC hour."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created") / 3600) * 3600)
    return scored.groupBy("rowKey", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg(F.col("avg_score").cast("double")).alias("mean_score"),
        F.count_if(F.col("sentiment_label").isin(POSITIVE_LABELS)).alias("positive"),
        F.count_if(F.col("sentiment_label").isin(NEGATIVE_LABELS)).alias("negative"))


def start_trend_stream(records: DataFrame, lexicon: Lexicon, outputs: StreamOutputs, *, trigger: str | None = DEFAULT_TRIGGER,
                       available_now: bool = False, partitions: int | None = None) -> StreamingQuery:
    """Keep the hourly reports up to date with a stream of message records.  Records that can't be parsed don't count.

    Reports hold an hour's whole figures, so a batch that is repeated after a
    stop says the same again and changes nothing.
    """

    def report(changed: DataFrame, number: int) -> None:
        write_partitioned(changed.withColumn("batch", F.lit(number).cast("long")), outputs.table_path)

    writer = hourly_trend(scored_messages(records, lexicon, partitions)).writeStream.outputMode("update").foreachBatch(report)
    writer = writer.option("checkpointLocation", outputs.checkpoint).queryName("sentiment_trend")
    return with_trigger(writer, trigger, available_now).start()


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """The latest report of each hour."""
    values = ["messages", "mean_score", "positive", "negative"]
    schema = f"rowKey STRING, hour TIMESTAMP, messages BIGINT, mean_score DOUBLE, positive BIGINT, negative BIGINT, batch BIGINT, {S.PARTITION_COLUMN} STRING"
    reports = spark.read.schema(schema).parquet(path)
    latest = reports.groupBy("rowKey", "hour").agg(F.max(F.struct("batch", *values)).alias("latest"))
    return latest.select("rowKey", "hour", *[f"latest.{v}" for v in values])
