"""The message log: keyed records carrying one XML row each.

Records have the layout of a Kafka source: key and value as bytes, topic,
partition, offset, timestamp and timestampType.  ``read_message_log`` follows
a folder of such records stored as Parquet (a replayable log), and
``read_kafka`` subscribes to a broker; both give the same columns, so every
pipeline downstream works on either.

Decoding keeps every record, redeliveries included.  Invalid UTF-8 byte
sequences become U+FFFD and are flagged, so that the parser can quarantine
values whose encoding is broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.operators.partitioning import micro_batch_bytes

POSTS_TOPIC = "forum.posts"
COMMENTS_TOPIC = "forum.comments"

LOG_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

DECODED_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_message_log(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder (or glob) of Parquet log files as a stream, from the start.

    A backlog is read in micro-batches of up to ``max_bytes_per_trigger`` (by
    default what the cluster's cores take at once), or of one larger file.
    """
    bound = max_bytes_per_trigger or micro_batch_bytes(spark)
    return spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", str(bound)).parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
               starting_offsets: str = "earliest", min_partitions: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics.  Needs the Kafka connector on the classpath.

    ``min_partitions`` splits topic partitions into more tasks (a topic with
    one partition would otherwise be scored by one task);
    ``max_offsets_per_trigger`` bounds a micro-batch when catching up.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def decode_utf8(col: Column) -> Column:
    """Bytes to text, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def decode_messages(records: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Decoded records: topic, partition, offset, timestamp, key, value, valid_utf8.

    ``topics`` keeps only those topics (default: all).  Values are neither
    parsed nor trimmed; a NULL key stays NULL.
    """
    if topics:
        records = records.where(F.col("topic").isin(list(topics)))
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True)).alias("valid_utf8"),
    )


def message_origin() -> Column:
    """``<topic>/<partition>/<offset>``, the name of a record in reject reports."""
    return F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
