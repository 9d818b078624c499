"""Streaming jobs: posts and comments from a message stream or a folder of dumps.

Each job is the batch pipeline applied to a streaming DataFrame: decode,
parse, clean, score, label and enrich with a static user dimension, then
append Parquet under ``dt=<processing date>`` folders.  Scoring and the
stream-static join keep no state, so micro-batches are independent.

Exactly-once output rests on the checkpoint of each query and the file
sink's metadata log: after a restart the query resumes from the last
committed offsets and readers that honour the log see every record once.
Word lists too large to ship to tasks are met in a join that regroups each text,
which a stream can't do without state.  So each micro-batch is then scored as a
batch and handed to the same file sink, which skips a batch that it holds.
Rejected records go to their own output through a second query with its own
checkpoint, so both outputs use the native file sink.

A dump file is often much smaller than the user dimension, and each is a
micro-batch.  So the folder jobs look up the batch's authors first and send only
their names to the tasks, not all users again for every file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumtone import schemas as S
from forumtone.functions.timestamps import DAILY_PATTERN
from forumtone.operators import records as R
from forumtone.operators.enrich import dimension_size
from forumtone.operators.partitioning import micro_batch_bytes, spread_small_input
from forumtone.plans.batch import (
    build_comments, build_posts, parse_comment_records, parse_post_records, message_records,
)
from forumtone.sinks.tables import CSV_WRITE_OPTIONS, append_once, with_stamp
from forumtone.sources.dumps import dump_rows
from forumtone.sources.lexicon import Lexicon
from forumtone.sources.messages import COMMENTS_TOPIC, POSTS_TOPIC, decode_messages

# Micro-batch interval of the continuous jobs.
DEFAULT_TRIGGER = "5 seconds"

# Bytes of a user dimension that the folder jobs send whole with every file.
WHOLE_USERS_BYTES = 1 << 18


@dataclass
class StreamOutputs:
    """Where a streaming job writes its rows, its rejects and their checkpoints."""

    table_path: str
    checkpoint: str
    rejects_path: str
    rejects_checkpoint: str


def with_trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def _start(df: DataFrame, path: str, checkpoint: str, name: str, pattern: str,
           trigger: str | None, available_now: bool, as_csv: bool = False) -> StreamingQuery:
    writer = (
        with_stamp(df, pattern).writeStream.format("csv" if as_csv else "parquet")
        .options(**CSV_WRITE_OPTIONS if as_csv else {})
        .partitionBy(S.PARTITION_COLUMN)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    return with_trigger(writer, trigger, available_now).start(path)


def _start_scored(parsed: DataFrame, build, lexicon: Lexicon, users: DataFrame, path: str, checkpoint: str, name: str,
                  pattern: str, trigger: str | None, available_now: bool, as_csv: bool = False, author: str | None = None,
                  **enrich_options) -> StreamingQuery:
    """Start the query that turns parsed records into stored rows with ``build``.

    With ``author``, the column of author ids, each micro-batch gets only its own authors from ``users``.
    """
    if lexicon.inline and author is None:
        return _start(build(parsed, lexicon, users, **enrich_options), path, checkpoint, name, pattern, trigger, available_now, as_csv)

    def score(batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known, options = users, enrich_options
        if author is not None:
            known = users.join(batch.select(F.col(author).alias("id")), "id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
            options = enrich_options | {"users_size": _users_size(known)}
        try:
            append_once(build(batch, lexicon, known, keep=[S.PARTITION_COLUMN], salt_by=["origin", "value"], **options), path, number, as_csv)
        finally:
            if author is not None:
                known.unpersist()
            batch.unpersist()

    writer = with_stamp(parsed, pattern).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).queryName(name)
    return with_trigger(writer, trigger, available_now).start()


def _users_size(users: DataFrame) -> tuple[int, int]:
    return dimension_size(users)


def _authors_by_file(users: DataFrame, author: str) -> dict:
    """How the folder jobs enrich: with the whole dimension if it is small, else with the authors of each file."""
    size = _users_size(users)
    return {"users_size": size, "author": author if size[1] > WHOLE_USERS_BYTES else None}


def _spread(decoded: DataFrame, partitions: int | None) -> DataFrame:
    return spread_small_input(decoded, partitions) if partitions else decoded


def parsed_messages(records: DataFrame, parse, topic: str | None, partitions: int | None) -> DataFrame:
    """Message records parsed by ``parse``; the key is ignored, and so is the kind of row a value holds.

    ``partitions`` spreads each micro-batch over that many tasks, for sources
    with fewer partitions than cores.
    """
    return parse(message_records(_spread(decode_messages(records, [topic] if topic else None), partitions)))


def start_posts_stream(records: DataFrame, users: DataFrame, lexicon: Lexicon, outputs: StreamOutputs, *,
                       topic: str | None = POSTS_TOPIC, pattern: str = DAILY_PATTERN,
                       trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                       users_size: tuple[int, int] | None = None,
                       partitions: int | None = None, as_csv: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the posts query and its rejects query over a stream of message records.

    ``as_csv`` writes the rows as CSV instead of Parquet, for ``read_csv``; the rejects stay Parquet.
    """
    parsed = parsed_messages(records, parse_post_records, topic, partitions)
    main = _start_scored(parsed, build_posts, lexicon, users, outputs.table_path, outputs.checkpoint, "posts", pattern, trigger,
                         available_now, as_csv, users_size=users_size if users_size is not None else _users_size(users))
    side = _start(R.rejected(parsed), outputs.rejects_path, outputs.rejects_checkpoint, "post_rejects", pattern,
                  trigger, available_now)
    return main, side


def start_comments_stream(records: DataFrame, users: DataFrame, lexicon: Lexicon, outputs: StreamOutputs, *,
                          topic: str | None = COMMENTS_TOPIC, pattern: str = DAILY_PATTERN,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                          users_size: tuple[int, int] | None = None,
                          partitions: int | None = None, as_csv: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the comments query and its rejects query over a stream of message records."""
    parsed = parsed_messages(records, parse_comment_records, topic, partitions)
    main = _start_scored(parsed, build_comments, lexicon, users, outputs.table_path, outputs.checkpoint, "comments", pattern, trigger,
                         available_now, as_csv, users_size=users_size if users_size is not None else _users_size(users))
    side = _start(R.rejected(parsed), outputs.rejects_path, outputs.rejects_checkpoint, "comment_rejects", pattern,
                  trigger, available_now)
    return main, side


# ----------------------------------------------------------------- dump folders

def watch_dump_folder(spark: SparkSession, folder: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """New dump files landing in ``folder`` as a stream of lines.

    Lines are split at LF.  The splittable text scan cannot number lines, so
    ``line_no`` is NULL and rejects are named by file and a hash of the line.
    A micro-batch takes up to ``max_bytes_per_trigger`` (by default what the
    cluster's cores take at once), or one larger file.
    """
    bound = max_bytes_per_trigger or micro_batch_bytes(spark)
    return spark.readStream.option("lineSep", "\n").option("maxBytesPerTrigger", str(bound)).text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def _file_records(lines: DataFrame, key: str) -> DataFrame:
    rows = dump_rows(lines, key)
    origin = F.concat_ws(":", F.col("file_name"), F.lit("line"), F.hex(F.xxhash64(F.col("value"))))
    return rows.select(origin.alias("origin"), "value")


def start_post_files_stream(spark: SparkSession, folder: str, users: DataFrame, lexicon: Lexicon,
                            outputs: StreamOutputs, *, pattern: str = DAILY_PATTERN,
                            trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                            max_bytes_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Process each posts dump file arriving in ``folder`` once into the posts table."""
    lines = watch_dump_folder(spark, folder, max_bytes_per_trigger)
    parsed = parse_post_records(_file_records(lines, S.POST_KEY))
    main = _start_scored(parsed, build_posts, lexicon, users, outputs.table_path, outputs.checkpoint, "post_files", pattern,
                         trigger, available_now, **_authors_by_file(users, "ownerUserId"))
    side = _start(R.rejected(parsed), outputs.rejects_path, outputs.rejects_checkpoint, "post_file_rejects",
                  pattern, trigger, available_now)
    return main, side


def start_comment_files_stream(spark: SparkSession, folder: str, users: DataFrame, lexicon: Lexicon,
                               outputs: StreamOutputs, *, pattern: str = DAILY_PATTERN,
                               trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                               max_bytes_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Process each comments dump file arriving in ``folder`` once into the comments table."""
    lines = watch_dump_folder(spark, folder, max_bytes_per_trigger)
    parsed = parse_comment_records(_file_records(lines, S.COMMENT_KEY))
    main = _start_scored(parsed, build_comments, lexicon, users, outputs.table_path, outputs.checkpoint, "comment_files", pattern,
                         trigger, available_now, **_authors_by_file(users, "userId"))
    side = _start(R.rejected(parsed), outputs.rejects_path, outputs.rejects_checkpoint,
                  "comment_file_rejects", pattern, trigger, available_now)
    return main, side


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for run-until-caught-up queries; on the first failure stop the rest and raise."""
    for q in queries:
        try:
            q.awaitTermination()
        except Exception:
            for other in queries:
                if other.isActive:
                    other.stop()
            raise
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
