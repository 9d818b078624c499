"""Entry point running the post and comment streams side by side.

Usage::

    spark-submit --py-files forumtone.zip forumtone/streaming/app.py SOURCE COMMENTS_TOPIC POSTS_TOPIC \\
        USERS_PATH POSITIVE_LIST NEGATIVE_LIST COMMENTS_OUTPUT POSTS_OUTPUT [--checkpoints DIR] [--available-now] \\
        [--starting-offsets earliest|latest] [--min-partitions N] [--max-offsets-per-trigger N]

SOURCE is a Kafka bootstrap address (``host`` or ``host:port``) or the path of
a folder of Parquet message-log files; a path has a slash in it (``./log``).  The user dimension and both word lists are
loaded once and shared.  The two streams progress independently, each with
its own checkpoints (under ``--checkpoints``, or ``spark.checkpoint.dir``);
the job stops when either fails.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from forumtone.operators.enrich import dimension_size
from forumtone.session import build_session, checkpoint_dir
from forumtone.sources.lexicon import load_lexicon, read_word_list_files
from forumtone.sources.messages import read_kafka, read_message_log
from forumtone.sources.users import read_users_dimension
from forumtone.streaming.jobs import StreamOutputs, start_comments_stream, start_posts_stream

KAFKA_PORT = 9092


@dataclass
class BothStreamsArgs:
    source: str
    comments_topic: str
    posts_topic: str
    users_path: str
    positive_path: str
    negative_path: str
    comments_output: str
    posts_output: str
    checkpoints: str | None = None
    available_now: bool = False
    starting_offsets: str = "earliest"
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None


def parse_args(argv: list[str]) -> BothStreamsArgs:
    """Validate the eight required arguments; exits with status 2 when they are wrong."""
    parser = argparse.ArgumentParser(prog="forumtone.streaming.app")
    for name in ("source", "comments_topic", "posts_topic", "users_path", "positive_path",
                 "negative_path", "comments_output", "posts_output"):
        parser.add_argument(name)
    parser.add_argument("--checkpoints", default=None)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--starting-offsets", default="earliest", choices=["earliest", "latest"],
                        help="where a new Kafka subscription starts; a checkpoint overrides it")
    parser.add_argument("--min-partitions", type=int, default=None,
                        help="tasks that a Kafka micro-batch is split into at least")
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None,
                        help="Kafka messages in a micro-batch at most, which bounds a catch-up run")
    ns = parser.parse_args(argv)
    args = BothStreamsArgs(**vars(ns))
    for name, value in vars(ns).items():
        if isinstance(value, str) and not value.strip():
            parser.error(f"{name} must not be empty")
    return args


def kafka_servers(source: str) -> str | None:
    """The bootstrap servers that ``source`` names, each with its port; None if it is a path."""
    if "/" in source:
        return None
    return ",".join(host if ":" in host else f"{host}:{KAFKA_PORT}" for host in source.split(","))


def _records(spark: SparkSession, args: BothStreamsArgs, topic: str) -> DataFrame:
    servers = kafka_servers(args.source)
    if servers is None:
        return read_message_log(spark, args.source)
    return read_kafka(spark, servers, [topic], starting_offsets=args.starting_offsets,
                      min_partitions=args.min_partitions, max_offsets_per_trigger=args.max_offsets_per_trigger)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def start_both(spark: SparkSession, args: BothStreamsArgs, users: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the comments and posts queries (and their rejects queries).

    ``users`` is the user dimension, by default read from ``args.users_path``.
    Every micro-batch joins it, so pass it persisted.
    """
    root = args.checkpoints or checkpoint_dir(spark)
    if not root:
        raise SystemExit("no checkpoint folder: pass --checkpoints or set spark.checkpoint.dir")
    if users is None:
        users = read_users_dimension(spark, args.users_path)
    users_size = dimension_size(users)
    lexicon = load_lexicon(read_word_list_files(spark, args.positive_path, args.negative_path))
    comment_out = StreamOutputs(
        args.comments_output, _join(root, "comments"),
        args.comments_output.rstrip("/") + "_rejects", _join(root, "comment_rejects"),
    )
    post_out = StreamOutputs(
        args.posts_output, _join(root, "posts"),
        args.posts_output.rstrip("/") + "_rejects", _join(root, "post_rejects"),
    )
    comments = _records(spark, args, args.comments_topic)
    posts = _records(spark, args, args.posts_topic)
    cq = start_comments_stream(comments, users, lexicon, comment_out, topic=args.comments_topic,
                               available_now=args.available_now, users_size=users_size)
    pq = start_posts_stream(posts, users, lexicon, post_out, topic=args.posts_topic,
                            available_now=args.available_now, users_size=users_size)
    return [*cq, *pq]


def await_both(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until all queries end; stop the rest as soon as one fails."""
    pending = list(queries)
    while pending:
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            # The failed query is inspected below; the others are stopped.
            pass
        spark.streams.resetTerminated()
        failed = [q for q in pending if not q.isActive and q.exception() is not None]
        if failed:
            for q in pending:
                if q.isActive:
                    q.stop()
            raise RuntimeError(f"stream {failed[0].name} failed: {failed[0].exception()}")
        pending = [q for q in pending if q.isActive]


def run_both(spark: SparkSession, args: BothStreamsArgs) -> None:
    """Run both streams until they end, with one copy of the users for all micro-batches."""
    users = read_users_dimension(spark, args.users_path).persist()
    try:
        await_both(spark, start_both(spark, args, users))
    finally:
        users.unpersist()


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("forumtone-streams")
    run_both(spark, args)


if __name__ == "__main__":
    main()
