"""A working set of stored tables built from one folder of input tables.

The input folder holds the raw inputs as Parquet: ``post_lines``,
``comment_lines``, ``user_lines`` (dump lines), ``topic_records`` (the
message log) and ``word_lists``.  The warehouse stores the user dimension,
the backfilled posts and comments tables, the streamed tables and their
rejects under one root on shared storage, builds each only once, and serves
reports from what is stored.

The posts table is the union of the backfilled and the streamed posts; the
same holds for comments.  They are kept in separate folders because a
streaming file sink's metadata log would hide files written by batch jobs.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
import os
import uuid
from pathlib import Path
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forumtone import schemas as S
from forumtone.operators.enrich import BROADCAST_ROWS
from forumtone.plans import batch as B
from forumtone.session import shared_dir
from forumtone.sinks.tables import read_stored
from forumtone.sources.dumps import read_dump_lines
from forumtone.sources.lexicon import Lexicon, load_lexicon, read_word_lists
from forumtone.sources.messages import read_message_log
from forumtone.sources.users import read_users_dimension, users_dimension, write_users_dimension
from forumtone.streaming.jobs import StreamOutputs, run_until_caught_up, start_comments_stream, start_posts_stream


# The input tables a warehouse is built from.
INPUT_TABLES = ("post_lines", "comment_lines", "user_lines", "topic_records", "word_lists")

# Streams already run until caught up in this process, by (root, name).
_CAUGHT_UP: set[tuple[str, str]] = set()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` by name, or none when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    children = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(join_path(path, c.getName()) for c in children)


def _fs_signature(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder tree, or ``missing``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return f"{path}:missing"
    summary = fs.getContentSummary(hpath)
    return f"{path}:{summary.getLength()}:{fs.getFileStatus(hpath).getModificationTime()}"


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of this package's source files."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for source in sorted(root.rglob("*.py")):
        digest.update(str(source.relative_to(root)).encode())
        digest.update(source.read_bytes())
    return digest.hexdigest()


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


@dataclass
class Warehouse:
    spark: SparkSession
    tables_dir: str
    root: str
    broadcast_rows: int = BROADCAST_ROWS
    _lexicon: Lexicon | None = field(default=None, repr=False)

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str, **kwargs) -> "Warehouse":
        """A warehouse under the shared checkpoint folder for ``tables_dir``.

        Its folder name is a digest of the input folder, of the size and
        modification time of each input table and of the code that builds
        the tables, so a change to either gets a fresh warehouse instead of
        stale stored tables.
        """
        digest = hashlib.sha1(os.path.abspath(tables_dir).encode())
        for name in INPUT_TABLES:
            digest.update(_fs_signature(spark, join_path(tables_dir, f"{name}.parquet")).encode())
        digest.update(code_fingerprint().encode())
        return cls(spark, tables_dir, shared_dir(spark, "forumtone", digest.hexdigest()[:16]), **kwargs)

    # ------------------------------------------------------------- inputs

    def input(self, name: str) -> str:
        return join_path(self.tables_dir, f"{name}.parquet")

    def post_lines(self) -> DataFrame:
        return read_dump_lines(self.spark, self.input("post_lines"))

    def comment_lines(self) -> DataFrame:
        return read_dump_lines(self.spark, self.input("comment_lines"))

    def user_lines(self) -> DataFrame:
        return read_dump_lines(self.spark, self.input("user_lines"))

    def word_lists(self) -> DataFrame:
        return read_word_lists(self.spark, self.input("word_lists"))

    def topic_records(self) -> DataFrame:
        return self.spark.read.parquet(self.input("topic_records"))

    def message_stream(self) -> DataFrame:
        """The message log followed as a stream from its first record."""
        return read_message_log(self.spark, join_path(self.tables_dir, "topic_records*.parquet"))

    def lexicon(self) -> Lexicon:
        if self._lexicon is None:
            self._lexicon = load_lexicon(self.word_lists())
        return self._lexicon

    # ------------------------------------------------------------- stored tables

    def _complete(self, *paths: str) -> bool:
        return all(path_exists(self.spark, join_path(p, "_SUCCESS")) for p in paths)

    def _attempt(self, name: str, *parts: str) -> tuple[str, bool]:
        """The folder of a complete build of ``name``, else a fresh folder for one.

        Returns (folder, complete).  Every build gets its own folder under
        ``root/name``, so a build that failed half-way is never reused or
        removed, and jobs building at the same time never write into each
        other's folders; readers take the first complete build by name.
        """
        base = join_path(self.root, name)
        for child in folders_in(self.spark, base):
            if self._complete(*[join_path(child, p) for p in parts] or [child]):
                return child, True
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return join_path(base, f"build-{stamp}-{uuid.uuid4().hex[:8]}"), False

    def users_path(self) -> str:
        folder, done = self._attempt("users")
        if not done:
            write_users_dimension(users_dimension(self.user_lines()), folder)
        return folder

    def users(self) -> DataFrame:
        return read_users_dimension(self.spark, self.users_path())

    def posts_backfill(self) -> str:
        folder, done = self._attempt("posts_backfill", "table", "rejects")
        if not done:
            B.backfill_posts(self.post_lines(), self.users(), self.lexicon(), join_path(folder, "table"),
                             join_path(folder, "rejects"), broadcast_rows=self.broadcast_rows)
        return folder

    def comments_backfill(self) -> str:
        folder, done = self._attempt("comments_backfill", "table", "rejects")
        if not done:
            B.backfill_comments(self.comment_lines(), self.users(), self.lexicon(), join_path(folder, "table"),
                                join_path(folder, "rejects"), broadcast_rows=self.broadcast_rows)
        return folder

    def _stream_outputs(self, name: str) -> StreamOutputs:
        base = join_path(self.root, name)
        return StreamOutputs(join_path(base, "table"), join_path(base, "checkpoint"),
                             join_path(base, "rejects"), join_path(base, "rejects_checkpoint"))

    def stream_partitions(self) -> int:
        """Tasks per micro-batch of the message-log streams: the default parallelism."""
        return self.spark.sparkContext.defaultParallelism

    def _caught_up(self, name: str) -> bool:
        return (self.root, name) in _CAUGHT_UP

    def posts_stream(self) -> StreamOutputs:
        """Run the posts stream over the message log until caught up (once per process)."""
        outputs = self._stream_outputs("posts_stream")
        if self._caught_up("posts_stream"):
            return outputs
        queries = start_posts_stream(self.message_stream(), self.users(), self.lexicon(), outputs,
                                     available_now=True, partitions=self.stream_partitions())
        run_until_caught_up(list(queries))
        _CAUGHT_UP.add((self.root, "posts_stream"))
        return outputs

    def comments_stream(self) -> StreamOutputs:
        """Run the comments stream over the message log until caught up (once per process)."""
        outputs = self._stream_outputs("comments_stream")
        if self._caught_up("comments_stream"):
            return outputs
        queries = start_comments_stream(self.message_stream(), self.users(), self.lexicon(), outputs,
                                        available_now=True, partitions=self.stream_partitions())
        run_until_caught_up(list(queries))
        _CAUGHT_UP.add((self.root, "comments_stream"))
        return outputs

    def caught_up_stream(self, name: str, start, *arguments, **options) -> StreamOutputs:
        """Run a stream over the message log into outputs of its own until caught up (once per process)."""
        outputs = self._stream_outputs(name)
        if not self._caught_up(name):
            queries = start(self.message_stream(), *arguments, outputs, available_now=True, partitions=self.stream_partitions(), **options)
            run_until_caught_up(list(queries) if isinstance(queries, tuple) else [queries])
            _CAUGHT_UP.add((self.root, name))
        return outputs

    # ------------------------------------------------------------- reading

    def _read(self, path: str, columns) -> DataFrame:
        return read_stored(self.spark, path, columns)

    def backfilled_posts(self) -> DataFrame:
        return self._read(join_path(self.posts_backfill(), "table"), S.POSTS_COLUMNS)

    def backfilled_comments(self) -> DataFrame:
        return self._read(join_path(self.comments_backfill(), "table"), S.COMMENTS_COLUMNS)

    def streamed_posts(self) -> DataFrame:
        return self._read(self.posts_stream().table_path, S.POSTS_COLUMNS)

    def streamed_comments(self) -> DataFrame:
        return self._read(self.comments_stream().table_path, S.COMMENTS_COLUMNS)

    def posts(self) -> DataFrame:
        """The posts table: backfilled and streamed posts together."""
        return self.backfilled_posts().unionByName(self.streamed_posts())

    def comments(self) -> DataFrame:
        """The comments table: backfilled and streamed comments together."""
        return self.backfilled_comments().unionByName(self.streamed_comments())
