"""Batch jobs: from dump lines to the stored posts and comments tables.

A post goes through: data-line selection, XML parse with defaults, cleaning
of title, body and tags, tokenizing and scoring of the cleaned body,
labelling, and enrichment with the author's name and location.  Comments take
the same path with the title rules for their text.  The same DataFrame
functions serve the streaming jobs, which apply them to decoded messages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.functions import text as X
from forumtone.functions.timestamps import DAILY_PATTERN
from forumtone.operators import records as R
from forumtone.operators.partitioning import spread_small_input
from forumtone.operators.enrich import BROADCAST_ROWS, dimension_size, enrich_comments, enrich_posts
from forumtone.operators.scoring import score_text
from forumtone.sinks.tables import read_stored, write_partitioned
from forumtone.sources.dumps import dump_rows, origin_of
from forumtone.sources.lexicon import Lexicon
from forumtone.sources.messages import message_origin

POST_COLUMNS = S.names_of(S.POSTS_COLUMNS)
COMMENT_COLUMNS = S.names_of(S.COMMENTS_COLUMNS)


class RejectedInputError(ValueError):
    """Raised in strict mode when a record cannot be parsed."""


# ----------------------------------------------------------------- records

def dump_records(lines: DataFrame, key: str) -> DataFrame:
    """Data lines as (origin, value) records named ``<file_name>:<line_no>``.

    An input in fewer partitions than the cluster has cores is spread first,
    so that parsing and scoring use every core.
    """
    rows = dump_rows(spread_small_input(lines), key)
    return rows.select(origin_of(F.col("file_name"), F.col("line_no")).alias("origin"), "value")


def message_records(decoded: DataFrame) -> DataFrame:
    """Decoded messages as (origin, value, valid_utf8) named ``<topic>/<partition>/<offset>``."""
    return decoded.select(message_origin().alias("origin"), "value", "valid_utf8")


def _with_encoding_check(parsed: DataFrame) -> DataFrame:
    if "valid_utf8" not in parsed.columns:
        return parsed
    reason = F.when(~F.col("valid_utf8"), F.lit("value is not valid UTF-8")).otherwise(F.col("reject_reason"))
    return parsed.withColumn("reject_reason", reason).drop("valid_utf8")


def parse_post_records(records: DataFrame) -> DataFrame:
    """Parse (origin, value[, valid_utf8]) records into post columns plus ``reject_reason``."""
    return _with_encoding_check(R.parse_posts(records))


def parse_comment_records(records: DataFrame) -> DataFrame:
    """Parse (origin, value[, valid_utf8]) records into comment columns plus ``reject_reason``."""
    return _with_encoding_check(R.parse_comments(records))


# ----------------------------------------------------------------- cleaning

def clean_posts(posts: DataFrame) -> DataFrame:
    """Clean title, body and tags of parsed posts in place."""
    return posts.withColumns({
        "title": X.clean_text(F.col("title")),
        "body": X.clean_body(F.col("body")),
        "tags": X.clean_tags(F.col("tags")),
    })


def clean_comments(comments: DataFrame) -> DataFrame:
    """Clean the text of parsed comments in place."""
    return comments.withColumn("text", X.clean_text(F.col("text")))


# ----------------------------------------------------------------- full rows

def build_posts(parsed: DataFrame, lexicon: Lexicon, users: DataFrame, *,
                keep: list[str] | None = None, **enrich_options) -> DataFrame:
    """Accepted parsed posts to the 21 stored columns (plus ``keep`` columns first)."""
    keep = keep or []
    posts = clean_posts(R.accepted(parsed))
    scored = score_text(posts, "body", lexicon)
    enriched = enrich_posts(scored, users, **enrich_options)
    return enriched.select(*keep, *POST_COLUMNS)


def build_comments(parsed: DataFrame, lexicon: Lexicon, users: DataFrame, *,
                   keep: list[str] | None = None, **enrich_options) -> DataFrame:
    """Accepted parsed comments to the 14 stored columns (plus ``keep`` columns first)."""
    keep = keep or []
    comments = clean_comments(R.accepted(parsed))
    scored = score_text(comments, "text", lexicon)
    enriched = enrich_comments(scored, users, **enrich_options)
    return enriched.select(*keep, *COMMENT_COLUMNS)


# ----------------------------------------------------------------- jobs

def _fail_on_reject(parsed: DataFrame) -> None:
    first = R.rejected(parsed).first()
    if first is not None:
        raise RejectedInputError(f"cannot parse {first['origin']}: {first['reason']}")


def _enrich_options(users: DataFrame, broadcast_rows: int) -> dict:
    # Origin and raw text together tell rows apart even where line numbers are unknown.
    return {"broadcast_rows": broadcast_rows, "users_size": dimension_size(users), "salt_by": ["origin", "value"]}


def _backfill(parsed: DataFrame, build, users: DataFrame, lexicon: Lexicon, out_path: str, rejects_path: str,
              strict: bool, pattern: str, now: _dt.datetime | None, broadcast_rows: int) -> None:
    # Both writes parse the dump.  Keeping the parsed records between them would
    # put a copy of the whole dump on the executors' disks.
    if strict:
        _fail_on_reject(parsed)
    rows = build(parsed, lexicon, users, **_enrich_options(users, broadcast_rows))
    write_partitioned(rows, out_path, pattern, now)
    if not strict:
        write_partitioned(R.rejected(parsed), rejects_path, pattern, now)


def backfill_posts(post_lines: DataFrame, users: DataFrame, lexicon: Lexicon, out_path: str,
                   rejects_path: str, *, strict: bool = False, pattern: str = DAILY_PATTERN,
                   now: _dt.datetime | None = None, broadcast_rows: int = BROADCAST_ROWS) -> None:
    """Parse, clean, score, label and enrich every post data line and store the table.

    Rows are appended under ``out_path/dt=<stamp>``; unparseable lines go to
    ``rejects_path`` with their origin and raw value.  In strict mode the job
    fails on the first rejected line before writing anything.
    """
    parsed = parse_post_records(dump_records(post_lines, S.POST_KEY))
    _backfill(parsed, build_posts, users, lexicon, out_path, rejects_path, strict, pattern, now, broadcast_rows)


def backfill_comments(comment_lines: DataFrame, users: DataFrame, lexicon: Lexicon, out_path: str,
                      rejects_path: str, *, strict: bool = False, pattern: str = DAILY_PATTERN,
                      now: _dt.datetime | None = None, broadcast_rows: int = BROADCAST_ROWS) -> None:
    """The comments counterpart of ``backfill_posts``."""
    parsed = parse_comment_records(dump_records(comment_lines, S.COMMENT_KEY))
    _backfill(parsed, build_comments, users, lexicon, out_path, rejects_path, strict, pattern, now,
              broadcast_rows)


def rescore(stored: DataFrame, lexicon: Lexicon, text: str = "body") -> DataFrame:
    """Recompute the score columns of stored rows from their cleaned ``text``.

    Every other column keeps its stored value; the column order is kept.
    """
    columns = stored.columns
    scored = score_text(stored.drop("pos_score", "neg_score", "tot_score", "avg_score", "sentiment_label"),
                        text, lexicon)
    return scored.select(*columns)


def rescore_posts(spark: SparkSession, posts_path: str, lexicon: Lexicon, out_path: str) -> None:
    """Re-score a stored posts table with new word lists into ``out_path``.

    The stored table is only read; each row keeps its ``dt`` partition.
    """
    stored = read_stored(spark, posts_path, S.POSTS_COLUMNS, keep_dt=True)
    rescore(stored, lexicon).write.mode("errorifexists").partitionBy(S.PARTITION_COLUMN).parquet(out_path)
