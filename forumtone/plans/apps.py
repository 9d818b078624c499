"""Command-line batch jobs: store the user dimension, backfill the tables.

Usage::

    spark-submit --py-files forumtone.zip forumtone/plans/apps.py users USERS_XML OUTPUT
    spark-submit --py-files forumtone.zip forumtone/plans/apps.py backfill KIND DUMPS USERS POSITIVE NEGATIVE \\
        TABLE REJECTS [--strict] [--pattern yyyy-MM-dd]
    spark-submit --py-files forumtone.zip forumtone/plans/apps.py report NAME OUTPUT --posts DIR [DIR ...] \\
        [--comments DIR [DIR ...]] [--users DIR]

``users`` reads a users dump file (or folder) with Spark's XML reader and
stores the dimension in its nested layout, failing if OUTPUT exists.
``backfill`` reads posts or comments dump files (KIND is ``posts`` or
``comments``), scores them with the two word-list files, enriches them with
the stored user dimension and appends them to TABLE under ``dt`` folders,
with unparseable lines in REJECTS.
``report`` runs one report over stored posts and comments tables (each may
be several folders, such as a backfill and a stream output) and writes it as
CSV with a header to OUTPUT.
"""

from __future__ import annotations

import argparse
import sys

from forumtone import schemas as S
from forumtone.functions.timestamps import DAILY_PATTERN
from forumtone.plans import batch as B
from forumtone.plans import reports as P
from forumtone.sinks.tables import read_stored
from forumtone.session import build_session
from forumtone.sources.dumps import read_dump_files
from forumtone.sources.lexicon import load_lexicon, read_word_list_files
from forumtone.sources.users import read_users_dimension, read_users_xml, write_users_dimension


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forumtone.plans.apps")
    sub = parser.add_subparsers(dest="command", required=True)
    users = sub.add_parser("users", help="store the user dimension from a users dump")
    users.add_argument("users_xml")
    users.add_argument("output")
    backfill = sub.add_parser("backfill", help="score and store posts or comments from dump files")
    backfill.add_argument("kind", choices=["posts", "comments"])
    for name in ("dumps", "users", "positive", "negative", "table", "rejects"):
        backfill.add_argument(name)
    backfill.add_argument("--strict", action="store_true")
    backfill.add_argument("--pattern", default=DAILY_PATTERN)
    report = sub.add_parser("report", help="run a report over stored tables")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("output")
    report.add_argument("--posts", nargs="+", default=[])
    report.add_argument("--comments", nargs="+", default=[])
    report.add_argument("--users", default=None)
    return parser


def _stored(spark, paths: list[str], columns):
    if not paths:
        return spark.createDataFrame([], S.struct_of(columns))
    tables = [read_stored(spark, p, columns) for p in paths]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


# Reports that run over the stored tables, by name, as functions of (posts, comments, users).
REPORTS = {
    "post_sentiment_distribution": lambda p, c, u: P.sentiment_distribution(p),
    "comment_sentiment_distribution": lambda p, c, u: P.sentiment_distribution(c),
    "sentiment_share": lambda p, c, u: P.sentiment_share(p, c),
    "daily_post_counts": lambda p, c, u: P.daily_post_counts(p),
    "daily_posts_in_range": lambda p, c, u: P.daily_posts_in_range(p),
    "daily_comment_counts": lambda p, c, u: P.daily_comment_counts(c),
    "daily_sentiment_mix": lambda p, c, u: P.daily_sentiment_mix(p),
    "top_tags_by_posts": lambda p, c, u: P.top_tags_by_posts(p),
    "top_posts_by_views": lambda p, c, u: P.top_posts_by_views(p),
    "extreme_sentiment_tags": lambda p, c, u: P.extreme_sentiment_tags(p),
    "tag_sentiment_summary": lambda p, c, u: P.tag_sentiment_summary(p),
    "sentiment_by_location": lambda p, c, u: P.sentiment_by_location(p, c),
    "author_sentiment": lambda p, c, u: P.author_sentiment(p, c),
    "post_comment_sentiment": lambda p, c, u: P.post_comment_sentiment(c, p),
    "unmatched_authors": lambda p, c, u: P.unmatched_authors(p, c, u),
    "sentiment_by_post_type": lambda p, c, u: P.sentiment_by_post_type(p),
    "question_answer_sentiment": lambda p, c, u: P.question_answer_sentiment(p),
}


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"forumtone-{args.command}")
    if args.command == "users":
        write_users_dimension(read_users_xml(spark, args.users_xml), args.output)
        return
    if args.command == "report":
        if args.name == "unmatched_authors" and not args.users:
            raise SystemExit("unmatched_authors needs --users")
        posts = _stored(spark, args.posts, S.POSTS_COLUMNS)
        comments = _stored(spark, args.comments, S.COMMENTS_COLUMNS)
        users = read_users_dimension(spark, args.users) if args.users else None
        result = REPORTS[args.name](posts, comments, users)
        result.write.mode("errorifexists").option("header", "true").csv(args.output)
        return
    lines = read_dump_files(spark, args.dumps)
    users = read_users_dimension(spark, args.users)
    lexicon = load_lexicon(read_word_list_files(spark, args.positive, args.negative))
    job = B.backfill_posts if args.kind == "posts" else B.backfill_comments
    job(lines, users, lexicon, args.table, args.rejects, strict=args.strict, pattern=args.pattern)


if __name__ == "__main__":
    main()
