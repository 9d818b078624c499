"""Named queries over a folder of input tables.

Every function here takes a ``SparkSession`` and the folder that holds the
input tables (``post_lines``, ``comment_lines``, ``user_lines``,
``topic_records`` and ``word_lists`` as Parquet) and returns a DataFrame.
Jobs that store tables keep them in a ``Warehouse`` under the session's
shared checkpoint folder, build each table once, and return what was stored
read back, so reports always run on stored data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.functions import text as X
from forumtone.functions.timestamps import DEFAULT_STAMP_PATTERN, batch_stamp, event_timestamp, missing_timestamp
from forumtone.operators import records as R
from forumtone.operators.enrich import enrich_comments as _enrich_comments
from forumtone.operators.enrich import enrich_posts as _enrich_posts
from forumtone.operators.partitioning import spread_small_input
from forumtone.operators.scoring import lexicon_match as _lexicon_match
from forumtone.operators.scoring import polarity_counts as _polarity_counts
from forumtone.operators.scoring import sentiment_scores as _sentiment_scores
from forumtone.plans import batch as B
from forumtone.plans import quality as Q
from forumtone.plans import reports as P
from forumtone.plans import threads as H
from forumtone.plans.influence import author_influence as _author_influence
from forumtone.plans.learned import judge_sentiment, ranking_quality, train_sentiment, with_balance
from forumtone.plans.merging import line_versions, merge_posts, message_versions, read_current_posts
from forumtone.plans.mood import mood_changes as _mood_changes
from forumtone.plans.tag_summary import merge_new_folders, read_tag_summary
from forumtone.plans.warehouse import Warehouse, join_path
from forumtone.sinks.tables import read_csv, read_stored, register_table, write_csv
from forumtone.sources import dumps as D
from forumtone.sources.lexicon import lexicon_table, load_lexicon, swap_lists
from forumtone.sources.messages import COMMENTS_TOPIC, POSTS_TOPIC, decode_messages
from forumtone.sources.users import users_dimension as _users_dimension
from forumtone.sources.users import users_xml_scan as _users_xml_scan
from forumtone.streaming.answers import read_first_answers, start_answers_stream
from forumtone.streaming.heated import read_heated_threads, start_heated_stream
from forumtone.streaming.jobs import run_until_caught_up, start_comments_stream, start_posts_stream
from forumtone.streaming.trend import read_trend, start_trend_stream

# A fixed processing instant for ``batch_stamp``, so that its output repeats.
SAMPLE_BATCH_INSTANT = _dt.datetime(2019, 4, 1, 9, 5, 7, 987000, tzinfo=_dt.timezone.utc)


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.for_tables(spark, tables_dir)


# ----------------------------------------------------------------- sources

def dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the posts and comments dumps as keyed records."""
    wh = _wh(spark, tables_dir)
    return D.dump_rows(wh.post_lines(), S.POST_KEY).unionByName(D.dump_rows(wh.comment_lines(), S.COMMENT_KEY))


def decode_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the log, decoded, as stored by a checkpointed stream."""
    wh = _wh(spark, tables_dir)
    base = join_path(wh.root, "decoded_messages")
    table, checkpoint = join_path(base, "table"), join_path(base, "checkpoint")
    decoded = decode_messages(wh.message_stream()).drop("valid_utf8")
    query = (
        decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).queryName("decoded_messages").start(table)
    )
    run_until_caught_up([query])
    return spark.read.parquet(table).select("topic", "partition", "offset", "timestamp", "key", "value")


def users_xml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed record (file_name, line_no, Id, DisplayName, Location) per well-formed user row."""
    return _users_xml_scan(_wh(spark, tables_dir).user_lines())


def users_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension (id, name, location) from the users dump; nothing deduplicated."""
    return _users_dimension(_wh(spark, tables_dir).user_lines())


def build_users_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user dimension in its nested layout, read back."""
    wh = _wh(spark, tables_dir)
    return spark.read.parquet(wh.users_path()).select("_1", "_2")


def users_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user dimension loaded flat."""
    return _wh(spark, tables_dir).users()


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct word-list entry with a flag per list (word, pos, neg)."""
    return lexicon_table(_wh(spark, tables_dir).word_lists())


# ----------------------------------------------------------------- records

def _parsed_posts(wh: Warehouse) -> DataFrame:
    return B.parse_post_records(B.dump_records(wh.post_lines(), S.POST_KEY))


def _parsed_comments(wh: Warehouse) -> DataFrame:
    return B.parse_comment_records(B.dump_records(wh.comment_lines(), S.COMMENT_KEY))


PARSED_POST_COLUMNS = ["rowKey", "postId", "postTypeId", "parentId", "creationDateTime", "score", "viewCount",
                       "title", "body", "ownerUserId", "tags", "answerCount", "commentCount", "favoriteCount"]
PARSED_COMMENT_COLUMNS = ["rowKey", "commentId", "postId", "score", "text", "creationDate", "userId"]


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted post records as typed columns with defaults for absent attributes, text uncleaned."""
    return R.accepted(_parsed_posts(_wh(spark, tables_dir))).select(*PARSED_POST_COLUMNS)


def parse_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted comment records as typed columns with defaults for absent attributes, text uncleaned."""
    return R.accepted(_parsed_comments(_wh(spark, tables_dir))).select(*PARSED_COMMENT_COLUMNS)


def _stored_rejects(wh: Warehouse, backfill: str, stream) -> DataFrame:
    cols = S.REJECTS_COLUMNS
    return read_stored(wh.spark, join_path(backfill, "rejects"), cols).unionByName(
        read_stored(wh.spark, stream.rejects_path, cols)
    )


def post_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined post lines and post messages, as stored by the jobs."""
    wh = _wh(spark, tables_dir)
    return _stored_rejects(wh, wh.posts_backfill(), wh.posts_stream())


def comment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined comment lines and comment messages, as stored by the jobs."""
    wh = _wh(spark, tables_dir)
    return _stored_rejects(wh, wh.comments_backfill(), wh.comments_stream())


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected values per input source."""
    wh = _wh(spark, tables_dir)
    decoded = decode_messages(wh.topic_records())
    return Q.reject_counts({
        "post_lines": _parsed_posts(wh),
        "comment_lines": _parsed_comments(wh),
        POSTS_TOPIC: B.parse_post_records(B.message_records(decoded.where(F.col("topic") == POSTS_TOPIC))),
        COMMENTS_TOPIC: B.parse_comment_records(
            B.message_records(decoded.where(F.col("topic") == COMMENTS_TOPIC))),
    })


def backfill_rejects_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a strict backfill would fail on: the first rejected line of each dump file.  Writes nothing."""
    wh = _wh(spark, tables_dir)
    posts, comments = spread_small_input(wh.post_lines()), spread_small_input(wh.comment_lines())
    found = [("post_lines", Q.first_rejects(posts, B.parse_post_records(D.dump_rows(posts, S.POST_KEY)))),
             ("comment_lines", Q.first_rejects(comments, B.parse_comment_records(D.dump_rows(comments, S.COMMENT_KEY))))]
    first, second = [files.select(F.lit(name).alias("source"), "*") for name, files in found]
    return first.unionByName(second).orderBy(F.desc("source"), "file_name")


# ----------------------------------------------------------------- text

def clean_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted post's body with markup spans removed and whitespace collapsed."""
    posts = R.accepted(_parsed_posts(_wh(spark, tables_dir)))
    return posts.select("origin", "postId", X.clean_body(F.col("body")).alias("body"))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted post's title normalized; markup stays as escaped text."""
    posts = R.accepted(_parsed_posts(_wh(spark, tables_dir)))
    return posts.select("origin", "postId", X.clean_text(F.col("title")).alias("title"))


def clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted comment's text normalized by the title rules."""
    comments = R.accepted(_parsed_comments(_wh(spark, tables_dir)))
    return comments.select("origin", "commentId", X.clean_text(F.col("text")).alias("text"))


def clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted post's tags flattened to a space-separated string."""
    posts = R.accepted(_parsed_posts(_wh(spark, tables_dir)))
    return posts.select("origin", "postId", X.clean_tags(F.col("tags")).alias("tags"))


def event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation-date text and its UTC instant for every well-formed row."""
    wh = _wh(spark, tables_dir)
    records = B.dump_records(wh.post_lines(), S.POST_KEY).unionByName(
        B.dump_records(wh.comment_lines(), S.COMMENT_KEY))
    parsed = R.parse_xml(records, ["CreationDate"]).where(F.col("xml_ok"))
    raw = F.col("a_CreationDate")
    ts = F.when(raw.isNull(), missing_timestamp()).otherwise(event_timestamp(raw))
    return parsed.select("origin", raw.alias("raw"), ts.alias("ts"))


def batch_stamp_query(spark: SparkSession, tables_dir: str, when: _dt.datetime = SAMPLE_BATCH_INSTANT,
                      pattern: str = DEFAULT_STAMP_PATTERN) -> DataFrame:
    """Parsed comments stamped with one processing instant."""
    comments = R.accepted(_parsed_comments(_wh(spark, tables_dir)))
    return comments.select("origin", "commentId", batch_stamp(when, pattern).alias("stamp"))


def _texts(wh: Warehouse) -> DataFrame:
    """Cleaned post bodies and comment texts as (origin, rowKey, id, text)."""
    posts = R.accepted(_parsed_posts(wh)).select(
        "origin", "rowKey", F.col("postId").alias("id"), X.clean_body(F.col("body")).alias("text"))
    comments = R.accepted(_parsed_comments(wh)).select(
        "origin", "rowKey", F.col("commentId").alias("id"), X.clean_text(F.col("text")).alias("text"))
    return posts.unionByName(comments)


def _tokens(wh: Warehouse) -> DataFrame:
    return _texts(wh).select("origin", "rowKey", "id", X.tokenize(F.col("text")).alias("tokens"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token arrays of cleaned post bodies and comment texts (origin, rowKey, id, tokens)."""
    return _tokens(_wh(spark, tables_dir))


def lexicon_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its position and list flags."""
    wh = _wh(spark, tables_dir)
    return _lexicon_match(_tokens(wh), wh.lexicon(), carry=["origin", "rowKey"])


def _scored(wh: Warehouse) -> DataFrame:
    return _sentiment_scores(_polarity_counts(_tokens(wh), wh.lexicon()))


def polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative list matches per text, repeats counted."""
    return _scored(_wh(spark, tables_dir)).select("origin", "rowKey", "id", "pos_score", "neg_score")


def sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, net score and average score per text."""
    return _scored(_wh(spark, tables_dir)).select("origin", "rowKey", "id", "n_tokens", "tot_score", "avg_score")


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment label of each text."""
    return _scored(_wh(spark, tables_dir)).select("origin", "rowKey", "id", "sentiment_label")


def _judged_texts(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """All texts as a trained model judges them, and how well it does, from a build that is made once.

    The model learns with half of the list words only.  The others, those with an odd number of characters, are
    kept back to test it on texts that it wasn't taught.
    """
    kept_back = F.length("entry") % 2 == 1
    folder, done = wh._attempt("learned_sentiment", "quality")
    model, quality, stored = (join_path(folder, name) for name in ("model", "quality", "texts"))
    if not done:
        # stored, since learning, testing and judging all read the texts, and parsing them takes far longer than reading
        texts = with_balance(_tokens(wh), load_lexicon(wh.word_lists().where(~kept_back)), "known")
        with_balance(texts, load_lexicon(wh.word_lists().where(kept_back)), "hidden").write.parquet(stored)
    texts = wh.spark.read.parquet(stored)
    if not done:
        train_sentiment(texts, model)
        ranking_quality(judge_sentiment(texts.where("known = 0"), model), "hidden").write.parquet(quality)
    return judge_sentiment(texts, model), wh.spark.read.parquet(quality)


def learned_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's chance of being positive by a model that learned from the texts the word lists can judge."""
    judged, _ = _judged_texts(_wh(spark, tables_dir))
    return judged.select("origin", "rowKey", "id", (F.col("known") != 0).alias("taught"), "positive_chance")


def learned_sentiment_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the trained model orders texts that it wasn't taught, by list words that it doesn't know."""
    return _judged_texts(_wh(spark, tables_dir))[1]


def lexicon_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct texts of every list word that matches."""
    wh = _wh(spark, tables_dir)
    return Q.lexicon_word_counts(_lexicon_match(_tokens(wh), wh.lexicon(), carry=["origin"]))


def lexicon_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list lines that are empty, repeated, unmatchable or on both lists."""
    return Q.lexicon_validation(_wh(spark, tables_dir).word_lists())


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words missing from both lists, with the sentiment of the texts that hold them."""
    wh = _wh(spark, tables_dir)
    return Q.lexicon_candidates(_scored(wh), wh.word_lists())


# ----------------------------------------------------------------- enrichment

def enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted post with its author's name and location (left join, fallbacks)."""
    wh = _wh(spark, tables_dir)
    posts = R.accepted(_parsed_posts(wh)).select("origin", "postId", "ownerUserId")
    return _enrich_posts(posts, _users_dimension(wh.user_lines()), salt_by="origin")


def enrich_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted comment with its author's name and location (left join, fallbacks)."""
    wh = _wh(spark, tables_dir)
    comments = R.accepted(_parsed_comments(wh)).select("origin", "commentId", "userId")
    return _enrich_comments(comments, _users_dimension(wh.user_lines()), salt_by="origin")


def duplicate_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids held by more than one user record."""
    return Q.duplicate_user_ids(_users_dimension(_wh(spark, tables_dir).user_lines()))


# ----------------------------------------------------------------- stored tables

def backfill_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored 21-column posts table built from the posts dump, read back."""
    return _wh(spark, tables_dir).backfilled_posts()


def backfill_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored 14-column comments table built from the comments dump, read back."""
    return _wh(spark, tables_dir).backfilled_comments()


def stream_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table rows produced by the posts stream over the message log, read back."""
    return _wh(spark, tables_dir).streamed_posts()


def stream_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments table rows produced by the comments stream over the message log, read back."""
    return _wh(spark, tables_dir).streamed_comments()


def _table_name(wh: Warehouse, base: str) -> str:
    """A catalog name for ``base`` that is unique to this warehouse's stored data."""
    return f"{base}_{wh.root.rstrip('/').rsplit('/', 1)[-1]}"


def posts_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled posts folder declared as an external table partitioned by dt."""
    wh = _wh(spark, tables_dir)
    path = join_path(wh.posts_backfill(), "table")
    table = register_table(spark, _table_name(wh, "posts_parquet"), path, S.POSTS_COLUMNS)
    return table.select(*S.names_of(S.POSTS_COLUMNS), S.PARTITION_COLUMN)


def comments_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled comments folder declared as an external table partitioned by dt."""
    wh = _wh(spark, tables_dir)
    path = join_path(wh.comments_backfill(), "table")
    table = register_table(spark, _table_name(wh, "comments_parquet"), path, S.COMMENTS_COLUMNS)
    return table.select(*S.names_of(S.COMMENTS_COLUMNS), S.PARTITION_COLUMN)


def _export(wh: Warehouse, name: str, rows: DataFrame, columns) -> DataFrame:
    folder, done = wh._attempt(name)
    if not done:
        write_csv(rows, folder)
    return read_csv(wh.spark, folder, columns)


def export_posts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled posts written as @#$-separated CSV and read back with the declared schema."""
    wh = _wh(spark, tables_dir)
    return _export(wh, "posts_csv", wh.backfilled_posts(), S.POSTS_COLUMNS)


def export_comments_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled comments written as @#$-separated CSV and read back with the declared schema."""
    wh = _wh(spark, tables_dir)
    return _export(wh, "comments_csv", wh.backfilled_comments(), S.COMMENTS_COLUMNS)


def rescore_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored posts re-scored with the positive and negative lists swapped."""
    wh = _wh(spark, tables_dir)
    folder, done = wh._attempt("posts_rescored")
    if not done:
        swapped = load_lexicon(swap_lists(wh.word_lists()))
        B.rescore_posts(spark, join_path(wh.posts_backfill(), "table"), swapped, folder)
    return read_stored(spark, folder, S.POSTS_COLUMNS)


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post in its newest version: the posts dump with the messages merged into it, read back."""
    wh = _wh(spark, tables_dir)
    folder, done = wh._attempt("current_posts", "snapshot-2")
    if not done:
        merge_posts(folder, line_versions(wh.post_lines()), wh.users(), wh.lexicon())
        merge_posts(folder, message_versions(decode_messages(wh.topic_records(), [POSTS_TOPIC])), wh.users(), wh.lexicon())
    return read_current_posts(spark, folder)


def stream_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and comments of the message log as two streams wrote them to CSV, read back."""
    wh = _wh(spark, tables_dir)
    posts = wh.caught_up_stream("posts_csv_stream", start_posts_stream, wh.users(), wh.lexicon(), as_csv=True)
    comments = wh.caught_up_stream("comments_csv_stream", start_comments_stream, wh.users(), wh.lexicon(), as_csv=True)
    scores, names = ["sentiment_label", "avg_score"], ["userName", "location"]
    none = F.lit(None).cast("string")
    return read_csv(spark, posts.table_path, S.POSTS_COLUMNS, streamed=True).select(
        "rowKey", F.col("postId").alias("id"), F.col("creationDateTime").alias("created"), *scores, "title", "tags",
        F.col("body").alias("text"), *names,
    ).unionByName(read_csv(spark, comments.table_path, S.COMMENTS_COLUMNS, streamed=True).select(
        "rowKey", F.col("commentId").alias("id"), F.col("creationDate").alias("created"), *scores, none.alias("title"),
        none.alias("tags"), "text", *names))


def stream_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and their mood for each hour, as kept up to date by a stream over the message log."""
    wh = _wh(spark, tables_dir)
    return read_trend(spark, wh.caught_up_stream("sentiment_trend", start_trend_stream, wh.lexicon()).table_path)


def stream_heated_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that drew three or more negative comments, each within a day of the one before, as a stream reports them."""
    wh = _wh(spark, tables_dir)
    return read_heated_threads(spark, wh.caught_up_stream("heated_threads", start_heated_stream, wh.lexicon()).table_path)


def stream_first_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question with its first answer, if it has one yet, as a stream over the message log keeps them."""
    return read_first_answers(spark, _wh(spark, tables_dir).caught_up_stream("first_answers", start_answers_stream).table_path)


# ----------------------------------------------------------------- reports

def post_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per sentiment label, fewest first."""
    return P.sentiment_distribution(_wh(spark, tables_dir).posts())


def comment_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments per sentiment label, fewest first."""
    return P.sentiment_distribution(_wh(spark, tables_dir).comments())


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share of all posts and of all comments, to two decimals."""
    wh = _wh(spark, tables_dir)
    return P.sentiment_share(wh.posts(), wh.comments())


def daily_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per UTC creation date."""
    return P.daily_post_counts(_wh(spark, tables_dir).posts())


def daily_posts_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per UTC creation date from 2019-03-31 to 2019-05-02."""
    return P.daily_posts_in_range(_wh(spark, tables_dir).posts())


def daily_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments per UTC creation date."""
    return P.daily_comment_counts(_wh(spark, tables_dir).comments())


def daily_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per UTC creation date and label."""
    return P.daily_sentiment_mix(_wh(spark, tables_dir).posts())


def top_tags_by_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tags carried by the most distinct posts."""
    return P.top_tags_by_posts(_wh(spark, tables_dir).posts())


def top_posts_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed distinct posts."""
    return P.top_posts_by_views(_wh(spark, tables_dir).posts())


def extreme_sentiment_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tags with the highest and the ten with the lowest mean post score."""
    return P.extreme_sentiment_tags(_wh(spark, tables_dir).posts())


def tag_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag's distinct posts, mean score and positive and negative posts."""
    return P.tag_sentiment_summary(_wh(spark, tables_dir).posts())


def sentiment_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts and comments per author location and label."""
    wh = _wh(spark, tables_dir)
    return P.sentiment_by_location(wh.posts(), wh.comments())


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author id and stored name: posts, comments and mean score."""
    wh = _wh(spark, tables_dir)
    return P.author_sentiment(wh.posts(), wh.comments())


def post_comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commented post id: comments, mean score, negative comments, whether the post is stored."""
    wh = _wh(spark, tables_dir)
    return P.post_comment_sentiment(wh.comments(), wh.posts())


def unmatched_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author ids of stored rows that no user record has, with their row counts."""
    wh = _wh(spark, tables_dir)
    return P.unmatched_authors(wh.posts(), wh.comments(), wh.users())


def sentiment_by_post_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label distribution of stored posts per post type."""
    return P.sentiment_by_post_type(_wh(spark, tables_dir).posts())


def question_answer_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered question's own score next to its answers' scores."""
    return P.question_answer_sentiment(_wh(spark, tables_dir).posts())


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per input source and reason, from the stored rejects."""
    wh = _wh(spark, tables_dir)
    cols = S.REJECTS_COLUMNS
    posts_backfill, comments_backfill = wh.posts_backfill(), wh.comments_backfill()
    return Q.reject_reasons({
        "post_lines": read_stored(spark, join_path(posts_backfill, "rejects"), cols),
        "comment_lines": read_stored(spark, join_path(comments_backfill, "rejects"), cols),
        POSTS_TOPIC: read_stored(spark, wh.posts_stream().rejects_path, cols),
        COMMENTS_TOPIC: read_stored(spark, wh.comments_stream().rejects_path, cols),
    })


def discussion_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each discussion's posts and comments in time order with the mean score so far."""
    wh = _wh(spark, tables_dir)
    return H.discussion_threads(wh.posts(), wh.comments())


def incremental_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag report over the backfilled posts, with the streamed posts merged into it afterwards."""
    wh = _wh(spark, tables_dir)
    summary = join_path(wh.root, "tag_summary")
    for posts in (join_path(wh.posts_backfill(), "table"), wh.posts_stream().table_path):
        merge_new_folders(spark, summary, posts)
    return read_tag_summary(spark, summary)


def mood_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods into which each tag's days fall by their mean score."""
    return _mood_changes(_wh(spark, tables_dir).posts())


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author's influence by who answers and comments on them."""
    wh = _wh(spark, tables_dir)
    return _author_influence(wh.posts(), wh.comments())
