"""Each query with a DuckDB formulation gives the same rows as its SQL at sf0.01."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone import queries as Q
from forumtone.queries_sql import ORACLE_SQL

INPUTS = ["post_lines", "comment_lines", "user_lines", "topic_records", "word_lists"]

SPARK_QUERY = {
    "dump_rows": Q.dump_rows,
    "users_xml_scan": Q.users_xml_scan,
    "users_dimension": Q.users_dimension,
    "users_parquet_scan": Q.users_parquet_scan,
    "build_users_dimension": Q.build_users_dimension,
    "lexicon_load": Q.lexicon_load,
    "parse_posts": Q.parse_posts,
    "parse_comments": Q.parse_comments,
    "reject_counts": Q.reject_counts,
    "backfill_rejects_strict": Q.backfill_rejects_strict,
    "clean_body": Q.clean_body,
    "clean_titles": Q.clean_titles,
    "clean_tags": Q.clean_tags,
    "clean_comment_text": Q.clean_comment_text,
    "event_timestamps": Q.event_timestamps,
    "tokenize": Q.tokenize,
    "lexicon_match": Q.lexicon_match,
    "polarity_counts": Q.polarity_counts,
    "sentiment_scores": Q.sentiment_scores,
    "sentiment_labels": Q.sentiment_labels,
    "lexicon_word_counts": Q.lexicon_word_counts,
    "lexicon_candidates": Q.lexicon_candidates,
    "lexicon_validation": Q.lexicon_validation,
    "enrich_posts": Q.enrich_posts,
    "enrich_comments": Q.enrich_comments,
    "duplicate_user_ids": Q.duplicate_user_ids,
    "backfill_posts": Q.backfill_posts,
    "backfill_comments": Q.backfill_comments,
    "stream_posts": Q.stream_posts,
    "stream_comments": Q.stream_comments,
    "export_posts_csv": Q.export_posts_csv,
    "rescore_posts": Q.rescore_posts,
    "batch_stamp": Q.batch_stamp_query,
    "export_comments_csv": Q.export_comments_csv,
    "post_sentiment_distribution": Q.post_sentiment_distribution,
    "comment_sentiment_distribution": Q.comment_sentiment_distribution,
    "sentiment_share": Q.sentiment_share,
    "daily_post_counts": Q.daily_post_counts,
    "daily_posts_in_range": Q.daily_posts_in_range,
    "daily_comment_counts": Q.daily_comment_counts,
    "daily_sentiment_mix": Q.daily_sentiment_mix,
    "top_tags_by_posts": Q.top_tags_by_posts,
    "top_posts_by_views": Q.top_posts_by_views,
    "extreme_sentiment_tags": Q.extreme_sentiment_tags,
    "tag_sentiment_summary": Q.tag_sentiment_summary,
    "sentiment_by_location": Q.sentiment_by_location,
    "author_sentiment": Q.author_sentiment,
    "post_comment_sentiment": Q.post_comment_sentiment,
    "unmatched_authors": Q.unmatched_authors,
    "sentiment_by_post_type": Q.sentiment_by_post_type,
    "question_answer_sentiment": Q.question_answer_sentiment,
    "current_posts": Q.current_posts,
    "stream_to_csv": Q.stream_to_csv,
    "stream_sentiment_trend": Q.stream_sentiment_trend,
    "stream_heated_threads": Q.stream_heated_threads,
    "stream_first_answers": Q.stream_first_answers,
    "discussion_threads": Q.discussion_threads,
    "incremental_tag_summary": Q.incremental_tag_summary,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _spark_rows(df):
    # Year-one timestamps cannot become Python datetimes; compare them as text.
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            df = df.withColumn(field.name, F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    yield con
    con.close()


def test_every_formulation_has_a_query():
    assert set(ORACLE_SQL) == set(SPARK_QUERY)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, duck, tables, name):
    expected = Counter(tuple(_norm(x) for x in r) for r in duck.execute(ORACLE_SQL[name]).fetchall())
    got = _spark_rows(SPARK_QUERY[name](spark, tables))
    assert got == expected
