import datetime as dt

from pyspark.sql import functions as F

from forumtone.plans import quality as Q
from forumtone.plans import reports as P


def _posts(spark, rows):
    """rows: (postId, created text, label, avg, tags, viewCount, title, ownerUserId, userName, location)"""
    df = spark.createDataFrame(
        rows,
        "postId BIGINT, created STRING, sentiment_label STRING, avg_score FLOAT, tags STRING, "
        "viewCount BIGINT, title STRING, ownerUserId BIGINT, userName STRING, location STRING",
    )
    return df.withColumn("creationDateTime", F.to_timestamp("created")).drop("created")


# Made-up stored posts: a repeated row, a post stored under two names, boundary days and no tags.
POSTS = [
    (1, "2019-03-31 00:00:00", "POSITIVE", 0.1, "a b ", 10, "t1", 7, "ann", "Lisbon"),
    (1, "2019-03-31 00:00:00", "POSITIVE", 0.1, "a b ", 10, "t1", 7, "ann", "Lisbon"),
    (2, "2019-05-02 23:59:59.999", "NEGATIVE", -0.1, "b ", 50, "t2", 8, "bob", "Missing location"),
    (3, "2019-05-03 00:00:00", "NEUTRAL", 0.0, "c ", 50, "a title", 8, "bob", "Missing location"),
    (3, "2019-05-03 00:00:00", "NEUTRAL", 0.0, "c ", 50, "b title", 8, "bob dup", "Missing location"),
    (4, "2019-03-30 12:00:00", "NOT_UNDERSTOOD", None, "N/A", -1, "N/A", -1, "Missing user name", "Missing location"),
    (5, "2019-04-10 08:00:00", "VERY_POSITIVE", 0.5, "a ", 5, "t5", 9, "cy", ""),
]


def test_distribution_and_share(spark):
    posts = _posts(spark, POSTS)
    dist = [tuple(r) for r in P.sentiment_distribution(posts).collect()]
    assert dist == [("NEGATIVE", 1), ("NOT_UNDERSTOOD", 1), ("VERY_POSITIVE", 1), ("NEUTRAL", 2), ("POSITIVE", 2)]
    # 1 comment of 32 with a label: 3.125 rounds to the even 3.12.
    comments = spark.createDataFrame([("NEUTRAL",)] * 31 + [("NEGATIVE",)], "sentiment_label STRING")
    share = {(r.rowKey, r.sentiment_label): r.share for r in P.sentiment_share(posts, comments).collect()}
    assert share[("Comment", "NEGATIVE")] == 3.12 and share[("Comment", "NEUTRAL")] == 96.88
    assert share[("Post", "POSITIVE")] == 28.57


def test_round_share_ties_to_even(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 32), (3, 32), (1, 3), (2, 3), (1, 1)], "c BIGINT, t BIGINT")
    got = [r.s for r in df.select(P.round_share("c", "t").alias("s")).collect()]
    assert got == [12.5, 37.5, 3.12, 9.38, 33.33, 66.67, 100.0]


def test_daily_reports(spark):
    posts = _posts(spark, POSTS)
    days = {r.Date: r["count"] for r in P.daily_post_counts(posts).collect()}
    assert days[dt.date(2019, 3, 31)] == 2 and days[dt.date(2019, 5, 3)] == 2
    ranged = {r.Date: r["count"] for r in P.daily_posts_in_range(posts).collect()}
    assert ranged == {dt.date(2019, 3, 31): 2, dt.date(2019, 4, 10): 1, dt.date(2019, 5, 2): 1}
    mix = {(r.Date, r.sentiment_label): r["count"] for r in P.daily_sentiment_mix(posts).collect()}
    assert mix[(dt.date(2019, 5, 3), "NEUTRAL")] == 2


def test_tag_reports(spark):
    posts = _posts(spark, POSTS)
    top = [tuple(r) for r in P.top_tags_by_posts(posts, k=2).collect()]
    assert top == [("a", 2), ("b", 2)]
    summary = {r.tag: tuple(r)[1:] for r in P.tag_sentiment_summary(posts).collect()}
    assert set(summary) == {"a", "b", "c"}
    assert summary["a"][0] == 2 and abs(summary["a"][1] - (0.1 + 0.5) / 2) < 1e-6
    assert summary["a"][2:] == (2, 0) and summary["b"][2:] == (1, 1) and summary["c"][2:] == (0, 0)
    extreme = {r.tag: r.mean_score for r in P.extreme_sentiment_tags(posts, n=10).collect()}
    assert set(extreme) == {"a", "b", "c"}
    one_side = [r.tag for r in P.extreme_sentiment_tags(posts, n=1).collect()]
    assert sorted(one_side) == ["a", "b"]


def test_top_posts_by_views(spark):
    got = [tuple(r) for r in P.top_posts_by_views(_posts(spark, POSTS), k=3).collect()]
    assert got == [(2, "t2", 50), (3, "a title", 50), (1, "t1", 10)]


def test_people_and_places(spark):
    posts = _posts(spark, POSTS)
    comments = spark.createDataFrame(
        [(1, 8, "bob", "Missing location", "NEGATIVE", -0.5), (99, 8, "bob", "Missing location", "NEUTRAL", None),
         (0, 42, "Missing user name", "Missing location", "VERY_NEGATIVE", -1.0)],
        "postId BIGINT, userId BIGINT, userName STRING, location STRING, sentiment_label STRING, avg_score FLOAT",
    )
    loc = {(r.rowKey, r.location, r.sentiment_label): r.Counter for r in P.sentiment_by_location(posts, comments).collect()}
    assert loc[("Post", "Missing location", "NEUTRAL")] == 2 and loc[("Comment", "Missing location", "NEUTRAL")] == 1
    authors = {(r.author_id, r.userName): tuple(r)[2:] for r in P.author_sentiment(posts, comments).collect()}
    assert authors[(8, "bob")][:2] == (2, 2) and abs(authors[(8, "bob")][2] - (-0.2)) < 1e-6
    assert authors[(8, "bob dup")][:2] == (1, 0)
    pcs = {r.postId: tuple(r)[1:] for r in P.post_comment_sentiment(comments, posts).collect()}
    assert pcs[1] == (1, -0.5, 1, True) and pcs[99] == (1, None, 0, False) and pcs[0][3] is False
    users = spark.createDataFrame([(7, "ann", None), (8, "bob", None)], "id BIGINT, name STRING, location STRING")
    unmatched = {(r.rowKey, r.author_id): r.rows for r in P.unmatched_authors(posts, comments, users).collect()}
    assert unmatched == {("Post", -1): 1, ("Post", 9): 1, ("Comment", 42): 1}


def test_quality_reports(spark):
    lists = spark.createDataFrame(
        [("positive", 1, "good"), ("positive", 2, ""), ("positive", 3, "good"), ("positive", 4, "Top"),
         ("positive", 5, "both"), ("negative", 1, "both"), ("negative", 2, "bad"), ("negative", 3, "bad "),
         ("negative", 4, "both")],
        "list_name STRING, line_no INT, entry STRING",
    )
    issues = {(r.list_name, r.line_no): r.issue for r in Q.lexicon_validation(lists).collect()}
    assert issues == {("positive", 2): "empty", ("positive", 3): "duplicate", ("positive", 4): "never_matches",
                      ("positive", 5): "in_both_lists", ("negative", 1): "in_both_lists",
                      ("negative", 3): "never_matches", ("negative", 4): "duplicate"}
    users = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "x", "l"), (2, "y", "l"), (3, None, None), (None, "n", None)],
        "id BIGINT, name STRING, location STRING",
    )
    dups = {r.id: (r.rows, r.distinct_rows) for r in Q.duplicate_user_ids(users).collect()}
    assert dups == {1: (2, 1), 2: (2, 2)}
    matches = spark.createDataFrame(
        [("o1", "good", 1, 0), ("o1", "good", 1, 0), ("o2", "good", 1, 0), ("o2", "both", 1, 1), ("o3", "x", 0, 0)],
        "origin STRING, token STRING, pos INT, neg INT",
    )
    counts = {(r.list_name, r.word): (r.occurrences, r.texts) for r in Q.lexicon_word_counts(matches).collect()}
    assert counts == {("positive", "good"): (3, 2), ("positive", "both"): (1, 1), ("negative", "both"): (1, 1)}


def test_reject_counts(spark):
    a = spark.createDataFrame([(None,), ("bad",), (None,)], "reject_reason STRING")
    b = spark.createDataFrame([("bad",)], "reject_reason STRING")
    got = {r.source: (r.accepted, r.rejected) for r in Q.reject_counts({"x": a, "y": b}).collect()}
    assert got == {"x": (2, 1), "y": (0, 1)}


def test_question_answer_sentiment(spark):
    rows = [
        (1, 1, -1, "POSITIVE", 0.2), (1, 1, -1, "POSITIVE", 0.2),
        (2, 2, 1, "NEGATIVE", -0.1), (2, 2, 1, "NEGATIVE", -0.1), (3, 2, 1, "NEUTRAL", 0.0),
        (4, 1, -1, "NEUTRAL", 0.0), (5, 2, 99, "NEGATIVE", -0.2),
    ]
    posts = spark.createDataFrame(
        rows, "postId BIGINT, postTypeId BIGINT, parentId BIGINT, sentiment_label STRING, avg_score FLOAT")
    got = [tuple(r) for r in P.question_answer_sentiment(posts).collect()]
    assert len(got) == 1
    pid, q, n, mean, neg = got[0]
    assert (pid, n, neg) == (1, 2, 1) and abs(q - 0.2) < 1e-6 and abs(mean - (-0.05)) < 1e-6
    mix = {(r.postTypeId, r.sentiment_label): r.Counter for r in P.sentiment_by_post_type(posts).collect()}
    assert mix[(2, "NEGATIVE")] == 3 and mix[(1, "POSITIVE")] == 2


def test_reject_reasons(spark):
    a = spark.createDataFrame([("o1", "x", "bad date"), ("o2", "y", "bad date")], "origin STRING, raw STRING, reason STRING")
    b = spark.createDataFrame([("o3", "z", "not xml")], "origin STRING, raw STRING, reason STRING")
    got = {(r.source, r.reason): r.rejected for r in Q.reject_reasons({"a": a, "b": b}).collect()}
    assert got == {("a", "bad date"): 2, ("b", "not xml"): 1}
