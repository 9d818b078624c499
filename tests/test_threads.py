"""Discussion threads against a direct version on made-up posts and comments."""

import datetime as dt
import random

import pytest

from forumtone.plans.threads import discussion_threads

POST = "postId BIGINT, postTypeId BIGINT, parentId BIGINT, creationDateTime TIMESTAMP, sentiment_label STRING, avg_score FLOAT"
COMMENT = "commentId BIGINT, postId BIGINT, creationDate TIMESTAMP, sentiment_label STRING, avg_score FLOAT"


def _direct(posts, comments):
    thread = {}
    rows = set()
    for post, kind, parent, when, label, score in posts:
        if post != -1:
            t = parent if kind == 2 and parent != -1 else post
            thread.setdefault(post, set()).add(t)
            rows.add((t, "Post", post, when, label, score))
    for comment, post, when, label, score in comments:
        if post not in (0, -1):
            rows |= {(t, "Comment", comment, when, label, score) for t in thread.get(post, {post})}
    found, scores = [], {}
    order = lambda r: (r[0], r[3], r[1] != "Post", r[2], r[5] is not None, r[5] or 0)
    for row in sorted(rows, key=order):
        seen = scores.setdefault(row[0], [0, []])
        seen[0] += 1
        seen[1] += [row[5]] if row[5] is not None else []
        found.append((row[0], seen[0], *row[1:], sum(seen[1]) / len(seen[1]) if seen[1] else None))
    return found


def test_threads_equal_a_direct_version_and_large_ones_are_split(spark):
    draw = random.Random(8)
    when = lambda: dt.datetime(2019, 4, 1) + dt.timedelta(minutes=draw.randrange(300))
    score = lambda: draw.choice([("NOT_UNDERSTOOD", None), ("POSITIVE", 0.125), ("NEGATIVE", -0.25)])
    posts = [(draw.choice([-1, *range(1, 30)]), draw.choice([1, 2, 4]), draw.choice([-1, 1, 5, 77]), when(), *score()) for _ in range(80)]
    # a third of all comments stands under one post, and many share a time
    comments = [(i // 2, draw.choice([5, 0, -1, *range(1, 40), 5, *[5] * 20]), when(), *score()) for i in range(1500)]
    comments += comments[:50]
    table = discussion_threads(spark.createDataFrame(posts, POST), spark.createDataFrame(comments, COMMENT), slices=12)
    found, expected = table.orderBy("thread_id", "position").collect(), _direct(posts, comments)
    assert [tuple(r)[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r.running_score for r in found] == [r[-1] if r[-1] is None else pytest.approx(r[-1]) for r in expected]


def test_threads_of_nothing(spark):
    assert discussion_threads(spark.createDataFrame([], POST), spark.createDataFrame([], COMMENT)).count() == 0
