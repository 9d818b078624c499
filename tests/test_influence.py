"""Influence of authors against a plain ranking on made-up graphs."""

import random
from collections import Counter

import pytest

from forumtone.plans import influence
from forumtone.plans.influence import author_influence

POST = "postId BIGINT, postTypeId BIGINT, parentId BIGINT, ownerUserId BIGINT"
COMMENT = "commentId BIGINT, postId BIGINT, userId BIGINT"


def _direct(posts, comments):
    replies = {("p", i, owner, parent) for i, kind, parent, owner in posts if kind == 2}
    replies |= {("c", i, user, post) for i, post, user in comments}
    owners = {(i, owner) for i, _, _, owner in posts}
    links = Counter((a, b) for _, _, a, post in replies for i, b in owners if i == post and post > 0 and a > 0 and b > 0 and a != b)
    authors = sorted({a for link in links for a in link})
    sent, got = Counter(), Counter()
    for (a, b), n in links.items():
        sent[a] += n
        got[b] += n
    r = dict.fromkeys(authors, 1.0)
    for _ in range(300):
        lost = sum(r[a] for a in authors if not sent[a]) / len(authors)
        new = dict.fromkeys(authors, 0.15 + 0.85 * lost)
        for (a, b), n in links.items():
            new[b] += 0.85 * r[a] * n / sent[a]
        r = new
    return {a: (got[a], r[a]) for a in authors}


def test_influence_equals_a_plain_ranking(spark):
    draw = random.Random(3)
    # ids repeat with other owners, some are missing, and a third of all comments goes to the first post
    posts = [(draw.choice([-1, *range(1, 40)]), draw.choice([1, 2, 2, 4]), draw.choice([-1, 0, *range(1, 40)]), draw.choice([-1, 0, *range(1, 25)]))
             for _ in range(90)]
    posts += [(1, 1, -1, 7), *posts[:10]]
    comments = [(i // 2, 1 if i % 3 == 0 else draw.choice([0, -1, *range(1, 50)]), draw.choice([-1, *range(1, 30)])) for i in range(400)]
    comments += comments[:50]
    found = author_influence(spark.createDataFrame(posts, POST), spark.createDataFrame(comments, COMMENT)).collect()
    expected = _direct(posts, comments)
    assert {r.author_id: r.replies for r in found} == {a: n for a, (n, _) in expected.items()}
    assert all(r.influence == pytest.approx(expected[r.author_id][1], rel=1e-4) for r in found)


def test_two_authors_who_only_reply_to_each_other(spark):
    posts = [(1, 1, -1, 5), (2, 2, 1, 6), (3, 2, 2, 5)]
    found = author_influence(spark.createDataFrame(posts, POST), spark.createDataFrame([], COMMENT)).collect()
    assert sorted((r.author_id, r.replies, round(r.influence, 4)) for r in found) == [(5, 1, 1.0), (6, 1, 1.0)]


def test_influence_of_nobody(spark):
    assert author_influence(spark.createDataFrame([], POST), spark.createDataFrame([], COMMENT)).count() == 0


def test_rounds_send_no_authors_through_the_driver(spark, monkeypatch, capsys):
    keep, rounds = influence.keep_once, []

    def noted(df):
        kept = keep(df)
        if "gain" in df.columns:
            capsys.readouterr()
            df.explain()
            rounds.append(capsys.readouterr().out)
        return kept

    monkeypatch.setattr(influence, "keep_once", noted)
    posts = [(1, 1, -1, 5), (2, 2, 1, 6), (3, 2, 2, 7), (4, 2, 1, 7)]
    assert author_influence(spark.createDataFrame(posts, POST), spark.createDataFrame([], COMMENT)).count() == 3
    assert len(rounds) > 2 and "SortMergeJoin" in rounds[1] and not [plan for plan in rounds if "Broadcast" in plan]
