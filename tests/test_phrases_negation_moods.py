"""Phrases, negation, the growing tag summary and mood changes against direct versions on made-up rows."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.operators import phrases as P
from forumtone.operators.negation import negated_counts
from forumtone.operators.scoring import polarity_counts
from forumtone.plans.mood import best_periods, mood_changes
from forumtone.plans.reports import tag_sentiment_summary
from forumtone.plans.tag_summary import merge_new_folders, read_tag_summary
from forumtone.sinks.tables import write_partitioned
from forumtone.sources.lexicon import load_lexicon


def _texts(spark, seed, n=60):
    draw = random.Random(seed)
    return [(str(i), [draw.choice("abcd") for _ in range(draw.choice([0, 1, 2, 5, 20]))]) for i in range(n)] + [("null", None)]


@pytest.mark.parametrize("bound", [P.BROADCAST_PHRASES, 0])
def test_phrases_equal_a_direct_search(spark, monkeypatch, bound):
    monkeypatch.setattr(P, "BROADCAST_PHRASES", bound)
    texts = _texts(spark, 1)
    phrases = {"a b": (1, 0), "a b c": (0, 1), "b c": (1, 1), "d d d d d": (0, 1), "a b a b": (1, 0), "x y": (1, 0)}
    found = P.phrase_matches(spark.createDataFrame(texts, "origin STRING, tokens ARRAY<STRING>"),
                             spark.createDataFrame([(p, *flags) for p, flags in phrases.items()], "phrase STRING, pos INT, neg INT"))
    expected = [(origin, i, p, *flags) for origin, tokens in texts for p, flags in phrases.items()
                for i in range(len(tokens or [])) if (tokens[i:i + len(p.split())]) == p.split()]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_phrases_match_nothing(spark):
    texts = spark.createDataFrame(_texts(spark, 1), "origin STRING, tokens ARRAY<STRING>")
    assert P.phrase_matches(texts, spark.createDataFrame([], "phrase STRING, pos INT, neg INT")).count() == 0


@pytest.mark.parametrize("inline_words", [1000, 0])
def test_negation_turns_matches(spark, inline_words):
    words = [("positive", 1, "a"), ("positive", 2, "both"), ("negative", 1, "b"), ("negative", 2, "both"), ("positive", 3, "c")]
    lexicon = load_lexicon(spark.createDataFrame(words, "list_name STRING, line_no INT, entry STRING"), max_inline_words=inline_words)
    texts = _texts(spark, 2) + [("not", "not a good day".replace("good", "c").split()), ("far", "d x x x a".split()), ("both", "d both".split())]
    table = spark.createDataFrame(texts, "origin STRING, tokens ARRAY<STRING>")
    found = {r.origin: (r.pos_score, r.neg_score, r.turned) for r in negated_counts(table, lexicon, ["d", "not", "c"]).collect()}
    positive, negative = {"a", "both", "c"}, {"b", "both"}
    for origin, tokens in texts:
        counts = [0, 0, 0]
        for i, w in enumerate(tokens or []):
            turn = any(t in ("d", "not", "c") for t in tokens[max(i - 3, 0):i])
            counts[0] += w in (negative if turn else positive)
            counts[1] += w in (positive if turn else negative)
            counts[2] += turn and w in positive | negative
        if tokens is not None:
            assert found[origin] == tuple(counts), origin
    plain = {r.origin: (r.pos_score, r.neg_score) for r in polarity_counts(table, lexicon).collect()}
    without = {r.origin: (r.pos_score, r.neg_score) for r in negated_counts(table, lexicon, []).collect()}
    assert all(without[o] == plain[o] for o, tokens in texts if tokens is not None)


def _posts(spark, rows):
    """Posts with (postId, day in April, tags, avg_score, label)."""
    table = spark.createDataFrame([(i, dt.datetime(2019, 4, d), t, s, label) for i, d, t, s, label in rows],
                                  "postId BIGINT, creationDateTime TIMESTAMP, tags STRING, avg_score FLOAT, sentiment_label STRING")
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in S.POSTS_COLUMNS if name not in table.columns]
    return table.select("*", *missing).select(*S.names_of(S.POSTS_COLUMNS))


def test_tag_summary_grows_with_new_folders(spark, scratch_dir):
    draw = random.Random(5)
    rows = [(draw.randrange(40), 1 + i % 20, draw.choice(["a b ", "b ", "", "c a "]), *draw.choice([(0.5, "VERY_POSITIVE"), (-0.125, "NEGATIVE"), (None, "NOT_UNDERSTOOD")]))
            for i in range(150)]
    table, summary = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "summary")
    parts, seen = [rows[:60], rows[60:70], rows[70:]], {}
    for day, part in enumerate(parts, 1):
        write_partitioned(_posts(spark, part), table, now=dt.datetime(2019, 5, day, tzinfo=dt.timezone.utc))
        assert merge_new_folders(spark, summary, table)
        assert not merge_new_folders(spark, summary, table)
        found = {r.tag: tuple(r)[1:] for r in read_tag_summary(spark, summary).collect()}
        full = {r.tag: tuple(r)[1:] for r in tag_sentiment_summary(_posts(spark, sum(parts[:day], []))).collect()}
        assert {t: v[:-1] for t, v in found.items()} == {t: (v[0], v[1] if v[1] is None else pytest.approx(v[1]), *v[2:]) for t, v in full.items()}
        now = {}
        for post, _, tags, *_ in part:
            for tag in tags.split():
                now.setdefault(tag, set()).add(post)
        assert {t: v[-1] for t, v in found.items()} == {t: len(now.get(t, set()) - seen.get(t, set())) for t in found}
        for tag, posts in now.items():
            seen.setdefault(tag, set()).update(posts)
    os.makedirs(os.path.join(summary, "state-9", "scores"))  # left by an update that stopped
    assert {r.tag: tuple(r)[1:] for r in read_tag_summary(spark, summary).collect()} == found


def test_periods_are_the_cheapest_cut():
    draw = random.Random(3)
    for _ in range(60):
        days = [[draw.choice([0, 1, 4]) for _ in range(draw.randint(1, 3))] for _ in range(draw.randint(1, 8))]
        price = draw.choice([0, 1, 3])

        def cost(starts):
            periods = [sum(days[a:b], []) for a, b in zip(starts, [*starts[1:], len(days)])]
            return round(sum(sum((x - np.mean(p)) ** 2 for x in p) + price for p in periods), 6), len(starts), starts

        cuts = [[0, *c] for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
        arrays = [np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d))]
        assert best_periods(*arrays, price) == min(cuts, key=cost)


def test_a_shift_is_found_and_a_flat_series_has_one_period(spark):
    draw = random.Random(4)
    rows = [(i, 1 + i % 28, "flat ", 0.1 + draw.uniform(-0.02, 0.02), "POSITIVE") for i in range(300)]
    rows += [(i, 1 + i % 28, "shift ", (0.3 if i % 28 < 12 else -0.3) + draw.uniform(-0.02, 0.02), "POSITIVE") for i in range(300, 600)]
    found = mood_changes(_posts(spark, rows + rows[:50])).orderBy("tag", "period").collect()
    assert [(r.tag, r.period, r.first_day.day, r.last_day.day) for r in found] == [
        ("flat", 1, 1, 28), ("shift", 1, 1, 12), ("shift", 2, 13, 28)]
    assert sum(r.scores for r in found) == 600
    assert mood_changes(_posts(spark, [])).count() == 0
