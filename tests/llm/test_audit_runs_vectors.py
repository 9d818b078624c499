"""The filter audit, the search for repeating text and the vector search against direct versions on small made-up rows."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumtone.llm import vector_search
from forumtone.llm.filter_audit import audit_filters, count_failures, fair_shares
from forumtone.llm.periodic_runs import Run, collapse_runs, find_runs
from forumtone.llm.vector_search import nearest_neighbours

WORDS = "a b c d e f g h".split()


def _failed(text, earlier_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier_texts}.items() if fails}


def _audited(docs, labels):
    """Every order and step, by removing documents one filter after the other."""
    texts = {i: t or "" for i, t, _ in docs}
    parts = {}
    for i, text, lang in docs:
        failed = _failed(text or "", {t for k, t in texts.items() if i is not None and k is not None and k < i})
        parts.setdefault(lang or "", []).append((failed, *labels.get(i, (0, 0))))
    rows = {}
    for part, found in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = found
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[0] for d in found) - len(gone), sum(d[0] == {f} for d in found),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
    for part in parts:
        for f in "ABCDE":
            here = [k for k in rows if k[0] == part and k[1][k[2] - 1] == f]
            total = sum(rows[k][1] for k in here)
            for k in here:
                rows[k].append(total)
    return rows


def test_filter_audit_equals_removing_documents_in_every_order(spark):
    draw = random.Random(4)
    docs, labels = [(1, None, "en"), (2, "", None), (3, "A B #", ""), (None, "A B #", "en"), (9, "é" * 9 + "A", "de")], {}
    long = [" ".join(f"w{draw.randrange(200)}" for _ in range(130)) for _ in range(6)] + [" ".join(f"w{i}" for i in range(120))]
    for i in range(10, 90):
        text = draw.choice([*long, "X Y Z", draw.choice(long) + " #", " ".join(f"w{draw.randrange(9 ** 6)}" for _ in range(110))])
        docs.append((i, text, draw.choice(["en", "en", "de", None])))
        if draw.random() < 0.7:
            labels[i] = draw.choice([0, 1, None]), draw.choice([0, 1])
    draw.shuffle(docs)
    # columns with clashing names, and labels for documents that don't exist
    table = spark.createDataFrame([(*d, "x", 7, True) for d in docs], "doc_id long, text string, lang string, part string, n int, good boolean")
    marks = spark.createDataFrame([(i, *q) for i, q in {**labels, 1000: (1, 1)}.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(count_failures(table, marks)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == _audited(docs, labels)
    assert len(found) == 3 * 600


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(count_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


@pytest.mark.parametrize("n", [2, 3, 5])
def test_fair_shares_are_the_mean_over_all_orders(n):
    draw = random.Random(n)
    worth = [0] + [draw.randrange(100) for _ in range((1 << n) - 1)]
    total = [0] * n
    for order in itertools.permutations(range(n)):
        seen = 0
        for i in order:
            total[i] += worth[seen | 1 << i] - worth[seen]
            seen |= 1 << i
    assert [s * math.factorial(n) for s in fair_shares(worth)] == total


def _runs(words, repeats, least):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            smallest = not any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, q))
            if end - start >= max(least, repeats * q) and smallest:
                found.append(Run(start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r.start, r.period))


def test_runs_equal_a_direct_search():
    draw = random.Random(1)
    for _ in range(400):
        n, kinds = draw.randint(0, 90), draw.randint(1, 4)
        words = [draw.randrange(kinds) for _ in range(n)]
        if n and draw.random() < 0.7:
            start = draw.randrange(n)
            period = draw.randint(1, 1 + (n - start) // 3)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        repeats = draw.choice([2, 3, 4])
        assert find_runs(np.array(words, np.int32), repeats, 6) == _runs(words, repeats, 6)


def test_collapsed_text_keeps_the_first_period(spark):
    texts = ["x a b a b a b a b y", "q q q q q q", "a\tb  a b a b", None, "", "ä ä ä ä ä ä ä z", "n " * 50_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert found == {0: ([(1, 8, 2)], "x a b y"), 1: ([(0, 6, 1)], "q"), 2: ([], "a b a b a b"), 3: ([], ""), 4: ([], ""),
                     5: ([(0, 7, 1)], "ä z"), 6: ([(0, 50_000, 1)], "n")}
    assert collapse_runs(docs.limit(0)).count() == 0


def _nearest(rows, k):
    good = [(i, np.array(v)) for i, v in rows if v is not None and None not in v and len(v) == 6 and np.isfinite(v).all() and any(v)]
    return {(i, rank): (other, score) for i, v in good if i % 10 == 0 for rank, (score, other) in enumerate(
        sorted((float(np.sqrt(((v - w) ** 2).sum())), k) for k, w in good if k != i)[:k], 1)}


def test_vector_search_finds_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 20)  # so that leaves are cut up
    monkeypatch.setattr(vector_search, "VECTORS", 60)
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 3, (12, 6))
    vectors = [(centres[i % 12] + draw.normal(0, 1, 6)).tolist() for i in range(1500)]
    vectors += [[1.0, 2.0, 3.0, 4.0, 5.0, 6.0]] * 400  # a large group of copies
    odd = [None, [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], []]
    rows = list(enumerate(vectors + odd * 10))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string").repartition(5)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()}
    true = _nearest(rows, 10)
    assert found.keys() == true.keys()
    hits = {(q, v) for (q, _), (v, _) in found.items()} & {(q, v) for (q, _), (v, _) in true.items()}
    assert len(hits) >= 0.93 * len(true)
    of_copies = [key for key in true if 1500 <= key[0] < 1900]
    assert of_copies and all(found[key] == true[key] for key in of_copies)
    exact = dict(rows)
    assert all(np.isclose(s, np.linalg.norm(np.subtract(exact[q], exact[v]))) for (q, _), (v, s) in found.items())


def test_vector_search_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, math.sqrt(2))]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(table, F.col("vec_id") == 9).count() == 0


def test_a_task_returns_only_the_nearest_of_each_query():
    draw = np.random.default_rng(6)
    parts = [(draw.integers(0, 5, 40), draw.integers(0, 1000, 40), draw.integers(0, 9, 40).astype(float)) for _ in range(30)]
    keys, ids, scores = vector_search._k_of_each(parts, 3)
    rows = [(int(q), float(s), int(i)) for part in parts for q, i, s in zip(*part)]
    assert list(zip(keys, scores, ids)) == [r for q in range(5) for r in sorted(r for r in rows if r[0] == q)[:3]]
