import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumtone.functions import sentiment as N

# (pos, neg, tokens, expected label)
CASES = [
    (3, 0, 10, "VERY_POSITIVE"),
    (1, 0, 20, "POSITIVE"),
    (1, 0, 21, "NEUTRAL"),
    (1, 1, 1, "NEUTRAL"),
    (0, 1, 21, "NEUTRAL"),
    (0, 1, 20, "NEGATIVE"),
    (0, 3, 10, "VERY_NEGATIVE"),
    (0, 2, 2, "VERY_NEGATIVE"),
    (0, 0, 0, "NOT_UNDERSTOOD"),
    (2, 0, 2, "VERY_POSITIVE"),
]


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "pos INT, neg INT, n INT")
    tot = N.total_score(F.col("pos"), F.col("neg"))
    return df.select(
        "pos", "neg", "n", tot.alias("tot"),
        N.average_score(tot, F.col("n")).alias("avg"),
        N.sentiment_label(tot, F.col("n")).alias("label"),
    ).collect()


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def test_label_table(spark):
    got = _scores(spark, [(p, n, k) for p, n, k, _ in CASES])
    for row, (_, _, _, label) in zip(got, CASES):
        assert row.label == label, row


def test_average_is_null_without_tokens_and_float32(spark):
    got = _scores(spark, [(0, 0, 0), (1, 0, 21), (0, 1, 20)])
    assert got[0].avg is None
    assert got[1].avg == _f32(1 / 21)
    assert got[2].avg == _f32(-1 / 20)


pairs = st.integers(min_value=1, max_value=400).flatmap(
    lambda n: st.tuples(st.integers(min_value=0, max_value=n), st.integers(min_value=0, max_value=n), st.just(n))
).filter(lambda t: t[0] + t[1] <= t[2])


@settings(max_examples=40, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=30))
def test_swapping_lists_mirrors_labels_and_negates_scores(spark, rows):
    got = _scores(spark, rows)
    mirrored = _scores(spark, [(n, p, k) for p, n, k in rows])
    for a, b in zip(got, mirrored):
        assert b.tot == -a.tot
        assert b.avg == -a.avg
        assert b.label == N.MIRRORED_LABEL[a.label]
        assert -1 <= a.avg <= 1


def test_integer_rules_match_float_comparisons_on_boundaries(spark):
    # Exhaustive over small token counts, where every boundary occurs.
    rows = [(t, 0, n) if t >= 0 else (0, -t, n) for n in range(1, 61) for t in range(-n, n + 1)]
    got = _scores(spark, rows)
    for row in got:
        t, n = row.tot, row.n
        a = _f32(t / n)
        # The stored thresholds are doubles compared with a float value.
        if a >= 0.3:
            expected = "VERY_POSITIVE"
        elif a >= 0.05:
            expected = "POSITIVE"
        elif a >= -0.05:
            expected = "NEUTRAL"
        elif a >= -0.3:
            expected = "NEGATIVE"
        else:
            expected = "VERY_NEGATIVE"
        assert row.label == expected, (t, n)


def test_count_in_counts_repeats_and_empty_sets(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c"],), ([],), (None,)], "t ARRAY<STRING>")
    got = df.select(
        N.count_in("t", {"a", "c"}).alias("x"), N.count_in("t", set()).alias("y")
    ).collect()
    assert [(r.x, r.y) for r in got] == [(3, 0), (0, 0), (None, None)]


def test_word_lists_with_quotes_and_backslashes(spark):
    words = {"it's", "back\\slash", "plain", "x'y'z", "naïve", ""}
    df = spark.createDataFrame([([w for w in sorted(words)] + ["other"],)], "t ARRAY<STRING>")
    row = df.select(N.count_in("t", words).alias("n")).first()
    assert row.n == len(words)
    cell = spark.createDataFrame([(w,) for w in sorted(words)] + [("nope",)], "w STRING")
    assert [r.x for r in cell.select(N.is_in("w", words).alias("x")).collect()] == [1] * len(words) + [0]
