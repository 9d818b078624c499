import pytest
from pyspark.sql import functions as F

from forumtone.functions import text as X


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


@pytest.mark.parametrize("raw, expected", [
    ("<p>good</p><p>work</p>\n", "goodwork "),
    ("<p>x &lt; y &amp; z</p>", "x lt; y amp; z"),
    ('<a\nhref="u">t</a>', "&lt;a href='u'&gt;t"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a & b", "a  b"),
    ("<>", "&lt;&gt;"),
    ("<<b>>", "&gt;"),
    ("line <b>x</b>", "line x"),
    ("<a b>t", "&lt;a b&gt;t"),
    ("N/A", "N/A"),
    ("", ""),
])
def test_clean_body(spark, raw, expected):
    assert _apply(spark, X.clean_body, [raw]) == [expected]


@pytest.mark.parametrize("raw, expected", [
    ('say "hi"\n\nnow', "say 'hi' now"),
    ("<b>good</b>", "&lt;b&gt;good&lt;/b&gt;"),
    (" pad ", " pad "),
    ("a & b", "a  b"),
    ("tab\there\x0bvt\x0cff\rcr", "tab here vt ff cr"),
    ("no break", "no break"),
    ("", ""),
])
def test_clean_text(spark, raw, expected):
    assert _apply(spark, X.clean_text, [raw]) == [expected]


@pytest.mark.parametrize("raw, expected", [
    ("<c++><apache-spark>", "c++ apache-spark "),
    ("<C#><.net>", "C# .net "),
    ("N/A", "N/A"),
    ("", ""),
])
def test_clean_tags(spark, raw, expected):
    assert _apply(spark, X.clean_tags, [raw]) == [expected]


@pytest.mark.parametrize("raw, expected", [
    ("Don't top-notch 42 a_1 café N/A", ["dont", "topnotch", "a_", "caf", "na"]),
    ("good,great", ["goodgreat"]),
    ("a b", ["ab"]),
    ("123 !!!", []),
    ("", []),
    ("  Lead and  trail  ", ["lead", "and", "trail"]),
    ("same same SAME", ["same", "same", "same"]),
    ("x\ty\nz\x0bw\x0cv\rq", ["x", "y", "z", "w", "v", "q"]),
])
def test_tokenize(spark, raw, expected):
    assert _apply(spark, X.tokenize, [raw]) == [expected]


def test_tokenize_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "v STRING")
    assert df.select(X.tokenize(F.col("v")).alias("t")).first().t is None


def test_split_tags_drops_empty_and_placeholder(spark):
    df = spark.createDataFrame([("a b+ ",), ("N/A",), ("",)], "v STRING")
    got = [r.t for r in df.select(X.split_tags(F.col("v")).alias("t")).collect()]
    assert got == [["a", "b+"], [], []]
