"""Cleaning and tokenizing agree with a direct Python statement of the rules on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumtone.functions import text as X

# Characters that exercise every rule: markup, entities, quotes, all whitespace
# kinds, line terminators outside that set, digits, underscore and non-ASCII.
ALPHABET = list("ab Z_09<>&\"';/=-.,!\t\n\x0b\x0c\r") + ["\u0085", "\u2028", "\u2029", "\u00a0", "é", "ж", "語"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)

WS = re.compile(r"[ \t\n\x0b\x0c\r]+")
SPAN = re.compile("&lt;[^\n\r\u0085\u2028\u2029]+?&gt;")


def escape(s):
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def body(s):
    s = WS.sub(" ", SPAN.sub("", escape(s)))
    return s.replace("&quot;", "'").replace("&amp;", "")


def title(s):
    return WS.sub(" ", escape(s).replace("&quot;", "'")).replace("&amp;", "")


def tags(s):
    return WS.sub(" ", escape(s).replace("&lt;", "").replace("&gt;", " "))


def tokens(s):
    out = []
    for piece in WS.split(s):
        piece = re.sub(r"[0-9]", "", re.sub(r"[^A-Za-z0-9_]", "", piece)).lower()
        if piece:
            out.append(piece)
    return out


@settings(max_examples=25, deadline=None)
@given(texts)
def test_rules_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select(
        "i",
        X.clean_body(F.col("v")).alias("b"),
        X.clean_text(F.col("v")).alias("t"),
        X.clean_tags(F.col("v")).alias("g"),
        X.tokenize(F.col("v")).alias("k"),
    ).orderBy("i").collect()
    for row, v in zip(rows, values):
        assert row.b == body(v), v
        assert row.t == title(v), v
        assert row.g == tags(v), v
        assert row.k == tokens(v), v
