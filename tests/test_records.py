import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumtone.functions.timestamps import batch_stamp, event_timestamp
from forumtone.operators import records as R
from forumtone.plans import batch as B
from forumtone.sources.messages import decode_messages


# Year-one timestamps cannot become Python datetimes, so dates come back as text.

def _posts(spark, values):
    rows = spark.createDataFrame([(f"f:{i}", v) for i, v in enumerate(values)], "origin STRING, value STRING")
    parsed = B.parse_post_records(rows).withColumn("creationDateTime", F.col("creationDateTime").cast("string"))
    return {r.origin: r for r in parsed.collect()}


def _comments(spark, values):
    rows = spark.createDataFrame([(f"f:{i}", v) for i, v in enumerate(values)], "origin STRING, value STRING")
    parsed = B.parse_comment_records(rows).withColumn("creationDate", F.col("creationDate").cast("string"))
    return {r.origin: r for r in parsed.collect()}


def test_post_defaults_and_spellings(spark):
    got = _posts(spark, [
        "<row />",
        '<row Id="7" ParentId="3" Body="" Title="Is &quot;x&quot; ok?" Tags="&lt;a&gt;&lt;b&gt;" />',
        '<row Id="8" ParentID="4" Score="-2" CreationDate="2019-04-01" />',
        '<row Id="+9" Body="a&#xA;b" CreationDate="2019-04-01 10:00:00.5" />',
    ])
    empty = got["f:0"]
    assert empty.reject_reason is None
    assert (empty.postId, empty.parentId, empty.score, empty.viewCount) == (-1, -1, -1, -1)
    assert (empty.title, empty.body, empty.tags) == ("N/A", "N/A", "N/A")
    assert got["f:1"].body == "" and got["f:1"].title == 'Is "x" ok?' and got["f:1"].tags == "<a><b>"
    assert got["f:1"].parentId == 3 and got["f:2"].parentId == 4 and got["f:2"].score == -2
    assert got["f:0"].creationDateTime == "0001-01-01 00:00:00"
    assert got["f:2"].creationDateTime == "2019-04-01 00:00:00"
    assert got["f:3"].postId == 9 and got["f:3"].body == "a\nb"
    assert got["f:3"].creationDateTime == "2019-04-01 10:00:00.5"


def test_post_rejects(spark):
    values = [
        '<row Id="1" Body="cut',
        '<row Id="2" Body="x">',
        "<row Id='3\" Body=\"x\" />",
        '<row Id="x4" />',
        '<row Id="5" Score="1.5e3" />',
        '<row Id="6" CreationDate="04/01/2019 10:00:00" />',
        '<row Id="7" CreationDate="2019-04-01T25:61:00.000" />',
        '<row Id="8" CreationDate="2019-02-30" />',
        '<row Id="9" ViewCount="99999999999999999999" />',
        "",
        '<row Id="10" /><row Id="11" />',
        '<row Id="12" Body="a & b" />',
        '<row Id="13" CreationDate="2019-04-01T10:00:60" />',
    ]
    got = _posts(spark, values)
    assert all(r.reject_reason is not None for r in got.values()), {k: v.reject_reason for k, v in got.items()}


def test_accepted_and_rejected_split_every_value(spark):
    rows = spark.createDataFrame(
        [("a", '<row Id="1" />'), ("b", '<row Id="x" />'), ("c", "junk")], "origin STRING, value STRING"
    )
    parsed = B.parse_post_records(rows)
    ok = {r.origin for r in R.accepted(parsed).select("origin").collect()}
    bad = {r.origin: r.raw for r in R.rejected(parsed).collect()}
    assert ok == {"a"} and bad == {"b": '<row Id="x" />', "c": "junk"}


def test_comment_defaults(spark):
    got = _comments(spark, [
        "<row />",
        '<row Id="3" PostId="9" Score="2147483647" UserId="5" Text="hi" />',
        '<row Id="4" Score="2147483648" />',
        '<row Id="5" PostTypeId="1" Title="a post in the wrong topic" />',
    ])
    assert (got["f:0"].commentId, got["f:0"].postId, got["f:0"].score, got["f:0"].userId) == (-1, 0, -1, -1)
    assert got["f:0"].text == "N/A"
    assert got["f:0"].creationDate == "0001-01-01 00:00:00"
    assert got["f:1"].score == 2147483647 and got["f:1"].postId == 9
    assert got["f:2"].reject_reason is not None
    assert got["f:3"].reject_reason is None and got["f:3"].postId == 0


def test_missing_date_is_year_one(spark):
    rows = spark.createDataFrame([("a", "<row />")], "origin STRING, value STRING")
    got = B.parse_comment_records(rows).select(F.col("creationDate").cast("string").alias("d")).first()
    assert got.d == "0001-01-01 00:00:00"


def test_event_timestamp_forms(spark):
    texts = [
        ("2019-04-01T10:00:00.123", "2019-04-01 10:00:00.123"),
        ("2019-04-01T10:00:00", "2019-04-01 10:00:00"),
        ("2019-04-01 10:00:00.5", "2019-04-01 10:00:00.5"),
        ("2019-04-01T10:00:00.123456789", "2019-04-01 10:00:00.123456"),
        ("2019-04-01", "2019-04-01 00:00:00"),
        ("2019-04-01T23:59:59.999", "2019-04-01 23:59:59.999"),
        ("04/01/2019 10:00:00", None),
        ("2019-04-01T25:61:00.000", None),
        ("2019-04-01T10:00:60", None),
        ("2019-02-29", None),
        ("2020-02-29", "2020-02-29 00:00:00"),
        ("2019-04-01T10:00", None),
        (" 2019-04-01", None),
        ("2019-04-01T10:00:00.", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t STRING")
    got = [r.s for r in df.select(event_timestamp(F.col("t")).cast("string").alias("s")).collect()]
    assert got == [e for _, e in texts]
    by_name = [r.s for r in df.select(event_timestamp("t").cast("string").alias("s")).collect()]
    assert by_name == got


def test_event_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2019-04-01T10:00:00",)], "t STRING")
    before = df.select(F.unix_seconds(event_timestamp(F.col("t"))).alias("s")).first().s
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(F.unix_seconds(event_timestamp(F.col("t"))).alias("s")).first().s
        stamp = df.select(batch_stamp(dt.datetime(2019, 4, 1, 9, 5, 7, 987000)).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == 1554112800
    assert stamp == "2019-04-01_09:05:07.9"


def test_batch_stamp_patterns(spark):
    df = spark.range(2)
    when = dt.datetime(2019, 4, 1, 9, 5, 7, 987000, tzinfo=dt.timezone.utc)
    got = df.select(batch_stamp(when).alias("a"), batch_stamp(when, "yyyy-MM-dd").alias("b")).collect()
    assert {(r.a, r.b) for r in got} == {("2019-04-01_09:05:07.9", "2019-04-01")}


def test_decode_messages_replaces_invalid_bytes_and_flags_them(spark):
    rows = [
        (bytearray(b"Post"), bytearray(b'<row Id="1" />'), "t", 0, 0),
        (None, bytearray(b""), "t", 0, 1),
        # Made-up broken encoding for the test.
        (bytearray(b"Comment"), bytearray(b'<row Text="caf\xe9" />'), "t", 0, 2),
    ]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT")
    df = df.withColumn("timestamp", F.current_timestamp())
    got = decode_messages(df).orderBy("offset").collect()
    assert [r.key for r in got] == ["Post", None, "Comment"]
    assert [r.value for r in got] == ['<row Id="1" />', "", '<row Text="caf�" />']
    assert [r.valid_utf8 for r in got] == [True, True, False]
    parsed = B.parse_comment_records(B.message_records(decode_messages(df)))
    reasons = {r.origin: r.reason for r in R.rejected(parsed).collect()}
    assert set(reasons) == {"t/0/1", "t/0/2"}


def test_parent_spellings_in_a_case_sensitive_session(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        got = _posts(spark, ['<row Id="1" ParentId="3" />', '<row Id="2" ParentID="4" />', '<row Id="3" />'])
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert [got[f"f:{i}"].parentId for i in range(3)] == [3, 4, -1]
    assert all(r.reject_reason is None for r in got.values())


# Fragments of made-up XML rows, damaged in the ways dumps damage them.
FRAGMENTS = ['<row', ' Id="1"', ' Id="x"', " Id='2\"", ' Score="-3"', ' Score="1.5e3"', ' Body="a &amp; b"',
             ' Body="&lt;p&gt;hi"', ' Body="cut', ' CreationDate="2019-04-01T10:00:00.5"',
             ' CreationDate="2019-13-01"', ' Title=""', " />", ">", "</row>", " ", "\t", "&", "<"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1, max_size=30))
def test_every_value_is_parsed_or_rejected_once(spark, values):
    rows = spark.createDataFrame([(f"o{i}", v) for i, v in enumerate(values)], "origin STRING, value STRING")
    parsed = B.parse_post_records(rows)
    ok = [r.origin for r in R.accepted(parsed).select("origin").collect()]
    bad = [r.origin for r in R.rejected(parsed).collect()]
    assert sorted(ok + bad) == sorted(f"o{i}" for i in range(len(values)))
    assert not set(ok) & set(bad)


def test_a_filter_by_reject_reason_converts_nothing_again(spark):
    rows = spark.createDataFrame([("a", '<row Id="1" CreationDate="2019-04-01" Text="x" />')], "origin string, value string")
    for parse in (R.parse_posts, R.parse_comments):
        for part in (R.accepted, R.rejected):
            plan = part(parse(rows.repartition(2)))._jdf.queryExecution().optimizedPlan().toString()
            filters = [line.lower() for line in plan.splitlines() if "Filter" in line]
            assert filters and not any("cast(" in line or "rlike" in line or "regexp" in line for line in filters)


@pytest.mark.parametrize("value, text", [
    ('<row Id="1" Text="a > b /> c" />', "a > b /> c"), (' <row\tId="1"\n  Text="a=\'b\'" Zz="&lt;"/>\r\n', "a='b'"), ('<row Id="1" text="a" Text="b"/>', "b"),
    ('<row Id="1" TEXT="a"/>', "N/A"), ('<row Id="1" Texts="a" />', "N/A"), ("<row Id='1' Text='a\"b'/>", 'a"b'), ('<row Id="1" Text="a"></row>', "a"),
    ('<row Id="1" Text="a"/> />', None), ('<row Id="1" Text="a"/><row Id="2" />', None), ('<row Id="1" Text="a<b"/>', None), ('<row Id="1" Id="1" />', None),
    ('<row Id="1"Text="a"/>', None), ('<row Id="1" Text="a"', None), (None, None),
])
def test_plain_and_other_elements_are_read_alike(spark, value, text):
    row = R.parse_comments(spark.createDataFrame([(value,)], "value string")).select("text", "reject_reason").first()
    assert (row.text if row.reject_reason is None else None) == text
