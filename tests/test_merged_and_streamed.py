"""Merged posts, the hourly trend, CSV streams and tables by day on small made-up records."""

import datetime as dt
import itertools
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.plans.merging import latest_snapshot, line_versions, merge_posts, message_versions, read_current_posts
from forumtone.sinks.tables import read_csv, read_stored
from forumtone.sources.lexicon import load_lexicon
from forumtone.sources.messages import decode_messages, read_message_log
from forumtone.streaming.jobs import StreamOutputs, run_until_caught_up, start_comments_stream
from forumtone.streaming.trend import read_trend, start_trend_stream


@pytest.fixture(scope="module")
def users(spark):
    rows = [(7, "ann", "Lisbon"), (7, "anna", None), (8, "bob", "")]  # made up; one id is held by two users
    return spark.createDataFrame(rows, "id BIGINT, name STRING, location STRING")


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_lexicon(spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")],
                                              "list_name STRING, line_no INT, entry STRING"))


def _message(value, topic, offset, minute=0, partition=0):
    return {"key": b"", "value": value.encode(), "topic": topic, "partition": partition, "offset": offset,
            "timestamp": dt.datetime(2019, 6, 1, 10, minute, tzinfo=dt.timezone.utc), "timestampType": 0}


LOG = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                 ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _arrive(folder, name, messages):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(messages, LOG), os.path.join(folder, f"{name}.parquet"))


def _text_rows(df):
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "date"):
            df = df.withColumn(f.name, F.col(f.name).cast("string"))
    return Counter(map(tuple, df.collect()))


# ----------------------------------------------------------------- current posts

# Made-up dump lines: post 1 twice, post 2 once, and one post without an id.
LINES = [("b.xml", 3, '  <row Id="1" Body="late file" Title="kept?" OwnerUserId="8" />'), ("a.xml", 9, '  <row Id="1" Body="early file" />'),
         ("a.xml", 2, '  <row Id="2" Body="good" OwnerUserId="7" />'), ("a.xml", 4, '  <row Body="no id" />'), ("a.xml", 5, '  <row Id="2" Body="cut')]
# Made-up messages: post 1 edited three times, two of them at the same time, and a new post.
EDITS = [_message('<row Id="1" Body="first edit" />', "forum.posts", 5, 1, partition=1), _message('<row Id="1" Body="newest edit" />', "forum.posts", 0, 3, partition=1),
         _message('<row Id="1" Body="other partition" />', "forum.posts", 9, 3), _message('<row Id="3" Body="new" />', "forum.posts", 1, 2),
         _message('<row Id="3" Body="cut off', "forum.posts", 2, 9), _message('<row Body="no id" />', "forum.posts", 3, 3)]


def test_current_posts_do_not_depend_on_arrival(spark, scratch_dir, users, lexicon):
    lines = line_versions(spark.createDataFrame(LINES, "file_name STRING, line_no BIGINT, line STRING"))
    messages = [message_versions(decode_messages(spark.createDataFrame(pa.Table.from_pylist([m], LOG).to_pandas(), "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"))) for m in EDITS]
    every = messages[0]
    for m in messages[1:]:
        every = every.unionByName(m)
    first, second = messages[1].unionByName(messages[4]), messages[0].unionByName(messages[2]).unionByName(messages[3]).unionByName(messages[5])
    found = []
    for number, order in enumerate([[lines, every], [first, second, lines], [lines, second, first, second, lines]]):
        table = os.path.join(scratch_dir, f"posts-{number}")
        for records in order:
            merge_posts(table, records, users, lexicon)
        found.append(_text_rows(read_current_posts(spark, table)))
    assert found[0] == found[1] == found[2]
    bodies = Counter((row[1], row[13], row[7], row[19], row[20]) for row in found[0].elements())
    assert bodies == {(1, "newest edit", "N/A", "Missing user name", "Missing location"): 1, (2, "good", "N/A", "ann", "Lisbon"): 1,
                      (2, "good", "N/A", "anna", "Missing location"): 1, (3, "new", "N/A", "Missing user name", "Missing location"): 1,
                      (-1, "no id", "N/A", "Missing user name", "Missing location"): 2}


def test_an_unfinished_merge_is_run_again(spark, scratch_dir, users, lexicon):
    table = os.path.join(scratch_dir, "posts")
    lines = spark.createDataFrame(LINES, "file_name STRING, line_no BIGINT, line STRING")
    merge_posts(table, line_versions(lines.where("file_name = 'a.xml'")), users, lexicon)
    os.makedirs(os.path.join(table, "update-2"))
    os.makedirs(os.path.join(table, "snapshot-3"))  # left by a merge that stopped
    assert latest_snapshot(spark, table).endswith("snapshot-1")
    assert merge_posts(table, line_versions(lines), users, lexicon).endswith("snapshot-4")
    assert {r.body for r in read_current_posts(spark, table).where("postId = 1").select("body").collect()} == {"late file"}


# ----------------------------------------------------------------- hourly trend

def _comment(offset, created, text, score=0):
    return _message(f'<row Id="{offset}" PostId="1" Score="{score}" CreationDate="{created}" Text="{text}" UserId="7" />', "forum.comments", offset)


def test_trend_corrects_reported_hours(spark, scratch_dir, lexicon):
    log = os.path.join(scratch_dir, "log")
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("trend", "checkpoint", "rejects", "rejects-checkpoint")))
    post = _message('<row Id="1" Body="good" CreationDate="2019-04-01T10:59:59.999" />', "forum.posts", 0)
    arrivals = [[_comment(1, "2019-04-01T10:10:00", "good"), post], [_comment(2, "2019-04-01T11:00:00", "bad idea"), _comment(3, "2019-05-01", "...")],
                [_comment(4, "2019-04-01T10:20:00", "bad"), _comment(5, "not a date", "bad"), _comment(1, "2019-04-01T10:10:00", "good")]]
    seen = []
    for number, messages in enumerate(arrivals):
        _arrive(log, number, messages)
        run_until_caught_up([start_trend_stream(read_message_log(spark, log), lexicon, out, available_now=True)])
        seen.append({(r.rowKey, r.hour): tuple(r)[2:] for r in read_trend(spark, out.table_path).withColumn("hour", F.date_format("hour", "MM-dd HH")).collect()})
    assert seen[0] == {("Comment", "04-01 10"): (1, 1.0, 1, 0), ("Post", "04-01 10"): (1, 1.0, 1, 0)}
    assert seen[2] == {("Comment", "04-01 10"): (3, pytest.approx(1 / 3), 2, 1), ("Comment", "04-01 11"): (1, -0.5, 0, 1),
                       ("Comment", "05-01 00"): (1, None, 0, 0), ("Post", "04-01 10"): (1, 1.0, 1, 0)}
    # a stop after a batch was stored but before it was committed: it runs again and counts once
    os.remove(os.path.join(out.checkpoint, "commits", "2"))
    checksum = os.path.join(out.checkpoint, "commits", ".2.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run_until_caught_up([start_trend_stream(read_message_log(spark, log), lexicon, out, available_now=True)])
    again = {(r.rowKey, r.hour): tuple(r)[2:] for r in read_trend(spark, out.table_path).withColumn("hour", F.date_format("hour", "MM-dd HH")).collect()}
    assert again == seen[2]


# ----------------------------------------------------------------- CSV streams

@pytest.mark.parametrize("inline_words", [1000, 0])
def test_csv_stream_keeps_values_and_counts_once_after_a_stop(spark, scratch_dir, users, inline_words):
    lexicon = load_lexicon(spark.createDataFrame([("positive", 1, "good")], "list_name STRING, line_no INT, entry STRING"), max_inline_words=inline_words)
    log = os.path.join(scratch_dir, "log")
    outs = [StreamOutputs(*(os.path.join(scratch_dir, kind, n) for n in ("rows", "checkpoint", "rejects", "rejects-checkpoint"))) for kind in ("csv", "parquet")]
    # texts made up to be hard to write as CSV
    texts = [" lead and trail ", "", "a@#$b", "\\N", "back\\", "say &quot;hi&quot;", "'", "#", "@", "good", "x,y"]
    for number, part in enumerate(itertools.batched(texts, 4)):
        _arrive(log, number, [_comment(10 * number + i, "2019-04-01", t) for i, t in enumerate(part)] + [_comment(90 + number, "never", "x")])
        for out, as_csv in zip(outs, (True, False)):
            run_until_caught_up(list(start_comments_stream(read_message_log(spark, log), users, lexicon, out, available_now=True, as_csv=as_csv)))
    expected = _text_rows(read_stored(spark, outs[1].table_path, S.COMMENTS_COLUMNS))
    stored = lambda: _text_rows(read_csv(spark, outs[0].table_path, S.COMMENTS_COLUMNS, streamed=True))
    assert stored() == expected and sum(expected.values()) == 2 * len(texts)
    assert read_stored(spark, outs[0].rejects_path, S.REJECTS_COLUMNS).count() == 3
    # a stop in the middle of a batch: a file that no batch committed, and a stored batch without its commit
    folder = next(os.path.join(outs[0].table_path, n) for n in os.listdir(outs[0].table_path) if n.startswith("dt="))
    whole = next(os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(".csv"))
    with open(whole, "rb") as source, open(os.path.join(folder, "part-99999-left.csv"), "wb") as left:
        left.write(source.read())
    for name in ("2", ".2.crc"):
        if os.path.exists(path := os.path.join(outs[0].checkpoint, "commits", name)):
            os.remove(path)
    _arrive(log, 9, [_comment(99, "2019-04-02", "later")])
    for out, as_csv in zip(outs, (True, False)):
        run_until_caught_up(list(start_comments_stream(read_message_log(spark, log), users, lexicon, out, available_now=True, as_csv=as_csv)))
    assert stored() == _text_rows(read_stored(spark, outs[1].table_path, S.COMMENTS_COLUMNS))
    assert sum(stored().values()) == 2 * len(texts) + 2


# ----------------------------------------------------------------- tables by day
