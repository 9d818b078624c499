"""Heated threads and first answers while made-up messages arrive late, twice and out of order."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumtone.sources.lexicon import load_lexicon
from forumtone.sources.messages import read_message_log
from forumtone.streaming.answers import read_first_answers, start_answers_stream
from forumtone.streaming.heated import follow_comments, heated_threads, negative_slots, read_heated_threads, start_heated_stream
from forumtone.streaming.jobs import StreamOutputs, run_until_caught_up

LOG = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                 ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _arrive(log, number, topic, values):
    os.makedirs(log, exist_ok=True)
    sent = dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc)
    rows = [{"key": b"", "value": v.encode(), "topic": topic, "partition": 0, "offset": 100 * number + i, "timestamp": sent, "timestampType": 0}
            for i, v in enumerate(values)]
    pq.write_table(pa.Table.from_pylist(rows, LOG), os.path.join(log, f"{number}.parquet"))


def _outputs(folder):
    return StreamOutputs(*(os.path.join(folder, n) for n in ("table", "checkpoint", "rejects", "rejects-checkpoint")))


def _forget_last_commit(outputs):
    """As after a stop between storing a micro-batch and committing it."""
    commits = os.path.join(outputs.checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(path := os.path.join(commits, name)):
            os.remove(path)


def _rows(df):
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            df = df.withColumn(f.name, F.date_format(f.name, "MM-dd HH:mm"))
    return sorted(map(tuple, df.collect()))


def _comment(number, created, text="bad", post=1):
    return f'<row Id="{number}" PostId="{post}" Score="0" CreationDate="{created}" Text="{text}" UserId="7" />'


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_lexicon(spark.createDataFrame([("negative", 1, "bad")], "list_name STRING, line_no INT, entry STRING"))


def test_alerts_follow_late_comments(spark, scratch_dir, lexicon):
    log, out = os.path.join(scratch_dir, "log"), _outputs(scratch_dir)
    arrivals = [
        [_comment(1, "2019-04-01T10:00:00"), _comment(2, "2019-04-02T10:00:00"), _comment(3, "2019-04-02T11:00:00"), _comment(4, "2019-04-02T12:00:00", "fine"),
         _comment(5, "2019-04-02T10:00:00", post=0), _comment(6, "2019-04-02T10:00:00", post=0), _comment(7, "2019-04-02T10:00:00", post=0)],
        # a second series, one comment short, and a redelivery that must not complete it
        [_comment(8, "2019-04-04T09:00:00"), _comment(9, "2019-04-04T10:00:00"), _comment(9, "2019-04-04T10:00:00"), "<row cut"],
        # late: a day and a moment after the first series, within a day of the second
        [_comment(10, "2019-04-03T11:00:00.001")],
        # late: joins both
        [_comment(11, "2019-04-03T01:00:00")],
    ]
    seen = []
    for number, values in enumerate(arrivals):
        _arrive(log, number, "forum.comments", values)
        run_until_caught_up([start_heated_stream(read_message_log(spark, log), lexicon, out, available_now=True)])
        seen.append(_rows(read_heated_threads(spark, out.table_path)))
    first = (1, "04-01 10:00", "04-02 11:00", 3)
    assert seen == [[first], [first], [first, (1, "04-03 11:00", "04-04 10:00", 3)], [(1, "04-01 10:00", "04-04 10:00", 7)]]
    _forget_last_commit(out)
    run_until_caught_up([start_heated_stream(read_message_log(spark, log), lexicon, out, available_now=True)])
    assert _rows(read_heated_threads(spark, out.table_path)) == seen[-1]


def test_stored_comments_can_be_followed(spark, scratch_dir):
    stored = os.path.join(scratch_dir, "comments")
    comments = spark.range(5).selectExpr("1L postId", "id commentId", "'NEGATIVE' sentiment_label", "timestamp'2019-04-01 00:00:00' + make_dt_interval(0, cast(id as int)) creationDate")
    comments.write.parquet(stored)
    out = _outputs(scratch_dir)
    run_until_caught_up([follow_comments(spark.readStream.schema(comments.schema).parquet(stored), out, available_now=True)])
    assert _rows(read_heated_threads(spark, out.table_path)) == [(1, "04-01 00:00", "04-01 04:00", 5)]


def test_series_equal_a_direct_search(spark):
    picks, gap = random.Random(5), dt.timedelta(minutes=10)
    start = dt.datetime(1969, 12, 31, 12, tzinfo=dt.timezone.utc)
    rows = [(picks.randrange(4), picks.randrange(400), picks.choice(["NEGATIVE", "VERY_NEGATIVE", "NEUTRAL"]), start + dt.timedelta(minutes=picks.randrange(2000)))
            for _ in range(900)]
    expected, written = [], defaultdict(list)
    for post, comment, label, created in set(rows):
        if label != "NEUTRAL" and post:
            written[post].append((created, comment))
    for post, found in written.items():
        series = []
        for created, _ in sorted(set(found)) + [(start + dt.timedelta(days=99), 0)]:
            if series and created - series[-1] > gap:
                if len(series) >= 4:
                    expected.append((post, int(series[0].timestamp()), int(series[-1].timestamp()), len(series)))
                series = []
            series.append(created)
    comments = spark.createDataFrame(rows, "postId BIGINT, commentId BIGINT, sentiment_label STRING, creationDate TIMESTAMP")
    got = heated_threads(negative_slots(comments, gap), gap, 4).select("postId", F.unix_seconds("started"), F.unix_seconds("ended"), "comments")
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 20


def _post(number, kind, created, parent=None):
    above = f' ParentId="{parent}"' if parent else ""
    return f'<row Id="{number}" PostTypeId="{kind}"{above} CreationDate="{created}" Body="x" />'


def test_first_answers_are_corrected(spark, scratch_dir):
    log, out = os.path.join(scratch_dir, "log"), _outputs(scratch_dir)
    arrivals = [
        # an answer before its question, a question that waits, and a post of another kind
        [_post(5, 2, "2019-04-03", 1), _post(2, 1, "2019-04-01"), _post(9, 4, "2019-04-01", 2)],
        [_post(1, 1, "2019-04-02"), _post(5, 2, "2019-04-03", 1), _post(6, 2, "2019-04-05", 2), '<row PostTypeId="2" ParentId="2" CreationDate="2019-04-01" />'],
        # earlier answers come late, two at the same time, one dated before its question; one question was redated
        [_post(8, 2, "2019-04-01", 1), _post(7, 2, "2019-04-01", 1), _post(6, 2, "2019-04-04", 2), _post(2, 1, "2019-04-02"), '<row Id="10" PostTypeId="1" />'],
    ]
    seen = []
    for number, values in enumerate(arrivals):
        _arrive(log, number, "forum.posts", values)
        run_until_caught_up([start_answers_stream(read_message_log(spark, log), out, available_now=True)])
        seen.append([tuple(r) for r in _rows(read_first_answers(spark, out.table_path))])
    assert seen[0] == [(2, "04-01 00:00", 0, None, None)]
    assert seen[1] == [(1, "04-02 00:00", 1, 5, "04-03 00:00"), (2, "04-01 00:00", 1, 6, "04-05 00:00")]
    assert seen[2] == [(1, "04-02 00:00", 3, 7, "04-01 00:00"), (2, "04-01 00:00", 1, 6, "04-04 00:00"), (2, "04-02 00:00", 1, 6, "04-04 00:00")]
    _forget_last_commit(out)
    run_until_caught_up([start_answers_stream(read_message_log(spark, log), out, available_now=True)])
    assert [tuple(r) for r in _rows(read_first_answers(spark, out.table_path))] == seen[2]
