import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.plans import batch as B
from forumtone.sinks.tables import read_csv, read_stored, register_table, write_csv, write_partitioned
from forumtone.sources.lexicon import load_lexicon
from forumtone.sources.messages import read_message_log
from forumtone.streaming.jobs import StreamOutputs, run_until_caught_up, start_posts_stream

WHEN = dt.datetime(2019, 4, 1, 9, 5, 7, 987000, tzinfo=dt.timezone.utc)


def _comments(spark):
    rows = [
        ("Comment", 1, 10, 0, "NEUTRAL", 0.0, 0, 0, 0, "tab\tand trailing ", dt.datetime(2019, 4, 1), 5, "ann", " Lisbon "),
        ("Comment", 2, 0, -1, "NOT_UNDERSTOOD", None, 0, 0, 0, "", dt.datetime(2019, 4, 2), -1, "", ""),
        ("Comment", 3, 11, 2, "POSITIVE", 0.25, 1, 0, 1, 'has @#$ and "quotes", it\'s', dt.datetime(2019, 4, 3),
         6, "Missing user name", "Missing location"),
        ("Comment", 4, 12, 2, "POSITIVE", 0.25, 1, 0, 1, "ends with a backslash \\", dt.datetime(2019, 4, 3),
         6, "a\nb", "N/A"),
    ]
    return spark.createDataFrame(rows, S.COMMENTS_SCHEMA)


def _rows(df):
    return Counter(tuple(r) for r in df.withColumn("creationDate", F.col("creationDate").cast("string")).collect())


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    df = _comments(spark).unionByName(
        spark.sql("select 'Comment' rowKey, 5L commentId, 0L postId, -1 score, 'NEUTRAL' sentiment_label, "
                  "cast(null as float) avg_score, 0 pos_score, 0 neg_score, 0 tot_score, 'x' text, "
                  "timestamp'0001-01-01 00:00:00' creationDate, -1L userId, 'u' userName, 'l' location")
    )
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path, now=WHEN)
    assert os.listdir(path) and any(n.startswith("dt=2019-04-01_09%3A05%3A07.9") for n in os.listdir(path))
    back = read_csv(spark, path, S.COMMENTS_COLUMNS)
    assert _rows(back) == _rows(df)
    with_dt = read_csv(spark, path, S.COMMENTS_COLUMNS, keep_dt=True)
    assert {r.dt for r in with_dt.select("dt").collect()} == {"2019-04-01_09:05:07.9"}
    header = next(open(os.path.join(path, [n for n in os.listdir(path) if n.startswith("dt=")][0],
                                    [f for f in os.listdir(os.path.join(path, [n for n in os.listdir(path) if n.startswith("dt=")][0])) if f.endswith(".csv")][0])))
    assert header.rstrip("\n") == "@#$".join(S.names_of(S.COMMENTS_COLUMNS))


def test_partitioned_parquet_and_sql_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "comments")
    write_partitioned(_comments(spark), path, now=WHEN)
    write_partitioned(_comments(spark).limit(0), path, now=dt.datetime(2019, 4, 2, tzinfo=dt.timezone.utc))
    assert sorted(n for n in os.listdir(path) if n.startswith("dt=")) == ["dt=2019-04-01"]
    table = register_table(spark, "default.test_comments_parquet", path, S.COMMENTS_COLUMNS)
    assert table.columns == S.names_of(S.COMMENTS_COLUMNS) + ["dt"]
    assert table.count() == 4
    write_partitioned(_comments(spark), path, pattern="yyyy-MM-dd_HH:mm:ss.S", now=WHEN)
    again = register_table(spark, "default.test_comments_parquet", path, S.COMMENTS_COLUMNS)
    assert {r.dt for r in again.select("dt").distinct().collect()} == {"2019-04-01", "2019-04-01_09:05:07.9"}
    assert _rows(read_stored(spark, path, S.COMMENTS_COLUMNS)) == _rows(_comments(spark).unionByName(_comments(spark)))


# Made-up post messages for the stream test; one is malformed and one is a redelivery.
MESSAGES = [
    [b'<row Id="1" PostTypeId="1" CreationDate="2019-04-01T10:00:00.000" Body="&lt;p&gt;good plan&lt;/p&gt;" '
     b'OwnerUserId="7" Tags="&lt;a&gt;" />',
     b'<row Id="2" PostTypeId="2" CreationDate="2019-04-01T11:00:00.000" Body="bad idea" OwnerUserId="99" />'],
    [b'<row Id="3" Body="cut off',
     b'<row Id="1" PostTypeId="1" CreationDate="2019-04-01T10:00:00.000" Body="&lt;p&gt;good plan&lt;/p&gt;" '
     b'OwnerUserId="7" Tags="&lt;a&gt;" />'],
    [b'<row Id="4" CreationDate="2019-03-20" Body="good good bad" OwnerUserId="7" />'],
]


def _write_log_file(folder, batch_no, values):
    n = len(values)
    table = pa.table({
        "key": pa.array([b"Post"] * n, pa.binary()),
        "value": pa.array(values, pa.binary()),
        "topic": pa.array(["forum.posts"] * n),
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array([batch_no * 10 + i for i in range(n)], pa.int64()),
        "timestamp": pa.array([dt.datetime(2019, 6, 1)] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, os.path.join(folder, f"log-{batch_no:03d}.parquet"))


def test_stream_equals_batch_across_restarts(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    os.makedirs(log)
    users = spark.createDataFrame([(7, "ann", "Lisbon")], "id BIGINT, name STRING, location STRING")
    lexicon = load_lexicon(spark.createDataFrame(
        [("positive", 1, "good"), ("negative", 1, "bad")], "list_name STRING, line_no INT, entry STRING"))
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("posts", "ck", "rejects", "rck")))
    for batch_no, values in enumerate(MESSAGES):
        _write_log_file(log, batch_no, values)
        queries = start_posts_stream(read_message_log(spark, log, max_bytes_per_trigger=1), users, lexicon, out,
                                     available_now=True)
        run_until_caught_up(list(queries))
    # A restart with nothing new adds nothing.
    run_until_caught_up(list(start_posts_stream(read_message_log(spark, log), users, lexicon, out,
                                                available_now=True)))
    streamed = read_stored(spark, out.table_path, S.POSTS_COLUMNS)
    records = spark.read.parquet(log)
    from forumtone.sources.messages import decode_messages
    parsed = B.parse_post_records(B.message_records(decode_messages(records)))
    batch = B.build_posts(parsed, lexicon, users)
    cast = lambda df: df.withColumn("creationDateTime", F.col("creationDateTime").cast("string"))
    assert Counter(map(tuple, cast(streamed).collect())) == Counter(map(tuple, cast(batch).collect()))
    assert streamed.count() == 4
    rejects = read_stored(spark, out.rejects_path, S.REJECTS_COLUMNS).collect()
    assert [r.origin for r in rejects] == ["forum.posts/0/10"]
    labels = {r.postId: (r.sentiment_label, r.userName) for r in streamed.select("postId", "sentiment_label", "userName").collect()}
    assert labels[1] == ("VERY_POSITIVE", "ann") and labels[2] == ("VERY_NEGATIVE", "Missing user name")


def test_message_log_stream_matches_batch_over_restarts(spark, data_dir, scratch_dir):
    """The sf0.01 log, split into four files that arrive one by one, streams to the batch result."""
    from forumtone.plans.warehouse import Warehouse
    from forumtone.streaming.jobs import start_comments_stream

    wh = Warehouse.for_tables(spark, f"{data_dir}/sf0.01")
    log = wh.topic_records()
    split = os.path.join(scratch_dir, "split")
    (log.withColumn("part", F.col("offset") % 4).repartition(4, "part")
     .write.partitionBy("part").parquet(split))
    parts = sorted(n for n in os.listdir(split) if n.startswith("part="))
    watched = os.path.join(scratch_dir, "watched")
    os.makedirs(watched)
    users, lexicon = wh.users(), wh.lexicon()
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("comments", "ck", "rejects", "rck")))
    for i, part in enumerate(parts):
        for f in os.listdir(os.path.join(split, part)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(split, part, f), os.path.join(watched, f"{i}-{f}"))
        queries = start_comments_stream(read_message_log(spark, watched), users, lexicon, out, available_now=True)
        run_until_caught_up(list(queries))
    streamed = read_stored(spark, out.table_path, S.COMMENTS_COLUMNS)
    from forumtone.sources.messages import decode_messages
    parsed = B.parse_comment_records(B.message_records(decode_messages(log, ["forum.comments"])))
    batch = B.build_comments(parsed, lexicon, users)
    cast = lambda df: df.withColumn("creationDate", F.col("creationDate").cast("string"))
    assert Counter(map(tuple, cast(streamed).collect())) == Counter(map(tuple, cast(batch).collect()))
    rejected = read_stored(spark, out.rejects_path, S.REJECTS_COLUMNS).count()
    assert rejected == B.R.rejected(parsed).count()


def test_stream_with_large_word_lists_equals_batch(spark, scratch_dir):
    from forumtone.sinks.tables import append_once
    from forumtone.sources.messages import decode_messages

    log = os.path.join(scratch_dir, "log")
    os.makedirs(log)
    users = spark.createDataFrame([(7, "ann", "Lisbon")], "id BIGINT, name STRING, location STRING")
    words = spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], "list_name STRING, line_no INT, entry STRING")
    small, big = load_lexicon(words), load_lexicon(words, max_inline_words=0)
    assert small.inline and not big.inline
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("posts", "ck", "rejects", "rck")))
    for batch_no, values in enumerate(MESSAGES):  # the lists grow after the first batch
        _write_log_file(log, batch_no, values)
        run_until_caught_up(list(start_posts_stream(read_message_log(spark, log), users, big if batch_no else small, out,
                                                    available_now=True)))
    parsed = B.parse_post_records(B.message_records(decode_messages(spark.read.parquet(log))))
    cast = lambda df: df.withColumn("creationDateTime", F.col("creationDateTime").cast("string"))
    expected = Counter(map(tuple, cast(B.build_posts(parsed, big, users)).collect()))
    stored = lambda: Counter(map(tuple, cast(read_stored(spark, out.table_path, S.POSTS_COLUMNS)).collect()))
    assert stored() == expected and sum(expected.values()) == 4
    again = read_stored(spark, out.table_path, S.POSTS_COLUMNS, keep_dt=True)
    append_once(again, out.table_path, 2)  # a batch that is repeated after a failure
    assert stored() == expected


def test_post_files_get_their_own_authors_only(spark, scratch_dir, monkeypatch):
    from forumtone.streaming import jobs

    users = spark.createDataFrame([(7, "ann", "Lisbon"), *[(n, "x", "y") for n in range(100, 200)]], "id BIGINT, name STRING, location STRING")
    lexicon = load_lexicon(spark.createDataFrame([("positive", 1, "good")], "list_name STRING, line_no INT, entry STRING"))
    given = []
    monkeypatch.setattr(jobs, "WHOLE_USERS_BYTES", 0)
    monkeypatch.setattr(jobs, "build_posts", lambda parsed, lexicon, known, **options: (
        given.append([r.name for r in known.collect()]), B.build_posts(parsed, lexicon, known, **options))[1])
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "0.xml"), "w") as file:  # made-up posts
        file.write('  <row Id="1" OwnerUserId="7" Body="good" />\n  <row Id="2" OwnerUserId="9" />\n')
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("posts", "ck", "rejects", "rck")))
    run_until_caught_up(list(jobs.start_post_files_stream(spark, folder, users, lexicon, out, available_now=True)))
    assert given == [["ann"]]
    stored = read_stored(spark, out.table_path, S.POSTS_COLUMNS).select("postId", "userName").collect()
    assert sorted(map(tuple, stored)) == [(1, "ann"), (2, "Missing user name")]


def test_comment_files_get_their_own_authors_only(spark, scratch_dir, monkeypatch):
    from forumtone.streaming import jobs

    users = spark.createDataFrame([(7, "ann", "Lisbon"), (7, "anna", None), (8, "bo", ""), *[(n, "x", "y") for n in range(100, 200)]],
                                  "id BIGINT, name STRING, location STRING")
    lexicon = load_lexicon(spark.createDataFrame([("positive", 1, "good")], "list_name STRING, line_no INT, entry STRING"))
    given = []
    monkeypatch.setattr(jobs, "WHOLE_USERS_BYTES", 0)
    monkeypatch.setattr(jobs, "build_comments", lambda parsed, lexicon, known, **options: (
        given.append(sorted(r.name for r in known.collect())), B.build_comments(parsed, lexicon, known, **options))[1])
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    out = StreamOutputs(*(os.path.join(scratch_dir, n) for n in ("comments", "ck", "rejects", "rck")))
    # Made-up comments; the second file has an unknown author, none at all and a cut-off row.
    files = ['  <row Id="1" UserId="7" Text="good" />\n', '  <row Id="2" UserId="8" Text="a" />\n  <row Id="3" UserId="9" />\n  <row Id="4" />\n  <row Id="5\n']
    for number, text in enumerate(files):
        with open(os.path.join(folder, f"{number}.xml"), "w") as file:
            file.write(text)
        run_until_caught_up(list(jobs.start_comment_files_stream(spark, folder, users, lexicon, out, available_now=True)))
    assert given == [["ann", "anna"], ["bo"]]
    stored = read_stored(spark, out.table_path, S.COMMENTS_COLUMNS).select("commentId", "userName", "location").collect()
    assert sorted(map(tuple, stored)) == [
        (1, "ann", "Lisbon"), (1, "anna", "Missing location"), (2, "bo", ""),
        (3, "Missing user name", "Missing location"), (4, "Missing user name", "Missing location")]
    assert read_stored(spark, out.rejects_path, S.REJECTS_COLUMNS).count() == 1
