import os

import pytest
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.plans import batch as B
from forumtone.sinks.tables import read_stored
from forumtone.sources.lexicon import load_lexicon
from forumtone.sources.users import read_users_dimension, write_users_dimension
from forumtone.streaming.app import parse_args

# Made-up dump lines for the job tests; line 4 is cut off.
LINES = [
    ("d/p.xml", 1, '﻿<?xml version="1.0" encoding="utf-8"?>'),
    ("d/p.xml", 2, "<posts>"),
    ("d/p.xml", 3, '  <row Id="1" PostTypeId="1" CreationDate="2019-04-01T10:00:00.000" Body="good" OwnerUserId="7" />'),
    ("d/p.xml", 4, '  <row Id="2" Body="cut'),
    ("d/p.xml", 5, '\t<row Id="3" Body="tab indented, not a data line" />'),
    ("d/p.xml", 6, "</posts>"),
]


def _inputs(spark):
    lines = spark.createDataFrame(LINES, "file_name STRING, line_no BIGINT, line STRING")
    users = spark.createDataFrame([(7, "ann", None)], "id BIGINT, name STRING, location STRING")
    lexicon = load_lexicon(spark.createDataFrame([("positive", 1, "good")], "list_name STRING, line_no INT, entry STRING"))
    return lines, users, lexicon


def test_backfill_writes_table_and_rejects(spark, scratch_dir):
    lines, users, lexicon = _inputs(spark)
    out, rej = os.path.join(scratch_dir, "posts"), os.path.join(scratch_dir, "rejects")
    B.backfill_posts(lines, users, lexicon, out, rej)
    table = read_stored(spark, out, S.POSTS_COLUMNS).select("postId", "sentiment_label", "userName", "location")
    assert [tuple(r) for r in table.collect()] == [(1, "VERY_POSITIVE", "ann", "Missing location")]
    rejects = read_stored(spark, rej, S.REJECTS_COLUMNS).collect()
    assert [(r.origin, r.raw) for r in rejects] == [("d/p.xml:4", '<row Id="2" Body="cut')]


def test_backfill_strict_mode_fails_before_writing(spark, scratch_dir):
    lines, users, lexicon = _inputs(spark)
    out = os.path.join(scratch_dir, "posts")
    with pytest.raises(B.RejectedInputError, match="d/p.xml:4"):
        B.backfill_posts(lines, users, lexicon, out, os.path.join(scratch_dir, "rejects"), strict=True)
    assert not os.path.exists(out)


def test_empty_input_writes_no_partition(spark, scratch_dir):
    lines, users, lexicon = _inputs(spark)
    out = os.path.join(scratch_dir, "posts")
    B.backfill_posts(lines.where(F.lit(False)), users, lexicon, out, os.path.join(scratch_dir, "rejects"))
    assert not [n for n in os.listdir(out) if n.startswith("dt=")]


def test_users_dimension_store_refuses_to_overwrite(spark, scratch_dir):
    users = spark.createDataFrame([(7, "ann", None), (7, "ann2", "x")], "id BIGINT, name STRING, location STRING")
    path = os.path.join(scratch_dir, "users")
    write_users_dimension(users, path)
    with pytest.raises(Exception):
        write_users_dimension(users, path)
    stored = spark.read.parquet(path)
    assert stored.columns == ["_1", "_2"]
    assert sorted(tuple(r) for r in read_users_dimension(spark, path).collect()) == [(7, "ann", None), (7, "ann2", "x")]


def test_two_stream_entry_point_needs_eight_arguments():
    args = parse_args(["host:9092", "c", "p", "/u", "/pos", "/neg", "/co", "/po"])
    assert args.posts_topic == "p" and args.checkpoints is None
    with pytest.raises(SystemExit):
        parse_args(["host:9092", "c", "p", "/u", "/pos", "/neg", "/co"])
    with pytest.raises(SystemExit):
        parse_args(["host:9092", "c", "", "/u", "/pos", "/neg", "/co", "/po"])


def test_command_line_jobs(spark, scratch_dir):
    from forumtone.plans.apps import main

    # Made-up dump and word-list files for the command-line jobs.
    users_xml = os.path.join(scratch_dir, "users.xml")
    with open(users_xml, "w", encoding="utf-8") as fh:
        fh.write('<users>\n  <row Id="7" DisplayName="ann" />\n  <row Id="-1" DisplayName="sys" Location="" />\n</users>\n')
    dumps = os.path.join(scratch_dir, "dumps")
    os.makedirs(dumps)
    with open(os.path.join(dumps, "posts-1.xml"), "w", encoding="utf-8") as fh:
        fh.write('<posts>\n  <row Id="1" Body="good good bad" OwnerUserId="7" CreationDate="2019-04-01" />\n'
                 '  <row Id="2" Body="x" CreationDate="04/01/2019" />\n</posts>\n')
    pos, neg = os.path.join(scratch_dir, "pos.txt"), os.path.join(scratch_dir, "neg.txt")
    with open(pos, "w") as fh:
        fh.write("good\n")
    with open(neg, "w") as fh:
        fh.write("bad\n")
    users_out = os.path.join(scratch_dir, "users")
    main(["users", users_xml, users_out])
    table, rejects = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "rejects")
    main(["backfill", "posts", dumps, users_out, pos, neg, table, rejects])
    rows = read_stored(spark, table, S.POSTS_COLUMNS).select("postId", "pos_score", "neg_score", "sentiment_label",
                                                              "userName", "location").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, "VERY_POSITIVE", "ann", "Missing location")]
    assert read_stored(spark, rejects, S.REJECTS_COLUMNS).count() == 1


def test_report_command(spark, scratch_dir):
    from forumtone.plans.apps import main

    lines, users, lexicon = _inputs(spark)
    table = os.path.join(scratch_dir, "posts")
    B.backfill_posts(lines, users, lexicon, table, os.path.join(scratch_dir, "rejects"))
    out = os.path.join(scratch_dir, "report")
    main(["report", "post_sentiment_distribution", out, "--posts", table])
    back = spark.read.option("header", "true").csv(out).collect()
    assert [(r.sentiment_label, r.Counter) for r in back] == [("VERY_POSITIVE", "1")]


def test_spreading_only_touches_inputs_with_too_few_partitions(spark):
    from forumtone.operators.partitioning import spread_small_input

    small = spark.range(100).coalesce(1)
    large = spark.range(100).repartition(16)
    assert spread_small_input(small, 8).rdd.getNumPartitions() == 8
    assert spread_small_input(large, 8) is large
    assert sorted(r.id for r in spread_small_input(small, 8).collect()) == list(range(100))


def test_two_stream_entry_point_offsets_option():
    args = parse_args(["host:9092", "c", "p", "/u", "/pos", "/neg", "/co", "/po", "--starting-offsets", "latest"])
    assert args.starting_offsets == "latest"
    with pytest.raises(SystemExit):
        parse_args(["host:9092", "c", "p", "/u", "/pos", "/neg", "/co", "/po", "--starting-offsets", "middle"])


def test_both_streams_stop_when_one_fails(spark, scratch_dir):
    from pyspark.sql import functions as F

    from forumtone.streaming.app import await_both

    healthy = (spark.readStream.format("rate").option("rowsPerSecond", "1").load()
               .writeStream.format("noop").queryName("healthy").trigger(processingTime="1 second").start())
    # A made-up failure: the stream raises on its first row.
    failing = (spark.readStream.format("rate").option("rowsPerSecond", "1").load()
               .select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
               .writeStream.format("noop").queryName("failing").trigger(processingTime="1 second").start())
    with pytest.raises(RuntimeError, match="failing"):
        await_both(spark, [healthy, failing])
    assert not healthy.isActive and not failing.isActive
