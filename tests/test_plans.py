"""Physical-plan properties the jobs rely on at scale."""

import os

from forumtone.operators.enrich import enrich_with_users
from forumtone.operators.scoring import score_text
from forumtone.plans import batch as B
from forumtone.sources.dumps import dump_rows, read_dump_files
from forumtone.sources.lexicon import load_lexicon, read_word_lists
from forumtone.sources.users import read_users_xml


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_needs_no_shuffle_and_no_python(spark, data_dir):
    lexicon = load_lexicon(read_word_lists(spark, f"{data_dir}/sf0.01/word_lists.parquet"))
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    plan = _plan(score_text(docs, "text", lexicon))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "INSET" in plan.upper()


def test_parse_runs_xml_once_and_prunes_the_scan(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/post_lines.parquet")
    parsed = B.parse_post_records(B.dump_records(lines, "Post"))
    plan = _plan(parsed.where("reject_reason IS NULL").select("postId", "ownerUserId"))
    assert plan.count("from_xml") == 1
    assert "StringStartsWith(line,  <row)" in plan


def test_small_dimension_is_broadcast(spark, data_dir):
    facts = spark.range(100).selectExpr("cast(id as string) AS origin", "id % 7 AS userId")
    users = spark.createDataFrame([(1, "a", "x")], "id BIGINT, name STRING, location STRING")
    plan = _plan(enrich_with_users(facts, users, "userId"))
    assert "BroadcastHashJoin" in plan
    big = _plan(enrich_with_users(facts, users, "userId", broadcast_rows=0, salt_by="origin", hot_rows=10))
    assert "xxhash64" in big


def test_raw_dump_and_users_files(spark, scratch_dir):
    dump = os.path.join(scratch_dir, "posts.xml")
    users_file = os.path.join(scratch_dir, "users.xml")
    # Made-up dump files for the readers.
    with open(dump, "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0" encoding="utf-8"?>\n<posts>\n'
                 '  <row Id="1" Body="good &amp; fine" />\n  <row Id="2" Body="cut\n</posts>\n')
    with open(users_file, "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0" encoding="utf-8"?>\n<users>\n'
                 '  <row Id="7" DisplayName=" Ann " Location="" />\n  <row Id="x8" DisplayName="bad" />\n'
                 '  <row DisplayName="no id" />\n</users>\n')
    lines = read_dump_files(spark, dump)
    rows = dump_rows(lines, "Post").collect()
    assert [r.value for r in rows] == ['<row Id="1" Body="good &amp; fine" />', '<row Id="2" Body="cut']
    assert all(r.file_name.endswith("posts.xml") and r.line_no is None for r in rows)
    users = sorted((r.id if r.id is not None else -99, r.name, r.location)
                   for r in read_users_xml(spark, users_file).collect())
    assert users == [(-99, "no id", None), (7, " Ann ", "")]
