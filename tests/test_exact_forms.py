"""Values that are close to an accepted form, with the results written out."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone.functions.timestamps import event_timestamp
from forumtone.operators.records import parse_comments, parse_posts, parse_users, parse_xml
from forumtone.operators.scoring import score_text
from forumtone.plans.quality import first_rejects, lexicon_candidates, lexicon_validation, reject_counts
from forumtone.sinks.tables import read_csv, write_csv
from forumtone.sources.lexicon import load_lexicon
from forumtone.streaming.app import kafka_servers


@pytest.mark.parametrize("row, reason", [
    ('<row Id="12"/>', None),
    ('<row Id="12&#10;"/>', "Id is not an integer"),
    ('<row Id="12" CreationDate="2019-04-01&#10;"/>', "CreationDate is not a valid date"),
])
def test_values_that_end_in_a_line_break(spark, row, reason):
    rows = spark.createDataFrame([(row,)], "value string")
    assert parse_comments(rows).select("reject_reason").first()[0] == reason
    if "Date" not in row:
        assert parse_users(rows).select("reject_reason").first()[0] == reason


def test_a_date_with_a_line_break_is_none(spark):
    dates = spark.createDataFrame([("2019-04-01",), ("2019-04-01\n",)], "d string").select(event_timestamp(F.col("d")).isNull())
    assert [r[0] for r in dates.collect()] == [False, True]


def test_list_entries_with_a_line_break_never_match(spark):
    lists = spark.createDataFrame([("positive", 1, "good\n"), ("positive", 2, "good")], "list_name string, line_no long, entry string")
    assert [(r["line_no"], r["issue"]) for r in lexicon_validation(lists).collect()] == [(1, "never_matches")]


def test_a_source_without_records_is_counted(spark):
    one = spark.createDataFrame([(None,), ("bad",)], "reject_reason string")
    found = {tuple(r) for r in reject_counts({"posts": one, "users": one.where("false")}).collect()}
    assert found == {("posts", 1, 1), ("users", 0, 0)}


def test_text_that_equals_the_null_mark_survives_csv(spark, scratch_dir):
    columns = [("body", T.StringType()), ("avg_score", T.FloatType())]
    rows = [("\\N", None), ("", 0.5), (" x ", None)]
    write_csv(spark.createDataFrame(rows, "body string, avg_score float"), f"{scratch_dir}/csv")
    assert {tuple(r) for r in read_csv(spark, f"{scratch_dir}/csv", columns).collect()} == set(rows)


def test_large_lists_score_each_text_by_itself(spark):
    lists = spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], "list_name string, line_no int, entry string")
    texts = ["good good", "none", "bad", "good good", None]
    rows = spark.createDataFrame([("one file", i, t) for i, t in enumerate(texts)], "origin string, i int, text string")
    scored = score_text(rows, "text", load_lexicon(lists, max_inline_words=0))
    found = {r["i"]: (r["pos_score"], r["neg_score"]) for r in scored.collect()}
    inline = {r["i"]: (r["pos_score"], r["neg_score"]) for r in score_text(rows, "text", load_lexicon(lists)).collect()}
    assert found == inline
    assert [found[i] for i in range(4)] == [(2, 0), (0, 0), (0, 1), (2, 0)]


NOT_ONE = "not one well-formed XML row element"


@pytest.mark.parametrize("row, number, reason", [
    ('<row id="9"/>', None, None),
    ('<row Id="5" id="6"/>', 5, None),
    ('<row ID = "6" Id="5"/>', 5, None),
    ('<row Note=" id=" Id="5"/>', 5, None),
    ("<row Note=' id=\"7\" ' iD='6'/>", None, None),
    ('<row Id="5"></row >', 5, None),
    ('<row Id="5"><b id="6">x</b></row>', 5, None),
    ('<row Id="5"><!-- note --></row>', 5, None),
    ('<row Id="5"><row>x</row></row>', 5, None),
    ('<row Id="5"><!-- </row> --></row>', 5, None),
    ('<row Id="5"><![CDATA[</row>]]><row Id="7"/><a b=">"/></row>', 5, None),
    ('<row Id="5"><row></row></row><row Id="6"></row>', None, NOT_ONE),
    ('<row Id="5"></row> and <row></row>', None, NOT_ONE),
    ('<comment Id="5"/>', 5, None),
    ('<row Id="5"/><row Id="6"/>', None, NOT_ONE),
    ('<row Id="5"></row><row Id="6"></row>', None, NOT_ONE),
    ('<row Id="5"/> x', None, NOT_ONE),
    ('<row Id="5"><b></row>', None, NOT_ONE),
    ('<row Id="5">', None, NOT_ONE),
    ('<row Id="5" Id="6"/>', None, NOT_ONE),
    ("", None, NOT_ONE),
])
def test_elements_and_attribute_names(spark, row, number, reason):
    rows = spark.createDataFrame([(row,)], "value string")
    for parsed, name, absent in ((parse_posts(rows), "postId", -1), (parse_comments(rows), "commentId", -1), (parse_users(rows), "Id", None)):
        found = parsed.select("reject_reason", name).first()
        assert found[0] == reason
        if reason is None:
            assert found[1] == (absent if number is None else number)


def test_a_date_under_another_name_is_absent(spark):
    rows = spark.createDataFrame([('<row creationdate="2019-04-01"/>',)], "value string")
    assert parse_xml(rows, ["CreationDate"]).first()["a_CreationDate"] is None


def test_first_rejected_line_of_each_file(spark):
    lines = spark.createDataFrame([("a", 2, None), ("a", 10, "bad"), ("a", 9, "bad"), ("b", 1, None)],
                                  "file_name string, line_no long, reject_reason string")
    files = lines.select("file_name").union(spark.createDataFrame([("c",)], "file_name string"))
    assert sorted(map(tuple, first_rejects(files, lines).collect())) == [("a", 1, 2, "a:9"), ("b", 1, 0, None), ("c", 0, 0, None)]


def test_words_that_lean_to_one_side(spark):
    texts = spark.createDataFrame([(["good", "sun", "sun"], "POSITIVE"), (["sun"], "VERY_POSITIVE"), (["rain"], "NEGATIVE"),
                                   (["rain"], "NEUTRAL"), ([], "NOT_UNDERSTOOD")], "tokens array<string>, sentiment_label string")
    lists = spark.createDataFrame([("positive", "good")], "list_name string, entry string")
    found = {r["word"]: tuple(r)[1:] for r in lexicon_candidates(texts, lists).collect()}
    assert found == {"sun": (2, 2, 0, 2.0), "rain": (2, 0, 1, pytest.approx(1 / 3))}


def test_kafka_hosts_get_a_port():
    assert kafka_servers("broker") == "broker:9092"
    assert kafka_servers("a,b:9093") == "a:9092,b:9093"
    assert kafka_servers("./log") is None
