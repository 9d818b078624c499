"""Every stage of the corpus pipeline over odd made-up documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forumtone.llm.html_text import visible_text

COLUMNS = "doc_id long, text string, n_chars int, n_words string, hit_spans string, item_ids string, n_bytes string, n_removed string, n_spans string, measures int, `a.b` string, component_id string, fingerprint string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([("q", leak), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    draw = random.Random(11)
    words = "the of and to in is that it was for with as on be at by this have from or".split() + [f"word{i}" for i in range(400)]
    text = lambda n: ". ".join(" ".join(draw.choices(words, k=12)) for _ in range(n // 12))
    passage, copy = text(72), text(240)
    texts = [None, "", "short", text(240), copy, copy, copy + " end", text(120) + " " + leak, text(120) + "\n" + passage, passage + "\n" + text(120), text(60_000)]
    rows = [(i, t, len(t or ""), *["mine"] * 6, 7, *["mine"] * 3) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[3:4], COLUMNS).write.parquet(f"{path}/documents.parquet")  # one row is repeated
    return path


def test_stages_keep_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and [t for _, t in found.dtypes] == [t for _, t in docs.dtypes], name
        rows = found.collect()
        assert rows and all(set(r[3:9]) == {"mine"} and r[9] == 7 and set(r[10:]) == {"mine"} for r in rows), name
        assert all(r.n_chars == len(r.text) for r in rows), name
        left[name] = sorted(r.doc_id for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    assert left["quality rules"] == [3, 3, 4, 5, 6, 7, 8, 9, 10]
    assert left["near-duplicates"] == [3, 3, 4, 7, 8, 9, 10]
    texts = {r.doc_id: r.text for r in rows}
    assert "question12" not in texts[7]
    assert len(texts[9]) < 0.8 * len(texts[8])  # the passage that document 8 holds too
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == set(left["benchmark passages"])


@pytest.mark.parametrize("number", range(5))
def test_stages_take_odd_and_no_documents(spark, folder, number):
    stage, docs = corpus_pipeline.STAGES[number][1], spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs.limit(0), folder).count() == 0
    odd = docs.where("doc_id < 3").withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    stage(spark, odd, folder).collect()
    stage(spark, docs.select("doc_id", "text").where("doc_id < 5"), folder).collect()


def test_run_leaves_only_the_last_stage(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 0
    stored = os.path.dirname(os.path.dirname(found.inputFiles()[0].removeprefix("file://")))
    assert os.listdir(stored) == [str(len(corpus_pipeline.STAGES) - 1)]


@pytest.mark.parametrize("depth", [3, 500, 30_000])
def test_hidden_text_stays_hidden_at_any_depth(depth):
    page = "<div>" * depth + "<script>var secret=1</script><div hidden>hid<b>den</b></div>ok<p style='display:none'>no<p>yes" + "</div>" * depth + "end"
    assert visible_text(page).split() == ["ok", "yes", "end"]
