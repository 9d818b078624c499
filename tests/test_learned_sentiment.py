"""The trained sentiment model on small made-up texts."""

import itertools
import os
import shutil

import pytest

from forumtone import queries as Q
from forumtone.plans.learned import judge_sentiment, ranking_quality, train_sentiment, with_balance
from forumtone.plans.warehouse import INPUT_TABLES
from forumtone.sources.lexicon import load_lexicon


@pytest.fixture(scope="module", params=[1000, 0])
def lexicon(spark, request):
    rows = [("positive", 1, "good"), ("negative", 1, "bad")]
    return load_lexicon(spark.createDataFrame(rows, "list_name STRING, line_no INT, entry STRING"), max_inline_words=request.param)


# "sun" keeps company with "good" and "rain" with "bad"
TEXTS = [["good", "sun", "day"]] * 6 + [["bad", "rain", "day"]] * 6 + [["good", "bad", "day"], ["sun"], ["rain"], ["sun"], ["day", "rain"], ["never", "seen"], []]


def test_model_judges_texts_without_list_words(spark, scratch_dir, lexicon):
    texts = with_balance(spark.createDataFrame(list(enumerate(TEXTS)), "id INT, tokens ARRAY<STRING>"), lexicon, "known")
    model = os.path.join(scratch_dir, "model")
    train_sentiment(texts, model)
    rows = judge_sentiment(texts, model).collect()
    chances = {r.id: r.positive_chance for r in rows}
    assert len(rows) == len(TEXTS) and all(0 <= c <= 1 for c in chances.values())
    assert chances[13] == chances[15] > 0.8 and chances[14] < 0.2 and chances[16] < 0.5
    assert chances[18] == pytest.approx(0.5)  # no tokens: as many positive texts as negative ones were taught
    assert [r.known for r in sorted(rows)[11:14]] == [-1, 0, 0]


def test_one_sided_texts_teach_nothing(spark, scratch_dir):
    texts = spark.createDataFrame([(["good"], 1), (["day"], 0)], "tokens ARRAY<STRING>, known INT")
    with pytest.raises(ValueError, match="both positive and negative"):
        train_sentiment(texts, os.path.join(scratch_dir, "model"))


def test_quality_is_the_share_of_ordered_pairs(spark):
    rows = [(2, 0.9), (1, 0.5), (1, 0.5), (3, 0.1), (-1, 0.5), (-2, 0.2), (-1, 0.05), (0, 1.0)]
    judged = spark.createDataFrame(rows, "hidden INT, positive_chance DOUBLE")
    pairs = [(p > n) + (p == n) / 2 for (a, p), (b, n) in itertools.product(rows, rows) if a > 0 > b]
    assert tuple(ranking_quality(judged, "hidden").first()) == (4, 3, pytest.approx(sum(pairs) / len(pairs)))
    assert tuple(ranking_quality(judged.where("hidden >= 0"), "hidden").first()) == (4, 0, None)


def test_learning_reads_stored_texts(spark, data_dir, scratch_dir, monkeypatch):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    for name in INPUT_TABLES:
        shutil.copy(f"{data_dir}/sf0.01/{name}.parquet", tables)
    read = []
    for step in ("train_sentiment", "judge_sentiment"):
        monkeypatch.setattr(Q, step, lambda texts, path, do=getattr(Q, step): (read.extend(texts.inputFiles()), do(texts, path))[1])
    quality = Q.learned_sentiment_quality(spark, tables).first()
    assert read and not [f for f in read if tables in f]  # the dumps are parsed once, before learning
    assert quality.positive > 0 and quality.negative > 0 and quality.quality > 0.5
    judged = Q.learned_sentiment(spark, tables)
    assert not [f for f in judged.inputFiles() if tables in f]  # neither are they parsed again to be judged
    assert judged.count() == Q.tokenize(spark, tables).count()
