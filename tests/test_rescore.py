from collections import Counter

from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.functions.sentiment import MIRRORED_LABEL
from forumtone.plans.batch import rescore
from forumtone.plans.warehouse import Warehouse
from forumtone.sources.lexicon import load_lexicon, swap_lists


def _rows(df):
    return Counter(tuple(r) for r in df.withColumn("creationDateTime", F.col("creationDateTime").cast("string"))
                   .collect())


def test_rescore_with_same_lists_is_identity_and_swap_mirrors(spark, data_dir):
    wh = Warehouse.for_tables(spark, f"{data_dir}/sf0.01")
    stored = wh.backfilled_posts()
    same = rescore(stored, wh.lexicon())
    assert _rows(same) == _rows(stored)
    swapped = rescore(stored, load_lexicon(swap_lists(wh.word_lists())))
    assert swapped.columns == S.names_of(S.POSTS_COLUMNS)
    pairs = stored.select("postId", "body", "pos_score", "neg_score", "tot_score", "avg_score", "sentiment_label")
    other = swapped.select("postId", "body", "pos_score", "neg_score", "tot_score", "avg_score", "sentiment_label")
    a = Counter((r.postId, r.body, r.pos_score, r.neg_score, r.tot_score, r.avg_score, r.sentiment_label)
                for r in pairs.collect())
    b = Counter((r.postId, r.body, r.neg_score, r.pos_score, -r.tot_score,
                 None if r.avg_score is None else -r.avg_score, MIRRORED_LABEL[r.sentiment_label])
                for r in other.collect())
    assert a == b
