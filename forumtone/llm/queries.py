"""Corpus preparation over the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm import decontaminate, filter_audit, html_text, lm_scoring, packing, quality_rules, simhash, token_counts
from forumtone.llm import repeated_passages as passages, repeated_text, url_filters, vector_search
from forumtone.llm.tokenizers_cache import tokenizer_path
from forumtone.llm.url_filters import ALLOW, BLOCK, Rule

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
URL_RULES = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"),
             Rule(ALLOW, "org", "/fr/")]


def import_in_workers(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver found it, if it isn't shipped or installed."""
    root, path = os.path.abspath(f"{__file__}/../../.."), spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in path.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [path, root]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    import_in_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_filters.judge_urls(table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and which items those come from."""
    found = decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents")).select("doc_id", "measures.*", "kept")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length of each document in tokens, and whether it is over that of a training sequence."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path(TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates, named by the smallest id."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document's UTF-8 text without 50-byte strings that an earlier document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs, length=50, as_bytes=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability under a model of the other documents; a fifth of them is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return lm_scoring.score_documents(docs, docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, for each language."""
    counts = filter_audit.count_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_filters(counts)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
