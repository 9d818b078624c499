"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before kept, and ``folder`` holds the other input tables.  All but the last
return the columns of ``docs``.  ``run`` stores the result of each stage as
Parquet in the shared folder, so a lost executor never costs more than the
stage at work, and removes it once the next stage is stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm import decontaminate, packing, quality_rules, repeated_text, simhash
from forumtone.llm.queries import SEQUENCE_TOKENS, TOKENIZER, import_in_workers, table
from forumtone.llm.tokenizers_cache import tokenizer_path
from forumtone.session import shared_dir


def _with_texts_of(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the rows and texts that ``change`` leaves; n_chars, if there is one, follows the text.

    The other columns are set aside meanwhile, so that none is taken for one that ``change`` adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = F.struct(*[docs[f"`{c}`"] for c in others]) if others else F.lit(0)
    changed = change(docs.select("doc_id", "text", aside.alias("_aside")))
    values = {c: F.col("_aside").getField(c) for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        values["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[values[c].alias(c) for c in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality_rules.fits(quality_rules.RULES, quality_rules.measures(F.col("text"), quality_rules.language_of(docs))))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    import_in_workers(spark)
    return simhash.keep_first_of_each_group(docs, simhash.near_duplicate_groups(docs, shingle=4, distance=4))


def repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without strings that an earlier document holds; documents with nothing left go."""
    import_in_workers(spark)
    return _with_texts_of(docs, lambda rows: repeated_text.remove_repeated_text(rows, length=50).where("n_removed < n_bytes OR n_bytes = 0"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of the benchmark; documents with no word left go."""
    benchmark = table(spark, folder, "benchmark")
    return _with_texts_of(docs, lambda rows: decontaminate.remove_contamination(decontaminate.find_contamination(rows, benchmark)))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, with their token ids."""
    import_in_workers(spark)
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark passages", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; returns the packed pieces."""
    docs, name, before = table(spark, folder, "documents"), f"corpus-{uuid.uuid4().hex}", None
    for number, (_, stage) in enumerate(STAGES):
        path = shared_dir(spark, name, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            stored = spark._jvm.org.apache.hadoop.fs.Path(before)
            stored.getFileSystem(spark._jsc.hadoopConfiguration()).delete(stored, True)
        before = path
    return docs
