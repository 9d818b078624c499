"""Which questions still wait, and how soon others got their first answer.

Questions and answers arrive in any order, so the stream doesn't join them.  It
keeps the earliest date of every answer and every distinct question, keyed by question
and post, so that a question with very many answers is spread over all tasks.
Each micro-batch stores the entries it changed.  Dates only ever get earlier,
so reading takes the least of each and needs no order of batches, and a batch
that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumtone import schemas as S
from forumtone.functions.timestamps import missing_timestamp
from forumtone.operators import records as R
from forumtone.plans.batch import parse_post_records
from forumtone.sinks.tables import write_partitioned
from forumtone.sources.messages import POSTS_TOPIC
from forumtone.streaming.jobs import DEFAULT_TRIGGER, StreamOutputs, parsed_messages, with_trigger

QUESTION, ANSWER = 1, 2

ENTRY_SCHEMA = f"question_id BIGINT, answer_id BIGINT, asked TIMESTAMP, answered TIMESTAMP, {S.PARTITION_COLUMN} STRING"


def questions_and_answers(posts: DataFrame) -> DataFrame:
    """One entry for each distinct question (``asked``) and each answer (``answer_id`` and its earliest date).

    ``posts`` may be a stream.  Posts without an id or a date are left out.
    """
    known = posts.where((F.col("postId") != S.MISSING_NUMBER) & (F.col("creationDateTime") != missing_timestamp())
                        & F.col("postTypeId").isin(QUESTION, ANSWER))
    asks, created = F.col("postTypeId") == QUESTION, F.col("creationDateTime")
    return known.groupBy(
        F.when(asks, F.col("postId")).otherwise(F.col("parentId")).alias("question_id"),
        F.when(~asks, F.col("postId")).alias("answer_id"), F.when(asks, created).alias("asked"),
    ).agg(F.min(F.when(~asks, created)).alias("answered"))


def first_answers(entries: DataFrame) -> DataFrame:
    """Each question with the number of its answers and the first of them; entries may repeat with later dates."""
    questions = entries.where(F.col("answer_id").isNull()).select("question_id", "asked").distinct()
    answers = entries.where(F.col("answer_id").isNotNull()).groupBy("question_id", "answer_id").agg(F.min("answered").alias("answered"))
    per_question = answers.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("answers"), F.min(F.struct("answered", "answer_id")).alias("first"))
    return questions.join(per_question, "question_id", "left").select(
        "question_id", "asked", F.coalesce("answers", F.lit(0).cast("long")).alias("answers"),
        F.col("first.answer_id").alias("first_answer_id"), F.col("first.answered").alias("answered"))


def start_answers_stream(records: DataFrame, outputs: StreamOutputs, *, trigger: str | None = DEFAULT_TRIGGER,
                         available_now: bool = False, partitions: int | None = None) -> StreamingQuery:
    """Follow questions and answers in a stream of message records.  Records that can't be parsed don't count."""

    def report(changed: DataFrame, number: int) -> None:
        write_partitioned(changed, outputs.table_path)

    posts = R.accepted(parsed_messages(records, parse_post_records, POSTS_TOPIC, partitions))
    writer = questions_and_answers(posts).writeStream.outputMode("update").foreachBatch(report)
    writer = writer.option("checkpointLocation", outputs.checkpoint).queryName("first_answers")
    return with_trigger(writer, trigger, available_now).start()


def read_first_answers(spark: SparkSession, path: str) -> DataFrame:
    """Every question seen so far, waiting ones included."""
    return first_answers(spark.read.schema(ENTRY_SCHEMA).parquet(path))
