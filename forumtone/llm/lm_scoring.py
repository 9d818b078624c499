"""Log-probabilities of whole documents under a language model that is trained on the corpus.

Word counts cover all training documents.  The ``TABLE`` most frequent words are
the symbols of a gated recurrent model (``gru``); every rarer word is the
model's symbol for such words, times its own frequency among them.

Training runs in rounds.  In each, every task starts from the common weights,
learns from its share of the documents and returns its weights, and their mean,
weighted by the tokens read, starts the next round.  Every token is learned
from once, in one of the rounds.  Weights travel in pieces that are summed one
by one.  On large corpora a task reads about 100 MB of text and returns 14 MB of weights.

The frequent words and their counts are broadcast.  Rarer words of a document
meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.llm.columns import text_bytes, with_columns
from forumtone.llm.components import cut_lineage
from forumtone.llm.gru import GatedModel, Trainer

#: Words of the recurrent model, whose counts are broadcast.
TABLE = 50_000
#: Rounds of learning, each over its share of all training documents.
ROUNDS = 3
#: Most texts that are learned side by side, the least tokens in each, and the tokens that are cut into them.
STREAMS, STREAM_TOKENS, BUFFER = 1024, 128, 1 << 20
#: How far one update moves the weights.
RATE = 0.1
#: Tokens for each task of a round, if there are more tasks than cores, and weights in a piece.
TASK_TOKENS, PIECE = 16_000_000, 1 << 16
#: Stands behind each document's words.
END = b""


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]  # of bytes: A-Z only, and ASCII white space


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all documents; the word without letters stands for their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for body in text_bytes(batch, text):
                counts.update(tokens_of(body))
            if len(counts) > BUFFER:
                yield table(counts)
                counts.clear()
        yield table(counts)

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words by rank with their counts, and the totals over all words.

    A word's rank is its symbol; the number of frequent words is the symbol for all others.
    """

    ranks: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int

    def read(self, words: list[bytes]) -> np.ndarray:
        """The symbols of words."""
        return np.fromiter(map(self.ranks.get, words, repeat(len(self.counts))), np.int64, len(words))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words above the lowest count that leaves ``TABLE`` words at most.

    Counts are binned by their logarithm first, so that the driver receives the
    table alone and not the candidates of every task.
    """
    tokens, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    size = F.floor(8 * F.log2("n"))
    least, words = 1 << 31, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        words += row["count"]
        if words > TABLE:
            break
        least = row["size"]
    top = sorted(counts.where(size >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    return Vocabulary({bytes(r["word"]): i for i, r in enumerate(top)}, np.array([r["n"] for r in top], np.int64), tokens or 0, distinct)


def mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one piece of the weights over all tasks, by the tokens they read."""
    total, read = 0.0, 0
    for batch in batches:
        for row in batch.to_pylist():
            total = total + np.frombuffer(row["weights"], np.float32).astype(np.float64) * row["read"]
            read += row["read"]
    yield pa.RecordBatch.from_pylist([{**row, "weights": (total / read).astype(np.float32).tobytes(), "read": read}])


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> GatedModel:
    """The recurrent model after all rounds."""
    spark = docs.sparkSession
    model = GatedModel.from_counts(np.append(vocabulary.counts, vocabulary.tokens - vocabulary.counts.sum()))
    tasks = max(spark.sparkContext.defaultParallelism, vocabulary.tokens // (ROUNDS * TASK_TOKENS))
    words = spark.sparkContext.broadcast(vocabulary)
    mixed = F.pmod(F.xxhash64(text, F.lit("round")), F.lit(ROUNDS))
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(start.value.copy(), words.value.ranks.get(END, -1), RATE)
            read, buffer, size = 0, [], 0

            def flush() -> int:
                text = np.concatenate(buffer)
                trainer.learn_stream(text, min(STREAMS, len(text) // STREAM_TOKENS + 1))
                return len(text)

            for batch in batches:
                for body in text_bytes(batch, text):
                    buffer.append(words.value.read(tokens_of(body)))
                    size += len(buffer[-1])
                    if size >= BUFFER:
                        read += flush()
                        buffer, size = [], 0
            if buffer:
                read += flush()
            for name, value in trainer.model.w.items() if read else ():
                flat = value.ravel()
                for at in range(0, len(flat), PIECE):
                    yield pa.RecordBatch.from_pylist([{"name": name, "at": at, "weights": flat[at:at + PIECE].tobytes(), "read": read}])

        schema = "name string, at long, weights binary, read long"
        learned = docs.where(mixed == number).select(text).coalesce(tasks).mapInArrow(learn, schema)
        model = model.copy()
        for row in learned.groupBy("name", "at").applyInArrow(mean_weights, schema).collect():
            piece = np.frombuffer(row["weights"], np.float32)
            model.w[row["name"]].reshape(-1)[row["at"]:row["at"] + len(piece)] = piece
    return model


def score_documents(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score instead of the text.

    Scores are sums of decimal logarithms over a document's tokens: its words
    with A-Z in lower case, and its end.  ``base_score`` uses the smoothed
    frequencies of words in ``training`` alone, ``score`` the recurrent model.
    ``n_known`` counts tokens that ``training`` holds.  New columns replace those
    of the same name.  A null text has no words.  If ``training`` is empty, no
    token is known and all are alike.
    """
    spark = docs.sparkSession
    counts = cut_lineage(count_words(training, text))
    words = vocabulary(counts)
    shared = spark.sparkContext.broadcast((words, train(training, words, text)))
    base = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    other = float(np.log10(words.tokens - int(words.counts.sum()) + 0.5 * (words.distinct - len(words.counts) + 1)))

    def make():
        vocabulary, model = shared.value
        logs = np.log10(np.append(vocabulary.counts, 0) + 0.5)
        logs[-1] = 0  # added by the join

        def score(batch: pa.RecordBatch) -> list:
            texts, columns = [], [[] for _ in range(5)]
            for body in text_bytes(batch, text):
                found = tokens_of(body)
                ranks = vocabulary.read(found)
                missing = np.flatnonzero(ranks == len(vocabulary.counts)).tolist()
                rare = Counter([found[i] for i in missing])
                texts.append(ranks)
                values = (len(found), len(found) - len(missing), float(logs[ranks].sum()), -other * len(missing),
                          [{"word": w, "times": n} for w, n in rare.items()])
                for column, value in zip(columns, values):
                    column.append(value)
            columns[3] = (np.array(columns[3]) + model.score(texts) / np.log(10)).tolist()
            return columns

        return score

    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    # written once, so that a lost task can't number the rows anew
    scored = cut_lineage(with_columns(
        numbered, "n_tokens long, n_known long, base_score double, score double, _rare array<struct<word: binary, times: long>>",
        make, without=(text,)))
    rare = scored.select("_row", F.explode("_rare").alias("r")).select("_row", "r.word", "r.times").join(counts, "word", "left")
    found = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"))
    logs = F.coalesce("_logs", F.lit(0.0))
    return scored.join(found, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
        "train_tokens": F.lit(words.tokens).cast("long"),
        "base_score": F.col("base_score") + logs - F.col("n_tokens") * base,
        "score": F.col("score") + logs}).drop("_row", "_rare", "_known", "_logs")
