"""Parallelism for inputs that arrive in too few partitions.

A dump stored as one small file, or a topic with one partition, gives a scan
with a single task, and every per-row step after it (XML parsing, cleaning,
tokenizing, scoring) would then run on one core.  Spreading such an input
over the cluster's default parallelism costs one shuffle of the raw rows.
Large inputs already have at least that many splits and are left alone, so
no shuffle is added where the data is big.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Stored bytes that a task of a micro-batch gets.
TASK_BYTES = 128 << 20


def micro_batch_bytes(spark: SparkSession) -> int:
    """How much of a backlog of files one micro-batch takes: a task's share for every core."""
    return TASK_BYTES * spark.sparkContext.defaultParallelism


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default parallelism by default)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
