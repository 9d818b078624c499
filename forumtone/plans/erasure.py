"""Forget authors: their texts and scores stay, their ids, names and locations go.

Only the ``dt`` folders that hold rows of a listed author are rewritten, into a
store of erasures beside the table.  A manifest, written last, says for each of these
folders which erasure holds its rows now; ``without_erased`` reads a table that way.  A job
that stops halfway has no manifest, so readers see the table as it was and the job
is simply run again.  One erasure at a time may work on a table.

This package deletes no files that it was given.  ``outdated_folders`` lists the folders that
readers no longer use but that may still hold authors' details.  **An erasure is
finished only when their owner has deleted them.**
"""

from __future__ import annotations

import functools
import operator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumtone import schemas as S
from forumtone.plans.warehouse import folders_in, join_path, path_exists

ERASURE = "erasure"


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The erasures that were begun, by number."""
    begun = folders_in(spark, join_path(path, "rows")) + folders_in(spark, join_path(path, "manifests"))
    return sorted({int(folder.rsplit("=", 1)[-1]) for folder in begun})


def _manifest(spark: SparkSession, path: str) -> dict[str, int]:
    """For each rewritten ``dt`` the erasure that holds its rows, by the newest complete manifest."""
    for number in reversed(_numbers(spark, path)):
        folder = join_path(path, "manifests", f"{ERASURE}={number}")
        if path_exists(spark, join_path(folder, "_SUCCESS")):
            return {r[S.PARTITION_COLUMN]: r["held_by"] for r in spark.read.parquet(folder).collect()}
    return {}


def _held_by(manifest: dict[str, int]) -> Column:
    """Picks the rows that count, by partition columns alone."""
    return functools.reduce(operator.or_, [
        (F.col(ERASURE) == number) & F.col(S.PARTITION_COLUMN).isin([dt for dt, n in manifest.items() if n == number])
        for number in sorted(set(manifest.values()))])


def without_erased(stored: DataFrame, path: str) -> DataFrame:
    """The rows of a stored table, read with its ``dt``, after all erasures kept at ``path``."""
    manifest = _manifest(stored.sparkSession, path)
    if not manifest:
        return stored
    schema = T.StructType([*stored.schema.fields, T.StructField(ERASURE, T.IntegerType())])
    rewritten = stored.sparkSession.read.schema(schema).parquet(join_path(path, "rows")).where(_held_by(manifest))
    return stored.where(~F.col(S.PARTITION_COLUMN).isin(list(manifest))).unionByName(rewritten.drop(ERASURE))


def erase_authors(stored: DataFrame, authors: DataFrame, author: str, path: str) -> list[str]:
    """Forget the ids in ``authors`` (column ``id``) in a stored table whose author ids are in column ``author``.

    Their rows get the values of an unknown author.  Returns the ``dt`` of every rewritten folder; none if no listed
    author has rows, as when a list is erased again.
    """
    spark, dt = stored.sparkSession, S.PARTITION_COLUMN
    rows = without_erased(stored, path)
    listed = authors.select(F.col("id").alias("__listed")).where("__listed IS NOT NULL").distinct()
    found = rows.join(listed, F.col(author) == F.col("__listed"), "left_semi").select(dt).distinct()
    affected = sorted(r[dt] for r in found.collect())
    if not affected:
        return []
    number = max(_numbers(spark, path), default=0) + 1
    unknown = {author: F.lit(S.MISSING_NUMBER).cast("long"), "userName": F.lit(S.MISSING_USER_NAME), "location": F.lit(S.MISSING_LOCATION)}
    erased = rows.where(F.col(dt).isin(affected)).join(listed, F.col(author) == F.col("__listed"), "left").withColumns(
        {name: F.when(F.col("__listed").isNull(), F.col(name)).otherwise(value) for name, value in unknown.items()})
    erased.select(*stored.columns, F.lit(number).alias(ERASURE)).write.mode("append").partitionBy(ERASURE, dt).parquet(join_path(path, "rows"))
    manifest = _manifest(spark, path) | dict.fromkeys(affected, number)
    spark.createDataFrame(sorted(manifest.items()), f"{dt} STRING, held_by INT").coalesce(1).write.parquet(
        join_path(path, "manifests", f"{ERASURE}={number}"))
    return affected


def outdated_folders(spark: SparkSession, table: str, path: str) -> list[str]:
    """Folders of the table and of earlier or stopped erasures that are to be deleted, when no erasure is at work."""
    manifest = _manifest(spark, path)

    def held_elsewhere(folder: str, number: int | None) -> bool:
        name, _, dt = folder.rsplit("/", 1)[-1].partition("=")
        return name == S.PARTITION_COLUMN and manifest.get(unquote(dt)) != number

    erasures = [(f, int(f.rsplit("=", 1)[-1])) for f in folders_in(spark, join_path(path, "rows"))]
    return [f for base, number in [(table, None), *erasures] for f in folders_in(spark, base) if held_elsewhere(f, number)]


def without_authors(users: DataFrame, authors: DataFrame) -> DataFrame:
    """The user dimension without the listed ids."""
    return users.join(authors.select("id").distinct(), "id", "left_anti")
