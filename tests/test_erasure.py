"""Forgetting authors in stored tables of made-up rows."""

import os
import shutil
from collections import Counter

import pytest

from forumtone.plans.erasure import erase_authors, outdated_folders, without_authors, without_erased
from forumtone.plans.warehouse import folders_in

COLUMNS = "commentId BIGINT, text STRING, userId BIGINT, userName STRING, location STRING, dt STRING"
ROWS = [(1, "by ann", 7, "ann", "Lisbon", "2019-04-01"), (1, "by ann", 7, "ann", "Lisbon", "2019-04-01"), (2, "x", 7, "other name", "", "2019-04-01"),
        (3, "y", 8, "bob", "Rome", "2019-04-01"), (4, "z", 8, "bob", "Rome", "2019-04-02 10:00"), (5, "", -1, "minus one", "here", "2019-04-03"),
        (6, None, None, None, None, "2019-04-03")]


@pytest.fixture()
def table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    spark.createDataFrame(ROWS, COLUMNS).write.partitionBy("dt").parquet(path)
    return spark.read.schema(COLUMNS).parquet(path)


def _forget(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id BIGINT")


def _expected(*ids):
    return Counter((a, b, -1, "Missing user name", "Missing location", dt) if i in ids else (a, b, i, n, l, dt) for a, b, i, n, l, dt in ROWS)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_listed_authors_are_forgotten_and_others_stay(spark, scratch_dir, table):
    store = os.path.join(scratch_dir, "erased")
    assert erase_authors(table, _forget(spark, 99, None), "userId", store) == []
    assert _rows(without_erased(table, store)) == _expected()
    assert erase_authors(table, _forget(spark, 7, 7, 99), "userId", store) == ["2019-04-01"]
    assert _rows(without_erased(table, store)) == _expected(7)
    assert erase_authors(table, _forget(spark, 7), "userId", store) == []
    # a later list works on what the first one left
    assert erase_authors(table, _forget(spark, 8), "userId", store) == ["2019-04-01", "2019-04-02 10:00"]
    assert _rows(without_erased(table, store)) == _expected(7, 8)


def test_outdated_folders_are_not_needed(spark, scratch_dir, table):
    store, path = os.path.join(scratch_dir, "erased"), os.path.join(scratch_dir, "table")
    for author in (7, 8):
        erase_authors(table, _forget(spark, author), "userId", store)
    outdated = outdated_folders(spark, path, store)
    assert [f.removeprefix(scratch_dir) for f in outdated] == [
        "/table/dt=2019-04-01", "/table/dt=2019-04-02 10%3A00", "/erased/rows/erasure=1/dt=2019-04-01"]
    # a copy without them reads the same and holds no name of a listed author
    copy = os.path.join(scratch_dir, "copy")
    for name in ("table", "erased"):
        shutil.copytree(os.path.join(scratch_dir, name), os.path.join(copy, name),
                        ignore=lambda folder, names: [n for n in names if os.path.join(folder, n) in outdated])
    left = spark.read.schema(COLUMNS).parquet(os.path.join(copy, "table"))
    assert _rows(without_erased(left, os.path.join(copy, "erased"))) == _expected(7, 8)
    every_file = spark.read.option("recursiveFileLookup", "true").schema("userName STRING").parquet(os.path.join(copy, "table"), os.path.join(copy, "erased", "rows"))
    assert {r.userName for r in every_file.collect()} == {"Missing user name", "minus one", None}


def test_an_erasure_that_stopped_is_run_again(spark, scratch_dir, table):
    store = os.path.join(scratch_dir, "erased")
    half = spark.createDataFrame(ROWS[:1], COLUMNS).selectExpr("*", "1 AS erasure")
    half.write.partitionBy("erasure", "dt").parquet(os.path.join(store, "rows"))  # left without a manifest
    assert _rows(without_erased(table, store)) == _expected()
    erase_authors(table, _forget(spark, 7), "userId", store)
    assert _rows(without_erased(table, store)) == _expected(7)
    assert [f.rsplit("/", 1)[-1] for f in folders_in(spark, os.path.join(store, "manifests"))] == ["erasure=2"]


def test_users_lose_listed_ids_only(spark):
    users = spark.createDataFrame([(7, "ann"), (7, "anna"), (8, "bob"), (None, "no id")], "id BIGINT, name STRING")
    assert _rows(without_authors(users, _forget(spark, 7, 7))) == Counter([(8, "bob"), (None, "no id")])
