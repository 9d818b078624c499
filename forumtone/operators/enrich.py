"""Add each author's name and location to posts and comments.

The join is a left outer equi-join of the facts on their author id with the
user dimension.  A post or comment is never dropped: an unknown author gets
``Missing user name`` and ``Missing location``, and a known author with a NULL
field gets that field's fallback.  Duplicate user ids multiply rows.

Join strategy:

* a dimension whose measured rows are within ``broadcast_rows`` and whose
  measured bytes are within ``BROADCAST_BYTES`` is broadcast, so the facts
  are not shuffled at all and hot authors cost nothing extra;
* a larger dimension is joined by sort-merge on a salted key.  Authors that
  hold more than ``hot_rows`` fact rows are split over several salt values,
  chosen by a hash of stable row columns, and their dimension rows are
  replicated once per salt, so no single task receives a hot author whole.
  The salt is deterministic, so a retried task recomputes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone import schemas as S

# Largest user dimension that is broadcast to every task: at most this many
# rows and at most this many bytes of ids, names and locations, both measured.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 * 1024 * 1024

# Fact rows per salt value in the salted join: an author with more rows than
# this is split over ceil(rows / HOT_ROWS) salts.
HOT_ROWS = 1_000_000


def dimension_size(users: DataFrame) -> tuple[int, int]:
    """Exact (rows, bytes) of a user dimension, in one aggregation job.

    Bytes count 8 per id plus the UTF-8 length of name and location, a lower
    bound of the broadcast table's size that grows with it.
    """
    row = users.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.lit(8) + F.coalesce(F.octet_length("name"), F.lit(0))
              + F.coalesce(F.octet_length("location"), F.lit(0))).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def _dimension(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("__uid"), F.col("name").alias("__uname"), F.col("location").alias("__uloc")
    )


def _finish(joined: DataFrame, columns: list[str]) -> DataFrame:
    return joined.select(
        *columns,
        F.coalesce(F.col("__uname"), F.lit(S.MISSING_USER_NAME)).alias("userName"),
        F.coalesce(F.col("__uloc"), F.lit(S.MISSING_LOCATION)).alias("location"),
    )


def enrich_with_users(facts: DataFrame, users: DataFrame, author: str, *,
                      broadcast_rows: int = BROADCAST_ROWS, users_size: tuple[int, int] | None = None,
                      salt_by: str | list[str] | None = None, hot_rows: int | None = None) -> DataFrame:
    """Left-join ``facts`` with ``users`` (id, name, location) on ``author``.

    ``users_size`` may pass a known (rows, bytes) of the dimension, as given
    by ``dimension_size``; otherwise it is measured.
    ``salt_by`` names one or more columns whose values are stable per fact
    row (such as the origin and the raw text of the line); their hash spreads
    hot authors when the dimension is too large to broadcast.  Without it the
    sort-merge join relies on adaptive skew handling.
    """
    columns = facts.columns
    dim = _dimension(users)
    rows, size = users_size if users_size is not None else dimension_size(users)
    if rows <= broadcast_rows and size <= BROADCAST_BYTES:
        joined = facts.join(F.broadcast(dim), F.col(author) == F.col("__uid"), "left")
        return _finish(joined, columns)
    if salt_by is None:
        joined = facts.join(dim, F.col(author) == F.col("__uid"), "left")
        return _finish(joined, columns)
    return _finish(_salted_join(facts, dim, author, salt_by, hot_rows), columns)


def _salted_join(facts: DataFrame, dim: DataFrame, author: str, salt_by: str | list[str],
                 hot_rows: int | None) -> DataFrame:
    hot_rows = hot_rows or HOT_ROWS
    salt_columns = [F.col(c) for c in ([salt_by] if isinstance(salt_by, str) else salt_by)]
    # Exact per-author counts, partially aggregated before the shuffle; only
    # the author column is needed, so the count pass skips the fact rows'
    # other work.  At most total / hot_rows authors can exceed hot_rows, so
    # this table stays small (1e11 rows give at most 1e5 entries) and is
    # broadcast.
    hot = F.broadcast(
        facts.groupBy(F.col(author).alias("__hid")).count()
        .where(F.col("count") > hot_rows)
        .select("__hid", F.ceil(F.col("count") / F.lit(hot_rows)).cast("int").alias("__salts"))
    )
    salted_facts = (
        facts.join(hot, F.col(author) == F.col("__hid"), "left")
        .withColumn("__fsalt", F.pmod(F.xxhash64(*salt_columns), F.coalesce(F.col("__salts"), F.lit(1))).cast("int"))
        .drop("__hid", "__salts")
    )
    salted_dim = (
        dim.join(hot, F.col("__uid") == F.col("__hid"), "left")
        .withColumn("__dsalt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
        .drop("__hid", "__salts")
    )
    cond = (F.col(author) == F.col("__uid")) & (F.col("__fsalt") == F.col("__dsalt"))
    return salted_facts.join(salted_dim, cond, "left")


def enrich_posts(posts: DataFrame, users: DataFrame, **kwargs) -> DataFrame:
    """Add userName and location to posts, joined on ownerUserId."""
    return enrich_with_users(posts, users, "ownerUserId", **kwargs)


def enrich_comments(comments: DataFrame, users: DataFrame, **kwargs) -> DataFrame:
    """Add userName and location to comments, joined on userId."""
    return enrich_with_users(comments, users, "userId", **kwargs)
