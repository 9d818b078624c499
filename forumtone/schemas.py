"""Column order and types of the stored tables.

The posts table has 21 columns and the comments table 14; stored copies add
the partition column ``dt``.  Every schema is declared here so that readers
never infer one.
"""

from __future__ import annotations

from pyspark.sql import types as T

POST_KEY = "Post"
COMMENT_KEY = "Comment"

# Values stored when an attribute or a user field is absent.
MISSING_NUMBER = -1
MISSING_COMMENT_POST_ID = 0
MISSING_TEXT = "N/A"
MISSING_USER_NAME = "Missing user name"
MISSING_LOCATION = "Missing location"

POSTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("rowKey", T.StringType()),
    ("postId", T.LongType()),
    ("postTypeId", T.LongType()),
    ("parentId", T.LongType()),
    ("creationDateTime", T.TimestampType()),
    ("score", T.LongType()),
    ("viewCount", T.LongType()),
    ("title", T.StringType()),
    ("sentiment_label", T.StringType()),
    ("avg_score", T.FloatType()),
    ("pos_score", T.IntegerType()),
    ("neg_score", T.IntegerType()),
    ("tot_score", T.IntegerType()),
    ("body", T.StringType()),
    ("ownerUserId", T.LongType()),
    ("tags", T.StringType()),
    ("answerCount", T.LongType()),
    ("commentCount", T.LongType()),
    ("favoriteCount", T.LongType()),
    ("userName", T.StringType()),
    ("location", T.StringType()),
]

COMMENTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("rowKey", T.StringType()),
    ("commentId", T.LongType()),
    ("postId", T.LongType()),
    ("score", T.IntegerType()),
    ("sentiment_label", T.StringType()),
    ("avg_score", T.FloatType()),
    ("pos_score", T.IntegerType()),
    ("neg_score", T.IntegerType()),
    ("tot_score", T.IntegerType()),
    ("text", T.StringType()),
    ("creationDate", T.TimestampType()),
    ("userId", T.LongType()),
    ("userName", T.StringType()),
    ("location", T.StringType()),
]

REJECTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("origin", T.StringType()),
    ("raw", T.StringType()),
    ("reason", T.StringType()),
]

USERS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("location", T.StringType()),
]

PARTITION_COLUMN = "dt"


def struct_of(columns: list[tuple[str, T.DataType]], *, with_partition: bool = False) -> T.StructType:
    fields = [T.StructField(name, dtype, True) for name, dtype in columns]
    if with_partition:
        fields.append(T.StructField(PARTITION_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def names_of(columns: list[tuple[str, T.DataType]]) -> list[str]:
    return [name for name, _ in columns]


def ddl_of(columns: list[tuple[str, T.DataType]]) -> str:
    """Column list for ``CREATE TABLE``: ``name TYPE, ...``."""
    return ", ".join(f"`{name}` {dtype.simpleString().upper()}" for name, dtype in columns)


POSTS_SCHEMA = struct_of(POSTS_COLUMNS)
COMMENTS_SCHEMA = struct_of(COMMENTS_COLUMNS)
REJECTS_SCHEMA = struct_of(REJECTS_COLUMNS)
USERS_SCHEMA = struct_of(USERS_COLUMNS)
