"""The user dimension: id, name and location of each forum account.

It is read from the users dump (one ``<row .../>`` per line) and stored as
Parquet in a nested layout, ``_1`` = id and ``_2`` = struct(name, location),
which the enrichment jobs load.  Nothing is trimmed, case-folded or
deduplicated: a repeated line or two accounts sharing an id give two rows,
and enrichment multiplies rows accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone import schemas as S
from forumtone.operators.records import INTEGER_TEXT, accepted, parse_users
from forumtone.sources.dumps import record_lines


def users_xml_scan(user_lines: DataFrame) -> DataFrame:
    """One typed record per well-formed user row line.

    Columns: file_name, line_no, Id, DisplayName, Location.  Lines whose text
    is not one well-formed element, or whose Id is not an integer, are left
    out.
    """
    parsed = parse_users(record_lines(user_lines))
    return accepted(parsed).select("file_name", "line_no", "Id", "DisplayName", "Location")


def users_dimension(user_lines: DataFrame) -> DataFrame:
    """Project user records to (id, name, location); NULLs stay NULL."""
    return users_xml_scan(user_lines).select(
        F.col("Id").alias("id"),
        F.col("DisplayName").alias("name"),
        F.col("Location").alias("location"),
    )


def read_users_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read a users dump file with Spark's XML reader as (id, name, location).

    This is the path for raw dump files; malformed rows are dropped.
    """
    schema = "_Id STRING, _DisplayName STRING, _Location STRING"
    raw = (
        spark.read.option("rowTag", "row")
        .option("mode", "DROPMALFORMED")
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .xml(path)
    )
    return raw.where(F.col("_Id").isNull() | F.col("_Id").rlike(INTEGER_TEXT)).select(
        F.col("_Id").try_cast("bigint").alias("id"),
        F.col("_DisplayName").alias("name"),
        F.col("_Location").alias("location"),
    )


def nest_users(users: DataFrame) -> DataFrame:
    """The stored layout: ``_1`` = id, ``_2`` = struct(name, location)."""
    return users.select(
        F.col("id").alias("_1"),
        F.struct(F.col("name").alias("name"), F.col("location").alias("location")).alias("_2"),
    )


def flatten_users(stored: DataFrame) -> DataFrame:
    """Accept the nested stored layout or a flat one; return (id, name, location)."""
    if "_1" in stored.columns:
        return stored.select(
            F.col("_1").cast("bigint").alias("id"),
            F.col("_2.name").alias("name"),
            F.col("_2.location").alias("location"),
        )
    return stored.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("location").cast("string").alias("location"),
    )


def read_users_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored user dimension as flat (id, name, location)."""
    return flatten_users(spark.read.parquet(path))


def write_users_dimension(users: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the dimension in the nested layout; by default fail if ``path`` exists."""
    nest_users(users).write.mode(mode).parquet(path)


USERS_COLUMNS = S.names_of(S.USERS_COLUMNS)
