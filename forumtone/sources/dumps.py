"""Dump files: one XML ``<row .../>`` per line, data held in attributes.

Dumps arrive either as a table of lines (``file_name``, ``line_no``, ``line``)
or as raw text files.  ``dump_rows`` keeps the data lines exactly as the
original replay step did: a line is a data line when it begins with two spaces
and ``<row`` (case matters); the declaration, root tags, empty lines and rows
indented any other way are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters stripped from both ends of a data line: space, tab, CR, LF, VT, FF.
LINE_PADDING = " \t\r\n\x0b\x0c"

# The prefix that marks a data line in a dump file.
DATA_LINE_PREFIX = "  <row"

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of dump lines with columns file_name, line_no, line."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump files as lines: file_name from the file path, line_no NULL.

    A splittable text scan cannot number lines without reading each file
    whole, so line numbers are left NULL; rows are still tagged by file.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def strip_padding(col: Column) -> Column:
    """``col`` without padding at both ends."""
    # nearly all lines end in a tag, and looking for padding from the right takes a pass over the whole line
    padding = F.lit(LINE_PADDING)
    return F.when(col.endswith(">"), F.ltrim(col, padding)).otherwise(F.trim(col, padding))


def origin_of(file_name: Column, line_no: Column) -> Column:
    """``<file_name>:<line_no>``, the name of a dump line in reject reports."""
    return F.concat_ws(":", file_name, line_no.cast("string"))


def dump_rows(lines: DataFrame, key: str) -> DataFrame:
    """Data lines of a dump as keyed records (file_name, line_no, key, value)."""
    return lines.where(F.col("line").startswith(DATA_LINE_PREFIX)).select(
        "file_name",
        "line_no",
        F.lit(key).alias("key"),
        strip_padding(F.col("line")).alias("value"),
    )


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold a record whatever their indentation (file_name, line_no, value)."""
    value = strip_padding(F.col("line"))
    return lines.where(value.startswith("<row")).select("file_name", "line_no", value.alias("value"))
