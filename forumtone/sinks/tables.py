"""Writers and readers of the stored posts and comments tables.

Stored tables are Parquet under ``dt=<stamp>`` folders, where the stamp is the
processing time of the batch formatted by a pattern (daily by default).
Spark writes no partition folder for empty input, and its commit protocol
keeps files of failed tasks out of the table.  A colon in a stamp is stored
encoded and read back decoded.

CSV exports use a header and the delimiter ``@#$``.  Whitespace trimming is
turned off and NULL is written as ``\\N``, so leading and trailing spaces,
empty strings and NULLs all read back unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forumtone import schemas as S
from forumtone.functions.timestamps import DAILY_PATTERN, DEFAULT_STAMP_PATTERN, batch_stamp

CSV_SEPARATOR = "@#$"
CSV_NULL = "\\N"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": CSV_SEPARATOR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "multiLine": "true",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}


def with_stamp(df: DataFrame, pattern: str = DAILY_PATTERN, now: _dt.datetime | None = None) -> DataFrame:
    """Add ``dt``: the batch's processing time formatted by ``pattern``."""
    return df.withColumn(S.PARTITION_COLUMN, batch_stamp(now, pattern))


def write_partitioned(df: DataFrame, path: str, pattern: str = DAILY_PATTERN,
                      now: _dt.datetime | None = None, mode: str = "append") -> None:
    """Append ``df`` to a Parquet table under ``dt=<stamp>`` folders."""
    with_stamp(df, pattern, now).write.mode(mode).partitionBy(S.PARTITION_COLUMN).parquet(path)


def append_once(df: DataFrame, path: str, number: int, as_csv: bool = False) -> None:
    """Append a stream's batch, which has its ``dt``, to a table that streams write; a batch that it holds is skipped.

    This is the sink behind ``writeStream`` to Parquet or CSV with its log, so a
    stream can change between the two.
    """
    spark = df.sparkSession
    jvm, session = spark._jvm, df._jdf.sparkSession()
    formats = jvm.org.apache.spark.sql.execution.datasources
    kind = formats.csv.CSVFileFormat() if as_csv else formats.parquet.ParquetFileFormat()
    options = {**(CSV_WRITE_OPTIONS if as_csv else {}), "path": path}
    sink = jvm.org.apache.spark.sql.execution.streaming.sinks.FileStreamSink(
        session, path, kind, jvm.PythonUtils.toSeq([S.PARTITION_COLUMN]), jvm.PythonUtils.toScalaMap(options))
    sink.addBatch(number, df._jdf)


def read_stored(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]],
                keep_dt: bool = False) -> DataFrame:
    """Read a stored table with its declared schema, optionally with ``dt``."""
    schema = S.struct_of(columns, with_partition=True)
    df = spark.read.schema(schema).parquet(path)
    names = S.names_of(columns) + ([S.PARTITION_COLUMN] if keep_dt else [])
    return df.select(*names)


def write_csv(df: DataFrame, path: str, pattern: str = DEFAULT_STAMP_PATTERN,
              now: _dt.datetime | None = None, mode: str = "append") -> None:
    """Write ``df`` as ``@#$``-separated CSV under a ``dt=<stamp>`` folder."""
    with_stamp(df, pattern, now).write.mode(mode).partitionBy(S.PARTITION_COLUMN).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]],
             keep_dt: bool = False, streamed: bool = False) -> DataFrame:
    """Read an export written by ``write_csv``, or by a stream if ``streamed``, with the declared schema."""
    # the log of a stream's files adds the partition column by itself, and CSV columns go by position
    schema = S.struct_of(columns, with_partition=not streamed)
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    # stored texts are never NULL, so a text read as NULL is one that equals the NULL mark
    df = df.fillna(CSV_NULL, [name for name, kind in columns if isinstance(kind, T.StringType)])
    names = S.names_of(columns) + ([S.PARTITION_COLUMN] if keep_dt else [])
    return df.select(*names)


def register_table(spark: SparkSession, name: str, path: str,
                   columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Declare an external Parquet table over ``path`` partitioned by ``dt``.

    Partitions already on storage are registered, so they are visible at
    once.  Returns the table.
    """
    ddl = S.ddl_of(columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, `{S.PARTITION_COLUMN}` STRING) "
        f"USING parquet PARTITIONED BY ({S.PARTITION_COLUMN}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)
