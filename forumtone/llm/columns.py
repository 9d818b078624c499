"""Columns computed from Arrow batches, next to all the columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: From one batch of rows to the new columns, as lists or arrays in the order they are declared.
Compute = Callable[[pa.RecordBatch], list]


def with_columns(df: DataFrame, added: str, make: Callable[[], Compute], without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that ``added`` declares (DDL), replacing columns of the same name.

    Columns named in ``without`` can be read but aren't returned.
    ``make`` runs once in each task and returns the function that is applied to
    the task's batches one after another.
    """
    fields = T._parse_datatype_string(added)
    names = {name.lower() for name in (*fields.names, *without)}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in names]
    schema = T.StructType([df.schema[i] for i in kept] + fields.fields)
    types = [f.type for f in to_arrow_schema(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            new = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + new, schema.names)

    return df.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8; null is empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column; null is empty."""
    return [x or "" for x in batch.column(name).to_pylist()]
