"""Timestamp parsing and formatting that does not depend on the session zone.

Creation dates in forum dumps are written without a zone and are read as UTC.
``event_timestamp`` accepts ``yyyy-MM-dd``, optionally followed by ``T`` or a
space and ``HH:mm:ss`` with an optional fraction of 1 to 9 digits.  Digits past
the sixth are dropped, a bare date means midnight, and any text that is not of
that form or names an impossible date or time gives NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted creation-date forms.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)?\z"

# The value stored for a row that has no creation date at all.
MISSING_TIMESTAMP = "0001-01-01 00:00:00"

# The default label of a batch folder: date, time and tenths of a second.
DEFAULT_STAMP_PATTERN = "yyyy-MM-dd_HH:mm:ss.S"

# The default label of a stored partition: the processing date.
DAILY_PATTERN = "yyyy-MM-dd"


def is_timestamp_text(col: Column) -> Column:
    """True when the text has one of the accepted creation-date shapes."""
    return col.rlike(DATE_TEXT)


def event_timestamp(col: Column | str) -> Column:
    """Parse creation-date text as a UTC instant, NULL when it does not convert.

    ``col`` is a Column or a column name.
    """
    text = F.col(col) if isinstance(col, str) else col
    # With a zone of its own the text doesn't depend on the session's.  The cast drops digits past the sixth.
    zoned = F.concat(text, F.when(F.length(text) == 10, F.lit("T00:00:00Z")).otherwise(F.lit("Z")))
    return F.when(is_timestamp_text(text), zoned.try_cast("timestamp"))


def missing_timestamp() -> Column:
    """The sentinel instant 0001-01-01 00:00:00 UTC."""
    return F.make_timestamp(
        F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC")
    )


def utc_wall_clock(col: Column) -> Column:
    """Shift an instant so that the session zone shows its UTC wall clock."""
    return F.to_utc_timestamp(col, F.current_timezone())


def utc_date(col: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(col))


def format_utc(col: Column, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(col), pattern)


def instant_literal(when: _dt.datetime) -> Column:
    """A timestamp literal for a Python datetime; naive values are taken as UTC."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(when.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def batch_stamp(when: Column | _dt.datetime | None = None, pattern: str = DEFAULT_STAMP_PATTERN) -> Column:
    """Label for a batch: its processing instant formatted in UTC.

    ``when`` defaults to the query's current timestamp, which Structured
    Streaming fixes per micro-batch; passing an instant makes runs repeatable.
    ``S`` in the pattern is the tenths digit of the second, truncated.
    """
    if when is None:
        ts = F.current_timestamp()
    elif isinstance(when, _dt.datetime):
        ts = instant_literal(when)
    else:
        ts = when
    return format_utc(ts, pattern)
