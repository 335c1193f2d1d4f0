"""Time literals and whole-second arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.datetime | Column


def at(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal (or pass a Column through).

    Comparing a raw table column with this literal keeps the filter
    pushable to the parquet scan.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, as a bigint."""
    return F.timestamp_diff("SECOND", start, end)


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), ts)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers for a positive divisor.

    Spark's ``/`` gives a double; subtracting the positive remainder first
    keeps the quotient an exact integer.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 for a wall time read as UTC."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
