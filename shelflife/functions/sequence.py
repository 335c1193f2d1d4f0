"""Distributed numbering and running totals that do not funnel into one task.

A window without ``partitionBy`` runs in a single task, and a window keyed on
a hot product or customer runs that key in one task. These helpers split the
work first (range partitions, or time buckets inside a key), number or sum
locally, and add small per-split offsets afterwards. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.timecalc import epoch_seconds
from shelflife.session import checkpoint_dir

_PID = "__split"
_LOCAL = "__local"
_OFFSET = "__offset"


def _ranged(df: DataFrame, order: Sequence[str | Column], splits: int | None = None) -> DataFrame:
    """``df`` in range partitions of ``order``, with each row's partition and its place there from 1.

    Rows are shuffled once. Range bounds come from a sample, so the rows are checkpointed with
    their places, and all that is derived from them agrees. That happens when they are first read.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = splits or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition in its upper bits and counts the partition's rows in the lower 33.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(_LOCAL, F.monotonically_increasing_id()).checkpoint(eager=False))
    return ranged.withColumns({_PID: F.shiftright(_LOCAL, 33).cast("int"),
                               _LOCAL: F.col(_LOCAL).bitwiseAND(F.lit((1 << 33) - 1)) + 1})


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str,
                start: Column | int = 0, splits: int | None = None) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... in the total order ``order``.

    The order must be total (unique keys). Rows are range-partitioned on the
    order, numbered within each range, and shifted by the counts of the
    ranges before it; only the per-range counts meet in one place.
    """
    ranged = _ranged(df, order, splits)
    counts = ranged.groupBy(_PID).agg(F.max(_LOCAL).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(out, (start_col + F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
            .drop(_PID, _LOCAL, _OFFSET))


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each key in ``order`` (which must end in a unique column).

    Same result as ``row_number()`` over ``Window.partitionBy(keys)``, but a
    key holding a large share of the rows is spread over several range
    partitions instead of one task. Each (range, key) has its own offset, the
    key's rows in earlier ranges, so no step gathers a key's rows. Keys must
    not be NULL.
    """
    keys = list(keys)
    ranged = _ranged(df, [*[F.col(k) for k in keys], *order])
    parts = ranged.groupBy(_PID, *keys).agg(F.min(_LOCAL).alias("__low"), F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(_PID, *keys, (F.coalesce(earlier, F.lit(0)) - F.col("__low") + 1).alias(_OFFSET))
    return (ranged.join(offsets, [_PID, *keys])
            .withColumn(out, (F.col(_LOCAL) + F.col(_OFFSET)).cast("int"))
            .drop(_PID, _LOCAL, _OFFSET))


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """A coarse bucket of a time, used to split a hot key's rows."""
    return F.floor(epoch_seconds(ts) / seconds).cast("long")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Per-key running sum of ``value`` in ``order``, split by ``bucket``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time
    bucket of the leading time column). Each (key, bucket) is summed in its
    own task; bucket totals are prefix-summed per key and added back.
    ``inclusive=False`` sums only the rows strictly before each row.
    """
    keys = list(keys)
    b = "__bucket"
    framed = df.withColumn(b, bucket)
    upper = 0 if inclusive else -1
    local = framed.withColumn(
        _LOCAL,
        F.coalesce(F.sum(value).over(
            Window.partitionBy(*keys, b).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, upper)), F.lit(0)))
    totals = framed.groupBy(*keys, b).agg(F.sum(value).alias("__bt"))
    offsets = totals.select(
        *keys, b,
        F.coalesce(F.sum("__bt").over(
            Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias(_OFFSET))
    return (local.join(offsets, [*keys, b])
            .withColumn(out, F.col(_LOCAL) + F.col(_OFFSET))
            .drop(b, _LOCAL, _OFFSET))


def with_max_id(df: DataFrame, table: DataFrame, out: str, col: str = "id") -> DataFrame:
    """Attach the highest id of ``table`` (0 if empty) to every row of ``df``.

    The one-row aggregate is broadcast, so this is a map-side attach.
    """
    top = table.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias(out))
    return df.crossJoin(F.broadcast(top))
