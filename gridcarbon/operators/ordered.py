"""Ordered per-key computations that stay distributed when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
one meter holding a large share of all rows that task becomes the job. These
operators split each key's rows into time buckets, do the ordered work inside
(key, bucket) partitions, and stitch buckets together through a per-bucket
summary, which has one row per (key, bucket) and stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, bucket: Column, order: Sequence[str],
                value: str, out: str) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``, up to and including each row and those equal to it in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for example
    the day of the leading order column). Null keys form one group.
    """
    b = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(*order) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("__in", F.sum(value).over(inner))
    summary = b.groupBy(key, "__bucket").agg(F.sum(value).alias("__bsum"))
    before = Window.partitionBy(key).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__bsum").over(before), F.lit(0)))
    right = summary.select(F.col(key).alias("__k"), F.col("__bucket").alias("__b"), "__offset")
    joined = b.join(right, F.col(key).eqNullSafe(F.col("__k"))
                    & F.col("__bucket").eqNullSafe(F.col("__b")))
    return (joined.withColumn(out, F.col("__offset") + F.col("__in"))
            .drop("__bucket", "__in", "__k", "__b", "__offset"))


def interval_gaps(readings: DataFrame, key: str, start: str, end: str,
                  bucket: Column) -> DataFrame:
    """Holes between consecutive intervals of each key.

    Intervals are ordered by (start, end). A gap opens where an interval
    starts after the latest end seen so far; it runs from that end to the
    start. Touching or overlapping intervals make no gap, and nothing is
    reported before the first or after the last interval. ``bucket`` must not
    decrease with ``start`` (for example the day of ``start``).
    """
    b = readings.select(key, start, end).withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(start, end) \
        .rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__prev_in", F.max(end).over(inner))
    summary = b.groupBy(key, "__bucket").agg(F.max(end).alias("__bmax"))
    before = Window.partitionBy(key).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__prev_out", F.max("__bmax").over(before))
    joined = b.join(summary.select(key, "__bucket", "__prev_out"), [key, "__bucket"])
    prev = F.greatest(F.col("__prev_in"), F.col("__prev_out"))
    return (joined.withColumn("__prev", prev)
            .where(F.col("__prev").isNotNull() & (F.col(start) > F.col("__prev")))
            .select(key, F.col("__prev").alias("gap_start"), F.col(start).alias("gap_end")))


def joined_intervals(df: DataFrame, key: str, start: str, end: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the start of the unbroken stretch of intervals that each row belongs to.

    A stretch goes on while the next interval of its key starts no later than the latest end
    before it. ``bucket`` is as in ``interval_gaps``. ``df`` is read three times, so pass a stored table.
    """
    b = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(start, end)
    buckets = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)

    def from_earlier(rows: DataFrame, column: str) -> DataFrame:
        """Add the largest ``column`` of all earlier buckets."""
        summary = rows.groupBy(key, "__bucket").agg(F.max(column).alias("__top")).withColumn("__before", F.max("__top").over(buckets))
        return rows.join(summary.drop("__top"), [key, "__bucket"])

    latest = F.greatest(F.max(end).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.col("__before"))
    opened = from_earlier(b, end).withColumn("__latest", latest).withColumn(
        "__opens", F.when(F.col("__latest").isNull() | (F.col(start) > F.col("__latest")), F.col(start))).drop("__before")
    # By range, so that equal rows, whose order may differ from before, share what any of them opened.
    own = F.max("__opens").over(inner.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (from_earlier(opened, "__opens").withColumn(out, F.coalesce(own, F.col("__before")))
            .drop("__bucket", "__latest", "__opens", "__before"))
