"""Sorting, top-k and numbering operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.session import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by a total ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those k x tasks rows are merged, so there is
    no full sort.  Numbering then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def arg_max(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row by ``order`` (ties broken by the later sort keys)."""
    return df.orderBy(*order).limit(1)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, ties cut by the total ``order``.

    ``row_number() <= n`` plans as a ``WindowGroupLimit`` with a partial phase
    before the shuffle, so a hot group ships at most n rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def dense_number(df: DataFrame, order: Sequence[Column], name: str, buckets: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in one global ``order``, with no
    single-partition step.

    Rows are range-partitioned on the order keys and sorted in each range;
    the position inside a range comes from the per-partition counter of
    ``monotonically_increasing_id``.  The ranged rows are checkpointed so the
    counting pass and the numbering pass see the same ranges; the per-range
    counts (one row per range, a bounded table) are turned into offsets and
    broadcast.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(buckets, *order)
        .sortWithinPartitions(*order)
        .withColumn("__b", F.spark_partition_id())
        .withColumn("__i", F.monotonically_increasing_id() - F.shiftleft(F.col("__b").cast("long"), 33))
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__b",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    out = ranged.join(F.broadcast(offsets), on="__b", how="inner")
    return out.withColumn(name, (F.col("__off") + F.col("__i") + 1).cast("bigint")).drop("__b", "__i", "__off")
