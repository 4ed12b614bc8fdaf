"""Deduplication operators.

All of them keep whole results: they choose one row per key by an explicit
total order, never by arrival accident.  ``row_number() == 1`` plans as a
``WindowGroupLimit`` whose partial phase runs before the shuffle, so a hot
key is cut to one row per map task before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__lakeshape_rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.  NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Current-state view of a change feed: per key, the row with the greatest
    ``version_col``.  Rows equal in keys and version must be exact copies."""
    return first_per_key(df, keys, [F.col(version_col).desc()])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct, optionally after a projection; NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def dedup_keep_max(df: DataFrame, keys: Sequence[str], measure: str, tie: Sequence[Column]) -> DataFrame:
    """Per key, the row with the largest ``measure``; ``tie`` breaks ties."""
    return first_per_key(df, keys, [F.col(measure).desc_nulls_last(), *tie])


def dedup_audit(df: DataFrame, key: str) -> DataFrame:
    """Rows before, distinct whole rows and distinct keys in one aggregation.

    exact_repeats = rows_before - distinct_rows and
    superseded = distinct_rows - current_rows.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = counted.agg(
        F.sum("_copies").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct(F.col(key)).cast("bigint").alias("current_rows_nonnull"),
        F.max(F.col(key).isNull().cast("int")).alias("_null_key"),
    )
    out = out.select(
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        "distinct_rows",
        (F.col("current_rows_nonnull") + F.coalesce(F.col("_null_key"), F.lit(0))).cast("bigint").alias("current_rows"),
    )
    return out.select(
        "rows_before",
        "distinct_rows",
        "current_rows",
        (F.col("rows_before") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("current_rows")).alias("superseded"),
    )


def insert_or_ignore(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``target``, first per key.

    Appending them to ``target`` is an insert-or-ignore merge; running it a
    second time with the same input finds nothing new.
    """
    fresh = first_per_key(incoming, keys, order)
    return fresh.join(target.select(*keys), on=list(keys), how="left_anti")
