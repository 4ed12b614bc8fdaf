"""Readers of the lake's input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Projections and filters applied later reach the Parquet scan
    (column pruning and predicate pushdown), so callers select only what
    they use.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_partition(spark: SparkSession, path: str, **partition) -> DataFrame:
    """Read a partitioned table, optionally one partition of it.

    Filters on partition columns prune folders before any file is opened.
    """
    df = spark.read.parquet(path)
    for col, value in partition.items():
        df = df.where(df[col] == value)
    return df
