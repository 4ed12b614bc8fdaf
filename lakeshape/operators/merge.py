"""Keyed upsert into a Parquet table: the newer version of a key wins.

The table is partitioned by a hash bucket of the key.  An upsert reads only
the buckets the incoming rows touch (partition pruning), merges them with
the incoming rows keeping the newest version per key, cuts the lineage with
a reliable checkpoint, and replaces exactly those buckets (dynamic partition
overwrite).  Applying the same rows again, or the rows in any order or in
several batches, yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.dedup import latest_per_key
from lakeshape.session import materialize
from lakeshape.sources.writers import write_partitioned

BUCKET_COL = "key_bucket"


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COL, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def upsert_latest(
    spark: SparkSession, table_path: str, incoming: DataFrame, keys: Sequence[str], version: str, buckets: int = 64
) -> DataFrame:
    """Merge ``incoming`` into the table at ``table_path`` (created when
    absent); per key the row with the greatest ``version`` wins.  Returns
    the table as stored."""
    fresh = with_bucket(latest_per_key(incoming, keys, version), keys, buckets)
    if table_exists(spark, table_path):
        # bucket ids only: at most ``buckets`` values reach the driver
        touched = [r[0] for r in fresh.select(BUCKET_COL).distinct().collect()]
        current = spark.read.parquet(table_path).where(F.col(BUCKET_COL).isin(touched))
        merged = latest_per_key(current.unionByName(fresh), keys, version)
    else:
        merged = fresh
    # the merge reads the buckets it replaces: materialize before writing
    merged = materialize(merged)
    write_partitioned(merged, table_path, [BUCKET_COL])
    return spark.read.parquet(table_path).drop(BUCKET_COL)
