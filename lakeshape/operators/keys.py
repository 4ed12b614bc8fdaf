"""Lasting keys: a stored table that gives each thing its number once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.merge import table_exists
from lakeshape.operators.ranking import dense_number
from lakeshape.session import materialize


def extend_keys(rows: DataFrame, path: str, columns: Sequence[str], load: Sequence[str], order: Sequence[Column], key: str) -> DataFrame:
    """Give the next free numbers to the things that have none; return all keys.

    A thing is a distinct combination of ``columns``, nulls equal.  ``rows`` may
    hold one load or many: a thing belongs to the first load that lists it, by the
    ``load`` columns, which are stored with it.  New things are numbered by load,
    then by ``order``.

    The table at ``path`` keeps each extension as a partition named by the largest
    number before it (``after``), and stored partitions are never written again.
    So numbers last, and a load that is repeated, or stopped before its partition
    was in place, leaves no gaps or repeats.  One writer at a time.
    """
    spark = rows.sparkSession
    first = F.min(F.struct(*load)).alias("first")
    new = rows.groupBy(*columns).agg(first).select(*columns, "first.*")
    last = 0
    if table_exists(spark, path):
        known = spark.read.parquet(path)
        last = known.agg(F.max(key)).first()[0] or 0
        same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in columns))
        new = new.alias("new").join(known.select(*columns).alias("known"), same, "left_anti")
    new = materialize(new)
    if not new.isEmpty():
        numbered = dense_number(new, [*(F.col(c).asc() for c in load), *order], key)
        numbered = numbered.withColumn(key, F.col(key) + last).withColumn("after", F.lit(last))
        writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("after").parquet(path)
    elif not last:
        return new.withColumn(key, F.lit(0).cast("bigint"))
    return spark.read.parquet(path).drop("after")
