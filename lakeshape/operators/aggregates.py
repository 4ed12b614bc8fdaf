"""Aggregation operators that need more than one built-in aggregate."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.session import materialize


def round_half_up_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``scale`` places, exactly.

    ``num`` is an exact decimal or integer with at most ``scale`` fractional
    digits and ``den`` a positive count.  The numerator is scaled to an
    integer number of 10^-scale units and divided with exact integer
    arithmetic (remainder, then an exact quotient), so no intermediate
    rounding can move a half.  A zero or NULL ``den`` gives NULL.
    """
    units = (num.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = (F.abs(units) * F.lit(2) + d).cast("decimal(38,0)")
    b = (d * F.lit(2)).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    result = (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(den.isNull() | (den <= 0) | num.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(result)


def exact_median_summary(
    df: DataFrame, keys: Sequence[str], value: str, buckets: int | None = None
) -> DataFrame:
    """Per group: count, min, max, mean and exact median of ``value``.

    1. Rows are pre-aggregated map-side to (key, value, count), so a hot
       group shrinks to its distinct values before any shuffle.
    2. Those rows are range-partitioned on (key, value) and checkpointed: a
       group with very many distinct values is spread over several ranges
       instead of landing in one task.
    3. A small table of per-(range, key) counts gives each range the number
       of the key's values in earlier ranges (at most one row per range per
       key) and the key's total.
    4. Running counts inside each (range, key) plus that offset give every
       distinct value its cumulative position; the middle value (odd count)
       or the two middle values (even count, averaged) are picked out and
       everything is folded back to one row per key with partial
       aggregation.
    """
    keys = list(keys)
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    order = [*[F.col(k) for k in keys], F.col(value)]
    ranged = materialize(
        vals.repartitionByRange(buckets, *order).sortWithinPartitions(*order).withColumn("__b", F.spark_partition_id())
    )
    per_range = ranged.groupBy("__b", *keys).agg(F.sum("__c").alias("__s"))
    by_key = Window.partitionBy(*keys)
    offsets = per_range.select(
        "__b",
        *keys,
        F.coalesce(F.sum("__s").over(by_key.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__s").over(by_key).alias("__n"),
    )
    w_run = Window.partitionBy("__b", *keys).orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = ranged.withColumn("__run", F.sum("__c").over(w_run)).join(offsets, on=["__b", *keys], how="inner")
    positioned = positioned.withColumn("__cum", F.col("__off") + F.col("__run"))

    def covers(pos: Column) -> Column:
        return (F.col("__cum") >= pos) & (F.col("__cum") - F.col("__c") < pos)

    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    return positioned.groupBy(*keys).agg(
        F.sum("__c").cast("bigint").alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        # exact decimal sum, one rounding to double, then a double division
        (F.sum(F.col(value) * F.col("__c")).cast("double") / F.sum("__c").cast("double")).alias("mean"),
        (
            (F.max(F.when(covers(lo), F.col(value))).cast("double") + F.max(F.when(covers(hi), F.col(value))).cast("double"))
            / 2
        ).alias("median"),
    )


def share_with_others(
    counts: DataFrame, label: str, count_col: str, threshold: float | Decimal, other_label: str = "Others"
) -> DataFrame:
    """Shares of ``count_col`` per ``label``; labels whose share is strictly
    below ``threshold`` merge into one ``other_label`` row, which is always
    emitted (0 when nothing merges).

    The total is a scalar subquery (a one-row aggregate evaluated once and
    inlined into the projection), so no join is planned; the second grouping
    works on one row per label.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    with_share = counts.withColumn("__total", total).withColumn("__share", F.col(count_col) / F.col("__total"))
    # exact comparison in decimals: count / total < threshold  <=>  count < threshold * total
    whole = F.col("__total").cast("decimal(19,0)")
    below = F.col(count_col) < F.lit(Decimal(str(threshold))) * whole
    relabelled = with_share.withColumn(label, F.when(below, F.lit(other_label)).otherwise(F.col(label)))
    # a zero row guarantees the merged label exists even when nothing merges
    zero = counts.sparkSession.createDataFrame(
        [(other_label, 0, 0.0)], f"{label} string, {count_col} bigint, __share double"
    )
    return (
        relabelled.select(label, F.col(count_col).cast("bigint").alias(count_col), "__share")
        .unionByName(zero)
        .groupBy(label)
        .agg(F.sum(count_col).cast("bigint").alias(count_col), F.sum("__share").alias("share"))
    )


def signed_balance(df: DataFrame, by: Sequence[str], amount: str, kind: str, credit: str = "C") -> DataFrame:
    """Per group: entry count and credits minus every other entry type."""
    signed = F.when(F.col(kind) == credit, F.col(amount)).otherwise(-F.col(amount))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"), F.sum(signed).alias("balance")
    )
