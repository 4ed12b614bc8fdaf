"""Active customers over any range of days, from stored daily summaries.

A summary is a HyperLogLog sketch of the customers of one sale day.  Sketches
merge, so a range of days needs its summaries only and never the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import scratch_path
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_partitioned

#: 2^14 registers: a standard error of 0.8%, at most 16 KB a day.
PRECISION = 14


def add_summaries(sales: DataFrame, path: str, load: int) -> DataFrame:
    """Summarise the sales of one load per sale day; return the summaries of all loads.

    Each load has a partition of its own, which a repeated load replaces.  Late
    sales add to their own day only.
    """
    days = sales.groupBy(F.col("sale_date").alias("day")).agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    write_partitioned(days.withColumn("load", F.lit(load)), path, ["load"])
    return sales.sparkSession.read.parquet(path)


def merged_customers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double")


def customers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated number of different customers from day ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(merged_customers().alias("customers_estimate"))


def rolling_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each day with sales, the customers of the ``days`` days that end with it."""
    reach = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    windows = summaries.select(reach.alias("end"), "day", "customers").groupBy("end")
    ends = windows.agg(merged_customers().alias("customers_estimate"), F.max("day").alias("newest"))
    return ends.where(F.col("newest") == F.col("end")).select(F.col("end").alias("day"), "customers_estimate")


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Different customers in the 30 days up to each sale day, within the sketches' error."""
    return rolling_customers(add_summaries(read_table(spark, root, "shop_sales"), scratch_path(spark, "customer-days"), 0))
