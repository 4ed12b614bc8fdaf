"""Revenue per sale day and state, kept current while sales arrive, repeat and change.

Two tables are stored, both by block of sale numbers: the newest version of every
sale, and the block's revenue.  A run reads the new files only, merges their sales
into the blocks they belong to and sums those blocks again.  So a
correction takes back what the sale added before, and a run that is repeated,
even from the start of the feed, leaves the same tables.  Sales are numbered
in the order they are made, so most blocks are old and stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.dedup import latest_per_key
from lakeshape.operators.merge import table_exists
from lakeshape.session import materialize
from lakeshape.sources.writers import write_partitioned
from lakeshape.streaming.incremental import sales_stream

COMPLETED = "Concluído"
#: Sale numbers in a block.
BLOCK = 1_000_000


def sale_versions(rows: DataFrame, block: int) -> DataFrame:
    """What revenue needs of each row: ``sale_id, loaded_at, sale_date, state, completed, value, block``."""
    return rows.select(
        "sale_id",
        "loaded_at",
        "sale_date",
        "state",
        F.coalesce(F.col("status") == COMPLETED, F.lit(False)).alias("completed"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("value"),
        F.floor(F.col("sale_id") / block).alias("block"),
    )


def merge_sales(rows: DataFrame, sales_path: str, revenue_path: str, block: int = BLOCK) -> None:
    """Merge rows of the sales feed into both tables; the order of calls and repeats don't matter."""
    spark = rows.sparkSession
    newest = materialize(latest_per_key(sale_versions(rows, block), ["sale_id"], "loaded_at"))
    # one number for each block that has new rows
    blocks = [r[0] for r in newest.select("block").distinct().collect()]
    if not blocks:
        return
    if table_exists(spark, sales_path):
        stored = spark.read.schema(newest.schema).parquet(sales_path).where(F.col("block").isin(blocks))
        newest = materialize(latest_per_key(stored.unionByName(newest), ["sale_id"], "loaded_at"))
    write_partitioned(newest, sales_path, ["block"])
    # days without a completed sale stay as zero, so that every block has rows that replace its old ones
    done = F.col("completed")
    sums = newest.groupBy("block", "sale_date", "state").agg(F.count_if(done).alias("sales"), F.sum(F.when(done, F.col("value"))).alias("revenue"))
    write_partitioned(sums, revenue_path, ["block"])


def run_revenue(
    spark: SparkSession, src: str, sales_path: str, revenue_path: str, checkpoint: str, max_files_per_trigger: int | None = None, block: int = BLOCK
) -> None:
    """Bring both tables up to date with the files that arrived since the last run."""
    query = (
        sales_stream(spark, src, max_files_per_trigger)
        .writeStream.foreachBatch(lambda rows, _: merge_sales(rows, sales_path, revenue_path, block))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_revenue(spark: SparkSession, revenue_path: str) -> DataFrame:
    """``sale_date, state, sales, revenue`` of all completed sales; revenue is null if no price is known."""
    sums = spark.read.parquet(revenue_path).where("sales > 0")
    return sums.groupBy("sale_date", "state").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
