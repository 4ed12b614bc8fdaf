"""Incremental processing of newly arrived sales files.

Both jobs read the sales feed as a file stream, so each run (a
``trigger(availableNow=True)`` query) processes only files not yet seen by
its checkpoint; a stop and restart resumes after the last committed run.

* :func:`run_snapshot` archives rows unchanged, as gzip Parquet partitioned by
  arrival day, through the file sink, whose commit log makes a replayed run
  a no-op.
* :func:`run_deliveries` does the same but leaves out repeated deliveries, which
  it recognises by streaming state kept for a limited time.
* :func:`run_report` keeps per-run partial summaries in a history table
  partitioned by run id.  Each run overwrites only its own partition, so a
  replayed run replaces identical content; the final per-day report merges
  the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_SCHEMA = (
    "sale_id BIGINT, sale_date DATE, seller_id BIGINT, customer_id BIGINT, customer_name STRING, "
    "product_id BIGINT, product_name STRING, channel STRING, state STRING, quantity INT, "
    "unit_price DECIMAL(18,2), status STRING, deleted INT, loaded_at TIMESTAMP_NTZ"
)


def sales_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def run_snapshot(spark: SparkSession, src: str, archive: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Archive every newly arrived row, with its arrival day, exactly once."""
    _archive(sales_stream(spark, src, max_files_per_trigger), archive, checkpoint)


def run_deliveries(
    spark: SparkSession,
    src: str,
    archive: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    memory: str = "2 days",
    files_per_day: int | None = None,
) -> None:
    """Archive each delivery of a sale once, even if it comes again in a later run or after a restart.

    Rows equal in ``sale_id`` and ``loaded_at`` are one delivery.  Runs must come
    in the order of ``loaded_at``, give or take ``memory``: deliveries older than
    that against the newest one are forgotten, and rows that old are left out.

    Every task writes the days it has.  For a run over many days, such as the
    first one, ``files_per_day`` bounds the files, and so the tasks, of each.
    """
    # watermarks need a time with a zone
    rows = sales_stream(spark, src, max_files_per_trigger).withColumn("arrived", F.col("loaded_at").cast("timestamp"))
    once = rows.withWatermark("arrived", memory).dropDuplicates(["sale_id", "loaded_at", "arrived"])
    if files_per_day:
        once = once.repartition(F.to_date("loaded_at"), F.pmod(F.xxhash64("sale_id"), F.lit(files_per_day)))
    _archive(once.drop("arrived"), archive, checkpoint)


def _archive(rows: DataFrame, archive: str, checkpoint: str) -> None:
    rows = rows.withColumn("snapshot_day", F.to_date("loaded_at"))
    query = (
        rows.writeStream.format("parquet")
        .option("compression", "gzip")
        .option("checkpointLocation", checkpoint)
        .partitionBy("snapshot_day")
        .trigger(availableNow=True)
        .start(archive)
    )
    query.awaitTermination()


def read_snapshot(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as committed by the file sink (uncommitted files ignored)."""
    return spark.read.parquet(archive)


def day_partials(batch: DataFrame) -> DataFrame:
    """Per (load day, product): rows, first and last arrival of one run."""
    arrival = F.struct(F.col("loaded_at"), F.col("sale_id"), F.col("sale_date"))
    return batch.groupBy(F.to_date("loaded_at").alias("load_date"), "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min(arrival).alias("first"), F.max(arrival).alias("last")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Per load day: rows, sale date of the first and last arrival, distinct
    products - the same whatever the split of the input into runs."""
    return partials.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("first").sale_date.alias("first_sale_date"),
        F.max("last").sale_date.alias("last_sale_date"),
        F.count_distinct("product_id").cast("bigint").alias("distinct_products"),
    )


def run_report(spark: SparkSession, src: str, history: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Add the newly arrived sales to the report history, one partition per run."""

    def write_run(batch: DataFrame, batch_id: int) -> None:
        (
            day_partials(batch)
            .withColumn("run_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(history)
        )

    query = (
        sales_stream(spark, src, max_files_per_trigger)
        .writeStream.foreachBatch(write_run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_report(spark: SparkSession, history: str) -> DataFrame:
    return merge_partials(spark.read.parquet(history))
