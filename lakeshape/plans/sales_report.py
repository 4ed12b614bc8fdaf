"""Scheduled sales report and its incremental variants.

The report summarises each arrival day of the sales feed: how many rows
arrived, the sale date of the day's first and last arrival (arrival order is
ascending (loaded_at, sale_id)) and the number of distinct products.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import scratch_path
from lakeshape.sources.tables import read_table
from lakeshape.streaming import incremental, revenue

def arrival() -> list:
    return [F.col("loaded_at").asc(), F.col("sale_id").asc()]


def daily_summary(feed: DataFrame) -> DataFrame:
    """Per load day: rows, first/last sale date in arrival order, distinct
    products.  Partial (map-side) aggregation per (day, product) first, so a
    hot day or product is pre-reduced before the shuffle."""
    return incremental.merge_partials(incremental.day_partials(feed))


def sales_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-day report of the sales feed as delivered."""
    return daily_summary(read_table(spark, root, "shop_sales")).orderBy("load_date")


def sales_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the feed in arrival order (a top-n, not a sample)."""
    feed = read_table(spark, root, "shop_sales")
    return feed.orderBy(*arrival()).limit(n)


def snapshot(df: DataFrame, snapshot_root: str, at: _dt.datetime) -> str:
    """Gzip Parquet copy keyed by the run minute; a rerun within the same
    minute replaces it (dynamic overwrite of that one partition)."""
    minute = at.strftime("%Y%m%d%H%M")
    (
        df.withColumn("snapshot_at", F.lit(minute))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("snapshot_at")
        .parquet(snapshot_root)
    )
    return f"{snapshot_root.rstrip('/')}/snapshot_at={minute}"


def report_lines(summary: DataFrame) -> DataFrame:
    return summary.select(
        "load_date",
        F.format_string(
            "%s rows=%d first_sale=%s last_sale=%s distinct_products=%d",
            F.col("load_date").cast("string"), F.col("rows"), F.col("first_sale_date").cast("string"),
            F.col("last_sale_date").cast("string"), F.col("distinct_products"),
        ).alias("value"),
    )


def run_sales_report(spark: SparkSession, root: str, out_root: str, at: _dt.datetime | None = None) -> dict:
    """One scheduled run: snapshot the feed, write the per-day report lines
    under a timestamped name, keep a ten-row preview in arrival order, and
    rebuild the consolidated history of every report written so far."""
    at = at or _dt.datetime.now()
    base = out_root.rstrip("/")
    feed = read_table(spark, root, "shop_sales")
    snap = snapshot(feed, f"{base}/snapshots", at)
    summary = daily_summary(feed)
    name = f"report_{at.strftime('%Y%m%d_%H%M')}"
    report_lines(summary).orderBy("load_date").select("value").coalesce(1).write.mode("overwrite").text(
        f"{base}/reports/{name}"
    )
    preview = feed.orderBy(*arrival()).limit(10)
    preview.write.mode("overwrite").parquet(f"{base}/previews/{name}")
    history = consolidate_reports(spark, f"{base}/reports/*")
    history.write.mode("overwrite").parquet(f"{base}/history")
    return {"snapshot": snap, "report": f"{base}/reports/{name}", "history": f"{base}/history"}


def consolidate_reports(spark: SparkSession, glob: str) -> DataFrame:
    """All report files in name order, each whole file labelled with its source."""
    files = spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("source"), F.col("value").alias("report")
    )
    return files.orderBy("source")


def feed_glob(root: str, table: str = "shop_sales") -> str:
    """Path pattern of a table's Parquet files for the file-stream source
    (which lists folders or patterns, not a bare file)."""
    base = root.rstrip("/")
    return f"{base}/[{table[0]}]{table[1:]}.parquet"


def incremental_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Archive of the sales feed built by incremental runs over its files."""
    src = feed_glob(root)
    archive = scratch_path(spark, "sales-archive")
    ckpt = scratch_path(spark, "sales-archive-ckpt")
    incremental.run_snapshot(spark, src, archive, ckpt)
    return incremental.read_snapshot(spark, archive).select(
        *[f.split()[0] for f in incremental.SALES_SCHEMA.split(", ")], "snapshot_day"
    )


def archive_sales_once(spark: SparkSession, root: str) -> DataFrame:
    """Archive of the sales feed with each delivery once, built by incremental runs over its files."""
    archive = scratch_path(spark, "deliveries")
    incremental.run_deliveries(spark, feed_glob(root), archive, scratch_path(spark, "deliveries-progress"), files_per_day=4)
    return incremental.read_snapshot(spark, archive)


def incremental_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-day report built by incremental runs over the sales feed files."""
    src = feed_glob(root)
    history = scratch_path(spark, "sales-report-history")
    ckpt = scratch_path(spark, "sales-report-ckpt")
    incremental.run_report(spark, src, history, ckpt)
    return incremental.read_report(spark, history)


def incremental_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales and revenue per sale day and state, kept current by incremental runs over the feed's files."""
    sales, sums, progress = (scratch_path(spark, f"revenue-{part}") for part in ("sales", "sums", "progress"))
    revenue.run_revenue(spark, feed_glob(root), sales, sums, progress)
    return revenue.read_revenue(spark, sums)


INCREMENTAL_REVENUE_SQL = """
WITH newest AS (SELECT * FROM shop_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
SELECT sale_date, state, count(*) AS sales, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM newest WHERE status = 'Concluído' GROUP BY ALL"""

SALES_DAILY_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
       arg_min(sale_date, (loaded_at, sale_id)) AS first_sale_date,
       arg_max(sale_date, (loaded_at, sale_id)) AS last_sale_date,
       count(DISTINCT product_id) AS distinct_products
FROM shop_sales GROUP BY 1 ORDER BY 1"""

INCREMENTAL_SALES_REPORT_SQL = SALES_DAILY_REPORT_SQL

SALES_PREVIEW_SQL = """
SELECT * FROM shop_sales ORDER BY loaded_at NULLS FIRST, sale_id NULLS FIRST LIMIT 10"""
