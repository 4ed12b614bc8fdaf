"""Physical plan shapes the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from lakeshape.operators.dedup import latest_per_key
from lakeshape.operators.ranking import dense_number
from lakeshape.plans import harvest, refine, shop


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_or_key_match_has_no_nested_loop_join(spark, root):
    plan = plan_of(refine.match_catalogues(spark, root))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_latest_per_key_limits_before_the_shuffle(spark, root):
    plan = plan_of(latest_per_key(spark.read.parquet(f"{root}/shop_sales.parquet"), ["sale_id"], "loaded_at"))
    partial = plan.find("WindowGroupLimit [sale_id")
    assert "Partial" in plan and "Final" in plan and partial >= 0
    # the partial limit sits below the exchange on sale_id
    assert plan.rfind("Exchange hashpartitioning(sale_id") < plan.rfind("Partial")


def test_genre_decoding_stays_in_the_jvm(spark, root):
    plan = plan_of(harvest.decode_genres(spark, root))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_numbering_moves_no_data_rows_to_one_partition(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1000).alias("k"), F.col("id"))
    numbered = dense_number(df, [F.col("k"), F.col("id")], "n", buckets=8)
    plan = plan_of(numbered)
    # only the per-range offsets (one row per range) are gathered, and broadcast
    singles = re.findall(r"Exchange SinglePartition", plan)
    assert len(singles) <= 1 and "BroadcastExchange" in plan
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).collect()[0] == (1, 5000, 5000)


def test_no_job_plans_a_cross_join(spark, root):
    for df in [shop.products_above_mean_price(spark, root), shop.seller_commission(spark, root), refine.link_games_nearest_date(spark, root)]:
        plan = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(shop.deleted_sales(spark, root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"sale_id", "sale_date", "status", "deleted", "loaded_at"}


def test_price_and_publisher_reports_read_no_line_items(spark, root):
    from lakeshape.plans import library

    for job in (library.priciest_books, library.top_publishers, library.export_top_publishers):
        assert "lineitem.parquet" not in job(spark, root)._jdf.queryExecution().executedPlan().toString()
