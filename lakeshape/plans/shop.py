"""Shop sales reporting.

The shop delivers a change feed: a sale may arrive twice (exact copies) or
again later with a new status (same ``sale_id``, later ``loaded_at``).  Every
report below works on the *current* sales - one row per ``sale_id``, its
latest arrival - except the feed-level audits.  Money is exact decimal:
a sale's value is ``quantity * unit_price``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.aggregates import exact_median_summary, round_half_up_ratio
from lakeshape.operators.dedup import dedup_audit, latest_per_key
from lakeshape.operators.merge import upsert_latest
from lakeshape.operators.ranking import arg_max, top_k
from lakeshape.sources.tables import read_table

COMPLETED = "Concluído"


def sales_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sales")


def current_sales(feed: DataFrame) -> DataFrame:
    """One row per ``sale_id``: its row with the greatest ``loaded_at``."""
    return latest_per_key(feed, ["sale_id"], "loaded_at")


def sale_value() -> Column:
    """quantity x unit_price, exact; a NULL price gives NULL."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")


def completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == COMPLETED)


# ---------------------------------------------------------------- jobs


def sales_current(spark: SparkSession, root: str) -> DataFrame:
    """Current-state table of the sales feed (latest arrival per sale)."""
    return current_sales(sales_feed(spark, root))


def upsert_sales(spark: SparkSession, table_path: str, incoming: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge newly arrived feed rows into the current-state sales table
    keyed by ``sale_id``; the newer ``loaded_at`` wins, reruns change nothing."""
    return upsert_latest(spark, table_path, incoming, ["sale_id"], "loaded_at", buckets)


def deleted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Ids of soft-deleted current sales, by id."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "sale_date", "status", "deleted", "loaded_at"))
    return cur.where(F.col("deleted") == 1).select("sale_id", "sale_date", "status").orderBy("sale_id")


def top_seller(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """The registered seller with the most current sales (optionally of one status)."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "seller_id", "status", "loaded_at"))
    if status is not None:
        cur = cur.where(F.col("status") == status)
    counts = cur.groupBy("seller_id").agg(F.count(F.lit(1)).alias("sales"))
    sellers = read_table(spark, root, "sellers").select("seller_id", "seller_name")
    joined = counts.join(sellers, on="seller_id", how="inner")
    return arg_max(joined, [F.col("sales").desc(), F.col("seller_id").asc()]).select("seller_id", "seller_name", "sales")


def top_product_in_range(spark: SparkSession, root: str, start: str = "2023-02-03", end: str = "2024-02-02") -> DataFrame:
    """The product with the most current sale rows dated within [start, end]."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "sale_date", "product_id", "product_name", "loaded_at"))
    in_range = cur.where(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    counts = in_range.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("sales")
    )
    return arg_max(counts, [F.col("sales").desc(), F.col("product_id").asc()]).select("product_id", "product_name", "sales")


def seller_totals(cur: DataFrame) -> DataFrame:
    """Completed-sales total per seller (NULL when every value is NULL)."""
    return completed(cur).groupBy("seller_id").agg(F.sum(sale_value()).alias("total"))


def seller_commission(spark: SparkSession, root: str) -> DataFrame:
    """Completed-sales total and commission per registered seller, largest
    commission first.  The commission is computed on the unrounded total."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "seller_id", "status", "quantity", "unit_price", "loaded_at")
    )
    totals = seller_totals(cur)
    sellers = read_table(spark, root, "sellers").select("seller_id", F.col("seller_name").alias("seller"), "commission_pct")
    joined = totals.join(sellers, on="seller_id", how="inner")
    commission = F.round(
        F.col("total").cast("decimal(38,2)") * F.col("commission_pct") / F.lit(100), 2
    ).cast("decimal(38,2)")
    return joined.select(
        "seller_id",
        "seller",
        F.round(F.col("total"), 2).cast("decimal(38,2)").alias("total_sales"),
        commission.alias("commission"),
    ).orderBy(F.col("commission").desc_nulls_last(), F.col("seller_id"))


def seller_commission_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed-sales total and commission per registered seller and sale
    month (first day of the month), to follow commissions over time."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "sale_date", "seller_id", "status", "quantity", "unit_price", "loaded_at")
    )
    monthly = completed(cur).groupBy("seller_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(sale_value()).alias("total")
    )
    sellers = read_table(spark, root, "sellers").select("seller_id", F.col("seller_name").alias("seller"), "commission_pct")
    joined = monthly.join(sellers, on="seller_id", how="inner")
    return joined.select(
        "seller_id",
        "seller",
        "month",
        F.round(F.col("total"), 2).cast("decimal(38,2)").alias("total_sales"),
        F.round(F.col("total").cast("decimal(38,2)") * F.col("commission_pct") / F.lit(100), 2).cast("decimal(38,2)").alias("commission"),
    )


def top_customer(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """The customer with the highest total spend over current sales."""
    cur = current_sales(
        sales_feed(spark, root).select(
            "sale_id", "customer_id", "customer_name", "status", "quantity", "unit_price", "loaded_at"
        )
    )
    if status is not None:
        cur = cur.where(F.col("status") == status)
    name_rank = F.struct(F.col("customer_name").isNotNull(), F.col("loaded_at"), F.col("sale_id"))
    per_customer = cur.groupBy("customer_id").agg(
        F.sum(sale_value()).alias("total_spend"),
        F.max_by("customer_name", name_rank).alias("customer_name"),
    )
    best = arg_max(per_customer, [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()])
    return best.select("customer_id", "customer_name", F.col("total_spend").cast("decimal(38,2)").alias("total_spend"))


def weakest_seller_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Dependents of the seller with the smallest positive completed total."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "seller_id", "status", "quantity", "unit_price", "loaded_at")
    )
    totals = seller_totals(cur).where(F.col("total") > 0)
    weakest = arg_max(totals, [F.col("total").asc(), F.col("seller_id").asc()])
    deps = read_table(spark, root, "seller_dependents")
    # the chosen seller is one row: broadcasting it is bounded by construction
    return deps.join(F.broadcast(weakest), on="seller_id", how="inner").select(
        "dependent_id", "dependent_name", "birth_date", F.col("total").cast("decimal(38,2)").alias("total_sales")
    )


def least_sold_products(spark: SparkSession, root: str, channels: tuple[str, ...] = ("Ecommerce", "Matriz"), k: int = 10) -> DataFrame:
    """The k product/channel pairs with the lowest completed quantity."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "product_id", "product_name", "channel", "status", "quantity", "loaded_at")
    )
    kept = completed(cur).where(F.col("channel").isin(*channels))
    grouped = kept.groupBy("product_id", "channel", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold")
    )
    order = [F.col("quantity_sold").asc(), F.col("product_id"), F.col("channel"), F.col("product_name")]
    return top_k(grouped, order, k).select("rank", "product_id", "channel", "product_name", "quantity_sold")


def mean_spend_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean completed sale value per state, exact half-up to 2 places;
    sales with no price count in the divisor."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "state", "status", "quantity", "unit_price", "loaded_at")
    )
    g = completed(cur).groupBy("state").agg(F.sum(sale_value()).alias("s"), F.count(F.lit(1)).alias("n"))
    return g.select(
        "state",
        round_half_up_ratio(F.col("s"), F.col("n"), 2).alias("mean_spend"),
    ).orderBy(F.col("mean_spend").desc_nulls_last(), F.col("state"))


def mean_quantity_by_state_product(spark: SparkSession, root: str) -> DataFrame:
    """Mean completed quantity per state and product, exact half-up to 4 places."""
    cur = current_sales(
        sales_feed(spark, root).select("sale_id", "state", "product_id", "product_name", "status", "quantity", "loaded_at")
    )
    g = completed(cur).groupBy("state", "product_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("quantity").alias("q"),
        F.count("quantity").alias("n"),
    )
    return g.select(
        "state",
        "product_id",
        "product_name",
        round_half_up_ratio(F.col("q"), F.col("n"), 4, precision=14).alias("mean_quantity"),
    ).orderBy("state", "product_name")


def sales_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, distinct rows and current rows of the feed, with the
    exact repeats and superseded versions between them."""
    return dedup_audit(sales_feed(spark, root), "sale_id")


def mask_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer names replaced by the hex SHA-1 of their UTF-8 bytes, one row
    per arrival (sale_id, loaded_at)."""
    feed = sales_feed(spark, root).select("sale_id", "loaded_at", "customer_id", "customer_name")
    masked = feed.select(
        "sale_id", "loaded_at", "customer_id", F.sha1(F.col("customer_name").cast("binary")).alias("customer_name_sha1")
    )
    return masked.dropDuplicates(["sale_id", "loaded_at"])


def mask_columns(df: DataFrame, cols: list[str], bits: int = 0) -> DataFrame:
    """Replace columns by a hex digest of their UTF-8 bytes (SHA-1, or SHA-2
    with ``bits``), keeping every other column unchanged."""
    digest = (lambda c: F.sha1(c.cast("binary"))) if bits == 0 else (lambda c: F.sha2(c.cast("binary"), bits))
    return df.withColumns({c: digest(F.col(c)) for c in cols})


def approx_distinct_customers_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per state; the sketches
    merge map-side, so a hot state costs one small sketch per task."""
    feed = sales_feed(spark, root).select("state", "customer_id")
    return feed.groupBy("state").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def price_summary_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and exact median unit price per product."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "product_id", "unit_price", "loaded_at"))
    s = exact_median_summary(cur, ["product_id"], "unit_price")
    return s.select(
        "product_id",
        F.col("count").alias("sales"),
        F.col("min").cast("decimal(18,2)").alias("min_price"),
        F.col("max").cast("decimal(18,2)").alias("max_price"),
        F.col("mean").alias("mean_price"),
        F.col("median").alias("median_price"),
    )


def top_five_even_quantities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k largest even quantities of current sales (repeats kept), as an
    ascending array, and their sum."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "quantity", "loaded_at"))
    even = cur.where(F.pmod(F.col("quantity"), F.lit(2)) == 0).select("quantity")
    top = even.orderBy(F.col("quantity").desc()).limit(k)
    return top.agg(
        F.sort_array(F.collect_list("quantity")).alias("quantities"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total"),
    )


def products_above_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Products whose mean price is strictly above the mean of all product means."""
    cur = current_sales(sales_feed(spark, root).select("sale_id", "product_id", "unit_price", "loaded_at"))
    means = (
        cur.where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg((F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("mean_price"))
    )
    # the overall mean is a scalar subquery: evaluated once, no join
    overall = means.agg(F.avg("mean_price")).scalar()
    return (
        means.where(F.col("mean_price") > overall)
        .select("product_id", "mean_price")
        .orderBy("mean_price", "product_id")
    )


def states_in_both(spark: SparkSession, root: str) -> DataFrame:
    """State codes present both in the shop feed and among rental customers."""
    shop = sales_feed(spark, root).select("state").where(F.col("state").isNotNull())
    rent = read_table(spark, root, "car_rentals").select(F.col("customer_state").alias("state")).where(
        F.col("state").isNotNull()
    )
    # each side shrinks to its few codes before the shuffle
    return shop.distinct().intersect(rent.distinct())


# ------------------------------------------------------------ DuckDB statements
# DuckDB statements over the same tables, used by the tests as an
# independent statement of what each job returns.

CURRENT_SALES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM shop_sales
  ) WHERE rn = 1
)"""

SELLER_COMMISSION_SQL = f"""
WITH {CURRENT_SALES_CTE},
t AS (
  SELECT seller_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS total
  FROM cur WHERE status = 'Concluído' GROUP BY seller_id
)
SELECT t.seller_id, s.seller_name AS seller,
       CAST(round(t.total, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(CAST(t.total AS DECIMAL(38,6)) * s.commission_pct * 0.01, 2) AS DECIMAL(38,2)) AS commission
FROM t JOIN sellers s USING (seller_id)
"""

DELETED_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT sale_id, sale_date, status FROM cur WHERE deleted = 1
"""

TOP_SELLER_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT c.seller_id, s.seller_name, count(*) AS sales
FROM cur c JOIN sellers s USING (seller_id)
GROUP BY c.seller_id, s.seller_name
ORDER BY sales DESC, c.seller_id LIMIT 1
"""

TOP_PRODUCT_IN_RANGE_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT product_id, min(product_name) AS product_name, count(*) AS sales
FROM cur WHERE sale_date BETWEEN DATE '2023-02-03' AND DATE '2024-02-02'
GROUP BY product_id ORDER BY sales DESC, product_id LIMIT 1
"""

LEAST_SOLD_PRODUCTS_SQL = f"""
WITH {CURRENT_SALES_CTE},
g AS (
  SELECT product_id, channel, product_name, CAST(sum(quantity) AS BIGINT) AS quantity_sold
  FROM cur WHERE status = 'Concluído' AND channel IN ('Ecommerce', 'Matriz')
  GROUP BY product_id, channel, product_name
)
SELECT CAST(row_number() OVER (ORDER BY quantity_sold, product_id, channel, product_name) AS INTEGER) AS rank,
       product_id, channel, product_name, quantity_sold
FROM g ORDER BY quantity_sold, product_id, channel, product_name LIMIT 10
"""

SALES_DEDUP_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_sales)
SELECT (SELECT count(*) FROM shop_sales) AS rows_before,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(DISTINCT sale_id) FROM shop_sales) AS current_rows,
       (SELECT count(*) FROM shop_sales) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(*) FROM d) - (SELECT count(DISTINCT sale_id) FROM shop_sales) AS superseded
"""

STATES_IN_BOTH_SQL = """
SELECT DISTINCT state FROM shop_sales WHERE state IS NOT NULL
INTERSECT
SELECT DISTINCT customer_state FROM car_rentals WHERE customer_state IS NOT NULL
"""

PRICE_SUMMARY_BY_PRODUCT_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT product_id, count(*) AS sales, min(unit_price) AS min_price, max(unit_price) AS max_price,
       avg(CAST(unit_price AS DOUBLE)) AS mean_price, median(CAST(unit_price AS DOUBLE)) AS median_price
FROM cur WHERE unit_price IS NOT NULL GROUP BY product_id
"""

TOP_FIVE_EVEN_QUANTITIES_SQL = f"""
WITH {CURRENT_SALES_CTE},
t AS (SELECT quantity FROM cur WHERE quantity % 2 = 0 ORDER BY quantity DESC LIMIT 5)
SELECT coalesce(list_sort(list(quantity)), []) AS quantities, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total FROM t
"""

MASK_CUSTOMER_NAMES_SQL = """
SELECT DISTINCT sale_id, loaded_at, customer_id, sha1(customer_name) AS customer_name_sha1 FROM shop_sales
"""

MEAN_SPEND_BY_STATE_SQL = f"""
WITH {CURRENT_SALES_CTE},
g AS (
  SELECT state, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) * 100 AS HUGEINT) AS cents, count(*) AS n
  FROM cur WHERE status = 'Concluído' GROUP BY state
)
SELECT state, CAST(CAST((2 * cents + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS mean_spend FROM g
"""

MEAN_QUANTITY_BY_STATE_PRODUCT_SQL = f"""
WITH {CURRENT_SALES_CTE},
g AS (
  SELECT state, product_id, min(product_name) AS product_name,
         CAST(sum(quantity) AS HUGEINT) * 10000 AS units, count(quantity) AS n
  FROM cur WHERE status = 'Concluído' GROUP BY state, product_id
)
SELECT state, product_id, product_name,
       CAST(CAST((2 * units + n) // (2 * n) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(14,4)) AS mean_quantity
FROM g
"""

TOP_CUSTOMER_SQL = f"""
WITH {CURRENT_SALES_CTE},
t AS (
  SELECT customer_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS total_spend,
         arg_max(customer_name, (customer_name IS NOT NULL, loaded_at, sale_id)) AS customer_name
  FROM cur GROUP BY customer_id
)
SELECT customer_id, customer_name, CAST(total_spend AS DECIMAL(38,2)) AS total_spend
FROM t ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 1
"""

WEAKEST_SELLER_DEPENDENTS_SQL = f"""
WITH {CURRENT_SALES_CTE},
t AS (SELECT seller_id, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS total
      FROM cur WHERE status = 'Concluído' GROUP BY seller_id),
w AS (SELECT * FROM t WHERE total > 0 ORDER BY total, seller_id LIMIT 1)
SELECT d.dependent_id, d.dependent_name, d.birth_date, CAST(w.total AS DECIMAL(38,2)) AS total_sales
FROM seller_dependents d JOIN w USING (seller_id)
"""

PRODUCTS_ABOVE_MEAN_PRICE_SQL = f"""
WITH {CURRENT_SALES_CTE},
m AS (SELECT product_id, CAST(sum(unit_price) AS DOUBLE) / count(*) AS mean_price
      FROM cur WHERE unit_price IS NOT NULL GROUP BY product_id)
SELECT product_id, mean_price FROM m WHERE mean_price > (SELECT avg(mean_price) FROM m)
"""

SALES_CURRENT_SQL = f"WITH {CURRENT_SALES_CTE} SELECT * FROM cur"

SELLER_COMMISSION_BY_MONTH_SQL = f"""
WITH {CURRENT_SALES_CTE},
t AS (
  SELECT seller_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS total
  FROM cur WHERE status = 'Concluído' GROUP BY 1, 2
)
SELECT t.seller_id, s.seller_name AS seller, t.month,
       CAST(round(t.total, 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(round(CAST(t.total AS DECIMAL(38,6)) * s.commission_pct * 0.01, 2) AS DECIMAL(38,2)) AS commission
FROM t JOIN sellers s USING (seller_id)
"""
