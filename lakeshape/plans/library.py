"""Library reports (books, authors, publishers) over a stand-in built from
the shared part/lineitem/supplier/nation/region tables.

A book is a part: id ``p_partkey``, title ``p_name``, price ``p_retailprice``
(DECIMAL(10,2), half-up) and publisher ``p_size mod 25``.  Its first line
item - smallest (l_shipdate, l_orderkey, l_linenumber, l_suppkey) - gives
its author (``l_suppkey``) and publication date.  Authors are suppliers;
publishers are nations, with the nation name as city and the region name
as state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import to_money
from lakeshape.operators.dedup import first_per_key
from lakeshape.operators.ranking import top_k
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import export_csv


def first_lines(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Per part, its first line item: smallest (ship date, order, line,
    supplier), a NULL in any of them sorting after every value.  The
    row-number filter plans as a window group limit whose partial phase runs
    before the shuffle, so each task ships one row per part it saw.  ``only``
    (a few rows with ``book_id``) limits the work to those parts."""
    li = read_table(spark, root, "lineitem").select("l_partkey", "l_shipdate", "l_orderkey", "l_linenumber", "l_suppkey")
    if only is not None:
        li = li.join(F.broadcast(only.select(F.col("book_id").alias("l_partkey"))), on="l_partkey", how="left_semi")
    order = [F.col(c).asc_nulls_last() for c in ("l_shipdate", "l_orderkey", "l_linenumber", "l_suppkey")]
    first = first_per_key(li.where(F.col("l_partkey").isNotNull()), ["l_partkey"], order)
    return first.select(
        F.col("l_partkey").alias("book_id"),
        F.col("l_suppkey").alias("author_id"),
        F.to_date(F.col("l_shipdate")).alias("published"),
    )


def listed_books(spark: SparkSession, root: str) -> DataFrame:
    """book_id, title, price, publisher_id: what needs no line item."""
    return read_table(spark, root, "part").select(
        F.col("p_partkey").alias("book_id"),
        F.col("p_name").alias("title"),
        to_money(F.col("p_retailprice")).alias("price"),
        F.pmod(F.col("p_size"), F.lit(25)).cast("int").alias("publisher_id"),
    )


def books(spark: SparkSession, root: str) -> DataFrame:
    """book_id, title, price, publisher_id, author_id, published."""
    return listed_books(spark, root).join(first_lines(spark, root), on="book_id", how="left")


def authors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "supplier").select(F.col("s_suppkey").alias("author_id"), F.col("s_name").alias("name"))


def publishers(spark: SparkSession, root: str) -> DataFrame:
    """publisher_id, name, city, state (nation with its region's name)."""
    nation = read_table(spark, root, "nation")
    region = read_table(spark, root, "region")
    return nation.join(region, nation.n_regionkey == region.r_regionkey, "left").select(
        F.col("n_nationkey").cast("int").alias("publisher_id"),
        F.col("n_name").alias("name"),
        F.col("n_name").alias("city"),
        F.col("r_name").alias("state"),
    )


# ---------------------------------------------------------------- jobs


def books_since(spark: SparkSession, root: str, since: str = "1998-01-01") -> DataFrame:
    """Books published on or after ``since``, by code."""
    b = books(spark, root)
    return (
        b.where(F.col("published") >= F.lit(since).cast("date"))
        .select("book_id", "title", "published")
        .orderBy("book_id")
    )


def priciest_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most expensive books, ties to the smaller id."""
    b = listed_books(spark, root).select("book_id", "title", "price")
    return top_k(b, [F.col("price").desc_nulls_last(), F.col("book_id")], k).select("rank", "book_id", "title", "price")


def _publisher_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = listed_books(spark, root).groupBy("publisher_id").agg(F.count(F.lit(1)).alias("books"))
    return counts.join(publishers(spark, root), on="publisher_id", how="inner")


def top_publishers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k publishers with the most books, with state and city."""
    ranked = top_k(_publisher_counts(spark, root), [F.col("books").desc(), F.col("publisher_id")], k)
    return ranked.select("rank", F.col("name").alias("publisher"), "state", "city", "books")


def books_per_author(spark: SparkSession, root: str) -> DataFrame:
    """Books per author, 0 for authors with none, by name."""
    counts = books(spark, root).where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("books")
    )
    return (
        authors(spark, root)
        .join(counts, on="author_id", how="left")
        .select("author_id", "name", F.coalesce(F.col("books"), F.lit(0)).cast("bigint").alias("books"))
        .orderBy("name", "author_id")
    )


def authors_outside_states(spark: SparkSession, root: str, states: Sequence[str] = ("AMERICA",)) -> DataFrame:
    """Authors with at least one book whose publisher's state is known and
    not in ``states``.  A semi join: each author once, no pair expansion."""
    outside_pubs = publishers(spark, root).where(F.col("state").isNotNull() & ~F.col("state").isin(*states))
    outside_books = books(spark, root).select("author_id", "publisher_id").join(
        outside_pubs.select("publisher_id"), on="publisher_id", how="left_semi"
    )
    return authors(spark, root).join(outside_books, on="author_id", how="left_semi").select("author_id", "name")


def top_author(spark: SparkSession, root: str) -> DataFrame:
    """The author with the most books, ties to the smaller id."""
    counts = books(spark, root).where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("books")
    )
    joined = authors(spark, root).join(counts, on="author_id", how="inner")
    return joined.orderBy(F.col("books").desc(), F.col("author_id")).limit(1).select("author_id", "name", "books")


def authors_without_books(spark: SparkSession, root: str) -> DataFrame:
    """Authors no book names, by name (an anti join, not outer join + IS NULL)."""
    with_books = books(spark, root).where(F.col("author_id").isNotNull()).select("author_id")
    return authors(spark, root).join(with_books, on="author_id", how="left_anti").orderBy("name", "author_id")


def priciest_books_detailed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most expensive books with author and publisher names."""
    top = top_k(listed_books(spark, root), [F.col("price").desc_nulls_last(), F.col("book_id")], k)
    top = top.join(first_lines(spark, root, only=top), on="book_id", how="left")
    # k rows: the joins below run on a bounded side
    named = top.join(authors(spark, root).withColumnRenamed("name", "author"), on="author_id", how="left").join(
        publishers(spark, root).select("publisher_id", F.col("name").alias("publisher")),
        on="publisher_id",
        how="left",
    )
    return named.select("rank", "book_id", "title", "author", "publisher", "price").orderBy("rank")


def export_priciest_books(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the semicolon-separated export of the ten priciest books."""
    return priciest_books_detailed(spark, root)


def write_priciest_books_export(spark: SparkSession, root: str, path: str) -> bool:
    """Write the export as one ';'-separated CSV with a header, in rank order."""
    return export_csv(export_priciest_books(spark, root), path, sep=";", order=[F.col("rank")], single_file=True)


def export_top_publishers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Rows of the pipe-separated export of the top publishers, with codes."""
    ranked = top_k(_publisher_counts(spark, root), [F.col("books").desc(), F.col("publisher_id")], k)
    return ranked.select("rank", "publisher_id", F.col("name").alias("publisher"), "books").orderBy("rank")


def write_top_publishers_export(spark: SparkSession, root: str, path: str) -> bool:
    """Write the export as one '|'-separated CSV with a header, in rank order."""
    return export_csv(export_top_publishers(spark, root), path, sep="|", order=[F.col("rank")], single_file=True)


# ------------------------------------------------------------ DuckDB statements

BOOKS_CTE = """
fl AS (
  SELECT l_partkey, l_suppkey AS author_id, CAST(l_shipdate AS DATE) AS published FROM (
    SELECT *, row_number() OVER (PARTITION BY l_partkey ORDER BY l_shipdate ASC NULLS LAST, l_orderkey ASC NULLS LAST,
                                 l_linenumber ASC NULLS LAST, l_suppkey ASC NULLS LAST) AS rn
    FROM lineitem WHERE l_partkey IS NOT NULL) WHERE rn = 1
),
books AS (
  SELECT p_partkey AS book_id, p_name AS title, CAST(round(CAST(p_retailprice AS DECIMAL(38,8)), 2) AS DECIMAL(10,2)) AS price,
         CAST(p_size % 25 AS INTEGER) AS publisher_id, fl.author_id, fl.published
  FROM part LEFT JOIN fl ON fl.l_partkey = p_partkey
),
pubs AS (
  SELECT CAST(n_nationkey AS INTEGER) AS publisher_id, n_name AS name, n_name AS city, r_name AS state
  FROM nation LEFT JOIN region ON n_regionkey = r_regionkey
)"""

BOOKS_SINCE_SQL = f"WITH {BOOKS_CTE} SELECT book_id, title, published FROM books WHERE published >= DATE '1998-01-01'"

PRICIEST_BOOKS_SQL = f"""WITH {BOOKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, book_id) AS INTEGER) AS rank, book_id, title, price
FROM books ORDER BY price DESC NULLS LAST, book_id LIMIT 10"""

TOP_PUBLISHERS_SQL = f"""WITH {BOOKS_CTE},
c AS (SELECT publisher_id, count(*) AS books FROM books GROUP BY publisher_id)
SELECT CAST(row_number() OVER (ORDER BY books DESC, publisher_id) AS INTEGER) AS rank,
       pubs.name AS publisher, state, city, books
FROM c JOIN pubs USING (publisher_id) ORDER BY books DESC, publisher_id LIMIT 5"""

BOOKS_PER_AUTHOR_SQL = f"""WITH {BOOKS_CTE}
SELECT s_suppkey AS author_id, s_name AS name, CAST(count(b.book_id) AS BIGINT) AS books
FROM supplier LEFT JOIN books b ON b.author_id = s_suppkey GROUP BY s_suppkey, s_name"""

AUTHORS_OUTSIDE_STATES_SQL = f"""WITH {BOOKS_CTE}
SELECT s_suppkey AS author_id, s_name AS name FROM supplier
WHERE s_suppkey IN (SELECT b.author_id FROM books b JOIN pubs USING (publisher_id)
                    WHERE state IS NOT NULL AND state NOT IN ('AMERICA'))"""

TOP_AUTHOR_SQL = f"""WITH {BOOKS_CTE}
SELECT s_suppkey AS author_id, s_name AS name, count(*) AS books
FROM supplier JOIN books b ON b.author_id = s_suppkey GROUP BY s_suppkey, s_name
ORDER BY books DESC, author_id LIMIT 1"""

AUTHORS_WITHOUT_BOOKS_SQL = f"""WITH {BOOKS_CTE}
SELECT s_suppkey AS author_id, s_name AS name FROM supplier
WHERE s_suppkey NOT IN (SELECT author_id FROM books WHERE author_id IS NOT NULL)"""

EXPORT_PRICIEST_BOOKS_SQL = f"""WITH {BOOKS_CTE},
top AS (SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, book_id) AS INTEGER) AS rank, *
        FROM books ORDER BY price DESC NULLS LAST, book_id LIMIT 10)
SELECT rank, book_id, title, s_name AS author, pubs.name AS publisher, price
FROM top LEFT JOIN supplier ON s_suppkey = top.author_id LEFT JOIN pubs USING (publisher_id) ORDER BY rank"""

EXPORT_TOP_PUBLISHERS_SQL = f"""WITH {BOOKS_CTE},
c AS (SELECT publisher_id, count(*) AS books FROM books GROUP BY publisher_id)
SELECT CAST(row_number() OVER (ORDER BY books DESC, publisher_id) AS INTEGER) AS rank,
       publisher_id, pubs.name AS publisher, books
FROM c JOIN pubs USING (publisher_id) ORDER BY books DESC, publisher_id LIMIT 5"""
