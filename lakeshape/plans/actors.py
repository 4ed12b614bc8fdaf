"""Actor box-office reports over comma-separated actor files.

The files quote names that contain commas (doubling quotes inside), pad
numbers with spaces and write ``n/a`` for unknown counts.  Input order - the
tie-break of every "first" below - is ascending (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import parse_decimal_text, parse_int_text
from lakeshape.functions.text import count_plain_vowels
from lakeshape.operators.ranking import arg_max, dense_number
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_parquet, write_text_report

ACTOR_FIELDS = ["actor", "total_gross", "movies", "average", "top_movie", "gross"]

# a comma followed by an even number of quotes up to the end of the line
# lies outside any quoted field
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """Trim spaces; a field enclosed in double quotes loses them and each
    doubled quote inside becomes one; the result is trimmed again."""
    t = F.trim(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    stripped = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.trim(F.when(quoted, stripped).otherwise(t))


def split_csv_line(line: Column) -> Column:
    """Split on commas outside double quotes (empty trailing fields kept)."""
    return F.split(line, _SPLIT_OUTSIDE_QUOTES, -1)


def parse_actor_rows(lines: DataFrame) -> DataFrame:
    """Typed actor rows from (file_name, line_no, line); line 1 is a header."""
    fields = lines.where(F.col("line_no") > 1).select("file_name", "line_no", split_csv_line(F.col("line")).alias("f"))
    texts = {name: unquote(F.try_element_at(F.col("f"), F.lit(i + 1))) for i, name in enumerate(ACTOR_FIELDS)}
    return fields.select(
        "file_name",
        "line_no",
        texts["actor"].alias("actor"),
        parse_decimal_text(texts["total_gross"]).alias("total_gross"),
        parse_int_text(texts["movies"]).alias("movies"),
        parse_decimal_text(texts["average"]).alias("average"),
        texts["top_movie"].alias("top_movie"),
        parse_decimal_text(texts["gross"]).alias("gross"),
    )


def parse_actor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse the quoted, padded actor files into typed rows."""
    return parse_actor_rows(read_table(spark, root, "actor_lines"))


NUMBER_FIELDS = ["total_gross", "movies", "average", "gross"]
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_cells(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, column_name, value`` of every number cell below the headers."""
    fields = lines.where(F.col("line_no") > 1).select("file_name", "line_no", split_csv_line(F.col("line")).alias("f"))
    cell = lambda name: F.struct(
        F.lit(name).alias("column_name"),
        unquote(F.try_element_at(F.col("f"), F.lit(ACTOR_FIELDS.index(name) + 1))).alias("value"),
    )
    return fields.select("file_name", "line_no", F.inline(F.array(*map(cell, NUMBER_FIELDS))))


def load_actors(spark: SparkSession, root: str) -> DataFrame:
    """The number cells that hold no number (null: the line has no such field),
    so that what the typed table leaves null is on record."""
    return number_cells(read_table(spark, root, "actor_lines")).where(~F.coalesce(F.col("value").rlike(_NUMBER), F.lit(False)))


def write_actors(spark: SparkSession, root: str, dst: str) -> None:
    """Write the typed actor table, and the rejected cells beside it.

    A fraction in ``movies`` is cut to its integer part.
    """
    lines = read_table(spark, root, "actor_lines")
    number = F.when(F.col("value").rlike(_NUMBER), F.col("value").try_cast("decimal(38,6)"))
    numbers = number_cells(lines).groupBy("file_name", "line_no").pivot("column_name", NUMBER_FIELDS).agg(F.first(number))
    texts = parse_actor_rows(lines).select("file_name", "line_no", "actor", "top_movie")
    typed = texts.join(numbers, ["file_name", "line_no"]).withColumn("movies", F.col("movies").cast("bigint"))
    write_parquet(typed, f"{dst.rstrip('/')}/actors")
    write_parquet(load_actors(spark, root), f"{dst.rstrip('/')}/actor_rejects")


def input_order() -> list:
    return [F.col("file_name").asc(), F.col("line_no").asc()]


def busiest_actor(spark: SparkSession, root: str) -> DataFrame:
    """The actor row with the most films (earliest row wins a tie)."""
    rows = parse_actor_lines(spark, root).where(F.col("movies").isNotNull())
    return arg_max(rows, [F.col("movies").desc(), *input_order()]).select("actor", "movies")


def mean_top_gross(spark: SparkSession, root: str) -> DataFrame:
    """Mean gross of the number-one films over actor rows (0 when none)."""
    rows = parse_actor_lines(spark, root)
    mean = F.avg(F.col("gross").cast("decimal(38,10)"))
    return rows.agg(F.coalesce(F.round(mean, 2).cast("double"), F.lit(0.0)).alias("mean_gross"))


def best_average_actor(spark: SparkSession, root: str) -> DataFrame:
    """The actor row with the highest average gross per film."""
    rows = parse_actor_lines(spark, root).where(F.col("average").isNotNull())
    return arg_max(rows, [F.col("average").desc(), *input_order()]).select("actor", "average")


def top_film_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each film is an actor's number-one film."""
    rows = parse_actor_lines(spark, root).where(F.col("top_movie").isNotNull())
    return rows.groupBy("top_movie").agg(F.count(F.lit(1)).alias("actors")).orderBy(
        F.col("actors").desc(), F.col("top_movie")
    )


def gross_text(c: Column) -> Column:
    """Exactly two decimals, half-up; '' for NULL."""
    return F.coalesce(F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string"), F.lit(""))


def actors_by_gross(spark: SparkSession, root: str) -> DataFrame:
    """All actor rows ranked by total gross (ties in input order) with their
    report line.  Positions come from a range-partitioned numbering, not a
    single-partition window."""
    rows = parse_actor_lines(spark, root).select("file_name", "line_no", "actor", "total_gross")
    numbered = dense_number(rows, [F.col("total_gross").desc_nulls_last(), *input_order()], "position")
    return numbered.select(
        "position",
        "actor",
        "total_gross",
        F.concat(F.coalesce(F.col("actor"), F.lit("")), F.lit(" - "), gross_text(F.col("total_gross"))).alias("line"),
    )


def write_actors_report(spark: SparkSession, root: str, path: str) -> None:
    """Write the report lines as text, in position order."""
    ranked = actors_by_gross(spark, root)
    write_text_report(ranked, path, F.col("line"), [F.col("position")])


def actor_name_vowels(spark: SparkSession, root: str) -> DataFrame:
    """Plain (unaccented) vowels in each actor name."""
    rows = parse_actor_lines(spark, root)
    return rows.select("file_name", "line_no", "actor", count_plain_vowels(F.col("actor")).alias("vowels"))
