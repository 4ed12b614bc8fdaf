"""Birth-name statistics and a seeded synthetic population drawn from them.

``name_counts`` holds births per (name, sex, year); rows equal in those
three columns are copies and count once.  A NULL total adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.ranking import top_k, top_n_per_group
from lakeshape.session import scratch_path
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_json_partitioned

NAME_SCHEMA = "name string, sex string, year int, total int"


def name_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "name_counts").dropDuplicates(["name", "sex", "year"])


def top_names_in_year(spark: SparkSession, root: str, year: int = 1999, k: int = 15) -> DataFrame:
    """The k most frequent (name, sex) rows of one year; sexes not summed."""
    rows = name_rows(spark, root).where(F.col("year") == year)
    order = [F.col("total").desc_nulls_last(), F.col("name"), F.col("sex")]
    return top_k(rows, order, k).select("rank", "name", "sex", "total")


def top_names_per_decade(spark: SparkSession, root: str, start: int = 1950, end: int = 2025, n: int = 3) -> DataFrame:
    """The n most used names per decade, summed over sexes and years."""
    rows = name_rows(spark, root).where(F.col("year").between(start, end))
    per = rows.groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "name").agg(
        F.sum("total").cast("bigint").alias("total")
    )
    ranked = top_n_per_group(per, ["decade"], [F.col("total").desc_nulls_last(), F.col("name")], n)
    return ranked.select("decade", "rank", "name", "total")


def names_by_year_and_sex(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names recorded per year and sex, latest year first."""
    return (
        name_rows(spark, root)
        .groupBy("year", "sex")
        .agg(F.count_distinct("name").cast("bigint").alias("names"))
        .orderBy(F.col("year").desc(), F.col("sex"))
    )


def peak_name_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Per sex, the (name, year) row with the highest total; ties go to the
    earliest year, then the name."""
    rows = name_rows(spark, root).where(F.col("total").isNotNull())
    ranked = top_n_per_group(rows, ["sex"], [F.col("total").desc(), F.col("year"), F.col("name")], 1)
    return ranked.select("sex", "name", "year", "total")


def records_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Number of (name, sex) rows for each of the k earliest years."""
    counts = name_rows(spark, root).groupBy("year").agg(F.count(F.lit(1)).alias("records"))
    return top_k(counts, [F.col("year").asc()], k, rank_col=None).select("year", "records")


def publish_names(spark: SparkSession, src: str) -> DataFrame:
    """Name counts read with a declared schema, names upper-cased (full
    Unicode mapping, accents kept), every row kept."""
    df = spark.read.schema(NAME_SCHEMA).parquet(src)
    return df.select(F.upper("name").alias("name"), "sex", "year", F.col("total").cast("int").alias("total"))


def publish_names_json(spark: SparkSession, root: str) -> DataFrame:
    """Rows published by :func:`write_names_json`."""
    return publish_names(spark, f"{root.rstrip('/')}/name_counts.parquet")


def write_names_json(spark: SparkSession, root: str, dst: str) -> None:
    """Publish the name counts as JSON folders by sex, then year."""
    write_json_partitioned(publish_names_json(spark, root), dst, ["sex", "year"])


# ---------------------------------------------------------------- people

# Country codes and school levels of the synthetic population.
COUNTRIES = ["AO", "AR", "BR", "CL", "CO", "CV", "ES", "MX", "MZ", "PE", "PT", "US", "UY"]
EDUCATION = ["school", "college", "university"]

# Generations by inclusive birth-year range.
GENERATIONS = [
    (1944, 1964, "Baby Boomers"),
    (1965, 1979, "Geração X"),
    (1980, 1994, "Millennials"),
    (1995, 2015, "Geração Z"),
]


def name_pool(spark: SparkSession, root: str, size: int = 3000) -> DataFrame:
    """The ``size`` names with the largest summed total (ties by name),
    numbered 0..P-1.  Bounded by ``size`` rows."""
    sums = name_rows(spark, root).groupBy("name").agg(F.sum("total").alias("t"))
    pool = top_k(sums, [F.col("t").desc_nulls_last(), F.col("name")], size)
    return pool.select((F.col("rank") - 1).cast("long").alias("pool_idx"), "name")


def _draw(key: Column, seed: int, column: str, modulus: int | Column) -> Column:
    """Uniform integer in [0, modulus) from a seeded hash of the row key and
    the column name, so columns are drawn independently and reproducibly."""
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(column)), modulus if isinstance(modulus, Column) else F.lit(modulus))


def pick(labels: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), (index + 1).cast("int"))


def generate_people_table(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 40) -> DataFrame:
    """Seeded population of ``n`` people: name drawn uniformly from the pool,
    birth year uniform over 1945..2010, country and education uniform.

    The table is written once to the shared checkpoint folder and read back,
    so every later use (and any recomputation after an executor loss) sees
    the same rows.
    """
    pool = name_pool(spark, root)
    pool_size = pool.count()  # one scalar, at most 3,000
    ids = spark.range(1, n + 1).withColumnRenamed("id", "person_id")
    key = F.col("person_id")
    people = ids.select(
        "person_id",
        _draw(key, seed, "name", max(pool_size, 1)).alias("pool_idx"),
        pick(EDUCATION, _draw(key, seed, "education", len(EDUCATION))).alias("education"),
        pick(COUNTRIES, _draw(key, seed, "country", len(COUNTRIES))).alias("country"),
        (F.lit(1945) + _draw(key, seed, "birth_year", 2010 - 1945 + 1)).cast("int").alias("birth_year"),
    )
    # the pool holds at most 3,000 names: a proven bound for the broadcast
    people = people.join(F.broadcast(pool), on="pool_idx", how="inner").select(
        "person_id", "name", "education", "country", "birth_year"
    )
    path = scratch_path(spark, "people")
    people.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def generate_people(spark: SparkSession, root: str) -> DataFrame:
    """The synthetic population (one million people, seed 40)."""
    return generate_people_table(spark, root)


def born_since_df(people: DataFrame, year: int = 2000) -> DataFrame:
    return people.where(F.col("birth_year") >= year).select("person_id", "name", "birth_year")


def born_since_sql(people: DataFrame, year: int = 2000) -> DataFrame:
    """The same filter through SQL over a temporary view."""
    people.createOrReplaceTempView("people")
    return people.sparkSession.sql(
        f"SELECT person_id, name, birth_year FROM people WHERE birth_year >= {int(year)}"
    )


def born_since(spark: SparkSession, root: str) -> DataFrame:
    """People born in 2000 or later."""
    return born_since_df(generate_people(spark, root))


def cohort_size_df(people: DataFrame, lo: int = 1980, hi: int = 1994) -> DataFrame:
    n = people.agg(F.count_if(F.col("birth_year").between(lo, hi)).cast("bigint").alias("people"))
    return n.select("people", F.format_number(F.col("people"), 0).alias("people_text"))


def cohort_size_sql(people: DataFrame, lo: int = 1980, hi: int = 1994) -> DataFrame:
    people.createOrReplaceTempView("people")
    return people.sparkSession.sql(
        f"SELECT CAST(count_if(birth_year BETWEEN {int(lo)} AND {int(hi)}) AS BIGINT) AS people, "
        f"format_number(count_if(birth_year BETWEEN {int(lo)} AND {int(hi)}), 0) AS people_text FROM people"
    )


def cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """People born 1980..1994, also as formatted text."""
    return cohort_size_df(generate_people(spark, root))


def generation_of(year: Column) -> Column:
    out = None
    for lo, hi, label in GENERATIONS:
        cond = year.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def population_by_generation_df(people: DataFrame) -> DataFrame:
    counts = people.groupBy("country", generation_of(F.col("birth_year")).alias("generation")).agg(
        F.count(F.lit(1)).cast("bigint").alias("people")
    )
    return counts.select(
        "country", "generation", "people", F.format_number(F.col("people"), 0).alias("people_text")
    ).orderBy("country", "generation")


def population_by_generation(spark: SparkSession, root: str) -> DataFrame:
    """People per country and generation, with the count formatted."""
    return population_by_generation_df(generate_people(spark, root))


# ------------------------------------------------------------ DuckDB statements

NAME_ROWS_CTE = "nr AS (SELECT DISTINCT ON (name, sex, year) * FROM name_counts)"

TOP_NAMES_IN_YEAR_SQL = f"""WITH {NAME_ROWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, name, sex) AS INTEGER) AS rank, name, sex, total
FROM nr WHERE year = 1999 ORDER BY total DESC NULLS LAST, name, sex LIMIT 15"""

TOP_NAMES_PER_DECADE_SQL = f"""WITH {NAME_ROWS_CTE},
p AS (SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, name, CAST(sum(total) AS BIGINT) AS total
      FROM nr WHERE year BETWEEN 1950 AND 2025 GROUP BY 1, 2),
r AS (SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY total DESC NULLS LAST, name) AS INTEGER) AS rank, name, total FROM p)
SELECT * FROM r WHERE rank <= 3"""

NAMES_BY_YEAR_AND_SEX_SQL = f"""WITH {NAME_ROWS_CTE}
SELECT year, sex, count(DISTINCT name) AS names FROM nr GROUP BY year, sex"""

PEAK_NAME_BY_SEX_SQL = f"""WITH {NAME_ROWS_CTE}
SELECT sex, name, year, total FROM (
  SELECT *, row_number() OVER (PARTITION BY sex ORDER BY total DESC, year, name) AS rn FROM nr WHERE total IS NOT NULL
) WHERE rn = 1"""

RECORDS_BY_YEAR_SQL = f"""WITH {NAME_ROWS_CTE}
SELECT year, count(*) AS records FROM nr GROUP BY year ORDER BY year LIMIT 10"""

PUBLISH_NAMES_JSON_SQL = "SELECT upper(name) AS name, sex, year, CAST(total AS INTEGER) AS total FROM name_counts"
