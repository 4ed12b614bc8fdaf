"""How franchises developed over the years, and what games and events did to them.

Titles are the animated films and series that carry a franchise and a valid
release date, each with its latest figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.text import match_key
from lakeshape.plans import refine

#: A hit mobile game came out in 2016; the pandemic began in 2020.
EVENT_YEARS = (2016, 2020)
NEAR_DAYS = 365


def dated_titles(spark: SparkSession, root: str) -> DataFrame:
    """``franchise_id, content_type, release_year, rating, popularity, revenue`` of all titles."""
    figures = ["franchise_id", F.col("year").alias("release_year"), F.col("vote_average").alias("rating"), "popularity"]
    films = refine.films(spark, root).select(F.lit("movie").alias("content_type"), *figures, F.col("revenue").cast("double").alias("revenue"))
    series = refine.tagged_series(spark, root).select(F.lit("tv").alias("content_type"), *figures)
    titles = films.unionByName(series, allowMissingColumns=True)
    return titles.where("franchise_id is not null and release_year is not null")


def yearly_history(titles: DataFrame) -> DataFrame:
    """Number and mean figures of titles per franchise, type and year.

    ``is_peak`` marks the year with the highest mean popularity, the earliest
    on a tie; a year without popularity is never the peak.
    """
    years = titles.groupBy("franchise_id", "content_type", "release_year").agg(
        F.count("*").alias("titles"),
        F.avg("rating").alias("mean_rating"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("revenue").alias("mean_revenue"),
    )
    best_first = Window.partitionBy("franchise_id", "content_type").orderBy(F.desc_nulls_last("mean_popularity"), "release_year")
    is_peak = (F.row_number().over(best_first) == 1) & F.col("mean_popularity").isNotNull()
    return years.withColumn("is_peak", is_peak)


def franchise_history(spark: SparkSession, root: str) -> DataFrame:
    """Releases, rating, popularity and revenue per franchise, type and year."""
    return yearly_history(dated_titles(spark, root))


def compare_periods(titles: DataFrame, events: tuple[int, ...] = EVENT_YEARS, span: int = 3) -> DataFrame:
    """Releases and mean popularity in the ``span`` years before each event
    year and in as many from it on.  A title can count for several events."""
    year = F.col("release_year")
    near = F.filter(F.array(*map(F.lit, events)), lambda event: (year >= event - span) & (year < event + span))
    dated = titles.withColumn("event_year", F.explode(near))
    before = year < F.col("event_year")
    return dated.groupBy("event_year", "franchise_id", "content_type").agg(
        F.count_if(before).alias("releases_before"),
        F.count_if(~before).alias("releases_after"),
        F.avg(F.when(before, F.col("popularity"))).alias("popularity_before"),
        F.avg(F.when(~before, F.col("popularity"))).alias("popularity_after"),
    )


def event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each franchise before and after the two turning points."""
    return compare_periods(dated_titles(spark, root))


def games_nearby(films: DataFrame, games: DataFrame, days: int = NEAR_DAYS) -> DataFrame:
    """``films`` with ``games``: how many games of their franchise came out at
    most ``days`` before or after them.

    Both have ``franchise_id`` and ``release``.  Games are counted by day
    first, so the window sees at most one row per calendar day and franchise.
    """
    keys = ["franchise_id", "release"]
    days_seen = films.select(*keys, F.lit(0).alias("n")).unionByName(games.select(*keys, F.lit(1).alias("n")))
    per_day = days_seen.groupBy(*keys).agg(F.sum("n").alias("n"))
    around = Window.partitionBy("franchise_id").orderBy(F.unix_date("release")).rangeBetween(-days, days)
    return films.join(per_day.select(*keys, F.sum("n").over(around).alias("games")), keys)


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over the rows that have both, to six decimals; NULL if either is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = (F.when(both, F.col(c).cast("double")) for c in (x, y))
    return F.round(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)), 6)


def release_correlation(films: DataFrame, games: DataFrame) -> DataFrame:
    """Correlation between games nearby and the popularity and revenue of
    films, per franchise and over all (``franchise_id`` NULL)."""
    return games_nearby(films, games).rollup("franchise_id").agg(
        F.count("*").alias("films"),
        F.sum("games").alias("linked_games"),
        correlation("games", "popularity").alias("popularity_correlation"),
        correlation("games", "revenue").alias("revenue_correlation"),
    )


def game_film_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Whether films released close to games of their franchise do better."""
    films = refine.films(spark, root).where("franchise_id is not null and release is not null")
    games = refine.games(spark, root).select(
        refine.franchise_id_of(match_key(F.col("game"))).alias("franchise_id"), F.col("release_date").alias("release")
    )
    return release_correlation(films.select("franchise_id", "release", "popularity", "revenue"), games.where("franchise_id is not null"))
