"""Dashboard measures over the refined films of one franchise.

Every measure is computed at its own grain - one row per film for film
measures, one row per game for game counts - and only then joined, so a
film linked to several games is never weighted by its game count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.refine import (
    FRANCHISE_RULES,
    films,
    franchise_label,
    game_dimension_frames,
    games,
    guarded_difference,
)
from lakeshape.sources.tables import read_table


def _label(franchise_id: int) -> str | None:
    return next((franchise_label(kw) for fid, kw in FRANCHISE_RULES if fid == franchise_id), None)


def franchise_films(spark: SparkSession, root: str, franchise_id: int) -> DataFrame:
    return films(spark, root).where(F.col("franchise_id") == franchise_id)


def films_and_games(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Films and the game dimension built from the same film rows, so the
    film subplan is planned once and its exchanges are reused."""
    f = films(spark, root)
    g = game_dimension_frames(games(spark, root), read_table(spark, root, "title_links"), f)
    return f, g


def franchise_title_count(spark: SparkSession, root: str, franchise_id: int = 1) -> DataFrame:
    """Distinct films tagged with the franchise (emitted with 0 when none)."""
    f = franchise_films(spark, root, franchise_id)
    return f.agg(F.count_distinct("id").cast("bigint").alias("titles")).select(
        F.lit(franchise_id).cast("int").alias("franchise_id"), F.lit(_label(franchise_id)).alias("franchise"), "titles"
    )


def popularity_by_year(spark: SparkSession, root: str, franchise_id: int = 1) -> DataFrame:
    """Films and mean popularity per release year of one franchise."""
    f = franchise_films(spark, root, franchise_id).where(F.col("year").isNotNull())
    return f.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("films"), F.avg("popularity").alias("mean_popularity")
    )


def profit_by_title(spark: SparkSession, root: str, franchise_id: int = 1) -> DataFrame:
    """Films and mean known profit per normalised title of one franchise."""
    f = franchise_films(spark, root, franchise_id).withColumn(
        "profit", guarded_difference(F.col("revenue"), F.col("budget"))
    )
    return f.groupBy(F.col("norm_title").alias("title")).agg(
        F.count(F.lit(1)).cast("bigint").alias("films"), F.avg(F.col("profit").cast("double")).alias("mean_profit")
    )


def revenue_by_franchise(spark: SparkSession, root: str) -> DataFrame:
    """Films and mean revenue (zeros count) per franchise."""
    f = films(spark, root).where(F.col("franchise_id").isNotNull())
    return f.groupBy("franchise_id", "franchise").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"), F.avg(F.col("revenue").cast("double")).alias("mean_revenue")
    )


def popularity_by_related_game(spark: SparkSession, root: str, franchise_id: int = 1) -> DataFrame:
    """Per game linked to a film of the franchise: linked films and their
    mean popularity, each film once."""
    all_films, dim = films_and_games(spark, root)
    f = all_films.where(F.col("franchise_id") == franchise_id).select(F.col("id").alias("film_id"), "popularity")
    g = dim.where(F.col("film_id").isNotNull()).select("game_title", "film_id").distinct()
    return g.join(f, on="film_id", how="inner").groupBy("game_title").agg(
        F.count_distinct("film_id").cast("bigint").alias("films"), F.avg("popularity").alias("mean_popularity")
    )


def revenue_vs_releases(spark: SparkSession, root: str, franchise_id: int = 1) -> DataFrame:
    """Per year: mean film revenue of the franchise beside the number of
    distinct linked games released that year."""
    all_films, dim = films_and_games(spark, root)
    f = all_films.where(F.col("franchise_id") == franchise_id)
    film_side = f.where(F.col("year").isNotNull()).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue")
    )
    g = dim.join(f.select(F.col("id").alias("film_id")), on="film_id", how="left_semi")
    game_side = g.groupBy(F.year("game_release_date").cast("int").alias("year")).agg(
        F.count_distinct("game_title").cast("bigint").alias("games")
    ).where(F.col("year").isNotNull())
    return film_side.join(game_side, on="year", how="full").select(
        "year", "mean_revenue", F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games")
    )
