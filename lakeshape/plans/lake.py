"""The whole lake in one application: Raw -> Trusted -> Refined -> dashboard.

Each zone is written to storage and the next zone reads it back, so the
stages are as decoupled as separate scheduled jobs while sharing one
SparkSession.  Paths are arguments; the registered entry points put the lake
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans import catalog, harvest, refine
from lakeshape.plans.sales_report import feed_glob
from lakeshape.session import scratch_path
from lakeshape.sources.catalog import register_external_table
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_parquet, write_partitioned
from lakeshape.streaming.films import read_films, run_films


def lake_paths(lake_root: str) -> dict[str, str]:
    base = lake_root.rstrip("/")
    return {
        "raw_catalog": f"{base}/raw/local/lines",
        "raw_api": f"{base}/raw",
        "trusted_catalog": f"{base}/trusted/local/movies",
        "trusted_series": f"{base}/trusted/local/series",
        "trusted_api": f"{base}/trusted/filmapi",
        "refined": f"{base}/refined",
    }


def promote_landed(lines: DataFrame, records: DataFrame, paths: dict[str, str]) -> None:
    """Build every trusted table from landed catalogue lines and API records."""
    for kind, target in (("movies", "trusted_catalog"), ("series", "trusted_series")):
        rows = catalog.parse_catalog_rows(lines.where(F.col("kind") == kind))
        catalog.write_trusted_catalog(catalog.promote_catalog_rows(rows), paths[target])
    harvest.write_trusted_records(records, paths["trusted_api"])


def build_lake(spark: SparkSession, root: str, lake_root: str, day: str = "2024-05-25") -> dict[str, str]:
    """Land raw files and API records, promote them to trusted tables,
    refine the film star and return the path of every table written."""
    paths = lake_paths(lake_root)
    # Raw zone
    lines = catalog.land_catalog(spark, root, paths["raw_catalog"])
    records = harvest.land_harvest(spark, root, paths["raw_api"])
    released = harvest.land_release_dates(spark, root, paths["raw_api"], day)
    # Trusted zone, from the landed files
    promote_landed(lines, records, paths)
    # Refined zone, from the trusted tables as stored
    api_movies = spark.read.parquet(f"{paths['trusted_api']}/api_movies")
    csv_films = spark.read.parquet(paths["trusted_catalog"])
    latest = refine.latest_films(api_movies)
    fact = refine.film_fact_frames(latest, csv_films)
    write_partitioned(fact, f"{paths['refined']}/film_fact", ["release_date"])
    games = refine.game_dimension_frames(released, read_table(spark, root, "title_links"), latest)
    write_parquet(games, f"{paths['refined']}/game_dim")
    stored_fact = spark.read.parquet(f"{paths['refined']}/film_fact")
    franchise = stored_fact.where(F.col("franchise_id").isNotNull()).select(
        "film_no", "film_id", "title", "franchise_id", refine.franchise_name_of(F.col("franchise_id")).alias("franchise")
    )
    write_parquet(franchise, f"{paths['refined']}/franchise_dim")
    write_parquet(refine.date_dimension(stored_fact.select("release_date")), f"{paths['refined']}/time_dim")
    return paths


def rebuild_trusted_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Land both sources, rebuild all trusted tables from the landed files
    alone, and count landed and animated records per dataset and ingest date.

    Repeated records count each time; the trusted tables keep one.
    """
    paths = lake_paths(scratch_path(spark, "lake"))
    lines = catalog.land_catalog(spark, root, paths["raw_catalog"])
    records = harvest.land_harvest(spark, root, paths["raw_api"])
    promote_landed(lines, records, paths)
    rows = catalog.parse_catalog_rows(lines).select("file_path", "genre")
    kind = F.when(F.col("file_path").startswith(catalog.SERIES_PREFIX), "csv_series").otherwise("csv_movies")
    files = rows.select(
        kind.alias("dataset"),
        catalog.landing_date(F.col("file_path")).alias("ingest_date"),
        catalog.is_animated(F.col("genre")).alias("animated"),
    )
    kind = F.when(F.col("content_type") == "tv", "api_series").otherwise("api_movies")
    api = records.select(kind.alias("dataset"), "ingest_date", F.array_contains("genre_ids", harvest.ANIMATION).alias("animated"))
    return files.unionByName(api).groupBy("dataset", "ingest_date").agg(
        F.count("*").alias("landed"), F.count_if("animated").alias("animated")
    )


def dashboard_measures(spark: SparkSession, refined_root: str) -> DataFrame:
    """Per franchise, from the stored refined tables: titles, mean revenue,
    mean known profit and linked games (each measure at its own grain)."""
    base = refined_root.rstrip("/")
    fact = spark.read.parquet(f"{base}/film_fact").where(F.col("franchise_id").isNotNull())
    film_side = fact.groupBy("franchise_id").agg(
        F.count_distinct("film_no").cast("bigint").alias("titles"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("profit").cast("double")).alias("mean_profit"),
        F.avg("popularity").alias("mean_popularity"),
    )
    games = spark.read.parquet(f"{base}/game_dim").where(F.col("film_id").isNotNull())
    game_side = (
        games.join(fact.select("film_id", "franchise_id"), "film_id", "inner")
        .groupBy("franchise_id")
        .agg(F.count_distinct("game_title").cast("bigint").alias("linked_games"))
    )
    return film_side.join(game_side, "franchise_id", "left").select(
        "franchise_id",
        refine.franchise_name_of(F.col("franchise_id")).alias("franchise"),
        "titles",
        "mean_revenue",
        "mean_profit",
        "mean_popularity",
        F.coalesce(F.col("linked_games"), F.lit(0)).cast("bigint").alias("linked_games"),
    )


def lake_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Run every zone into a fresh lake folder and publish the dashboard
    measures read back from the refined zone."""
    paths = build_lake(spark, root, scratch_path(spark, "lake"))
    return dashboard_measures(spark, paths["refined"])


def incremental_film_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Current film catalogue built by incremental runs over the API responses."""
    table = scratch_path(spark, "films")
    run_films(spark, feed_glob(root, "api_responses"), table, scratch_path(spark, "films-progress"))
    return read_films(spark, table)


def register_lake(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Register the trusted and refined folders as external tables and list
    them with their row counts."""
    tables = [
        ("trusted", "catalog_movies", paths["trusted_catalog"], False),
        ("trusted", "catalog_series", paths["trusted_series"], False),
        ("trusted", "api_movies", f"{paths['trusted_api']}/api_movies", True),
        ("trusted", "api_series", f"{paths['trusted_api']}/api_series", True),
        ("refined", "film_fact", f"{paths['refined']}/film_fact", True),
        ("refined", "game_dim", f"{paths['refined']}/game_dim", False),
        ("refined", "franchise_dim", f"{paths['refined']}/franchise_dim", False),
        ("refined", "time_dim", f"{paths['refined']}/time_dim", False),
    ]
    listing = []
    for db, name, path, partitioned in tables:
        t = register_external_table(spark, db, name, path, "parquet", partitioned)
        listing.append(
            t.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(db).alias("database"), F.lit(name).alias("table"), "rows"
            )
        )
    return reduce(DataFrame.unionByName, listing)


def register_lake_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake and register its trusted and refined tables for SQL."""
    paths = build_lake(spark, root, scratch_path(spark, "lake"))
    return register_lake(spark, paths)
