"""A film catalogue kept up to date from newly arrived harvests.

API responses are read as a file stream.  Each run works out the films of the
harvests it has not seen yet and merges them into the stored film table.  The
table is written as a new version per run, built from the version before, so
a run that is cut short or repeated leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.harvest import SEARCH_FEED, harvest_records, promote_movies
from lakeshape.plans.refine import ingest_date_of

DETAILS = ["title", "original_title", "release_date", "popularity", "vote_average", "vote_count", "budget", "revenue"]


def film_sightings(responses: DataFrame) -> DataFrame:
    """Per film: its latest row, first and last ingest date, number of harvests."""
    films = promote_movies(harvest_records(responses))
    seen = films.withColumn("seen", ingest_date_of(films))
    # compared field by field: date, run, then the listing before the search
    latest = F.struct("seen", "run_id", (F.col("feed") != SEARCH_FEED).alias("listed"), *DETAILS)
    return seen.groupBy("id").agg(
        F.max(latest).alias("latest"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        F.count_distinct("run_id").alias("harvests"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings of different harvests as one row per film."""
    return sightings.groupBy("id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("harvests").alias("harvests"),
    )


def run_films(spark: SparkSession, src: str, table: str, checkpoint: str) -> None:
    """Merge all newly arrived harvests into the film table under ``table``.

    A harvest that arrives again is ignored.  Every harvest must arrive
    whole.  Older versions of the table stay until their owner removes them.
    """

    def merge_run(batch: DataFrame, number: int) -> None:
        runs, films = f"{table}/runs", f"{table}/films"
        new = batch.select("run_id").distinct()
        if number:
            known = spark.read.parquet(runs).where(F.col("version") < number)
            new = new.join(known, "run_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{runs}/version={number}")
        new = spark.read.parquet(f"{runs}/version={number}")
        sightings = film_sightings(batch.join(new, "run_id", "left_semi"))
        if number:
            sightings = merge_sightings(sightings.unionByName(spark.read.parquet(f"{films}/version={number - 1}")))
        sightings.write.mode("overwrite").parquet(f"{films}/version={number}")

    stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
    query = stream.writeStream.foreachBatch(merge_run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_films(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the film table."""
    versions = spark.read.parquet(f"{table}/films")
    last = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(last), "version").select("id", *[f"latest.{c}" for c in DETAILS], "first_seen", "last_seen", "harvests")
