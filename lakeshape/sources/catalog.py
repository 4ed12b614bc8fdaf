"""Catalog registration: databases, typed tables and external tables over
lake folders, so SQL users can query the zones by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def release_name(spark: SparkSession, table: str, location: str) -> None:
    """Free ``table`` for data at ``location``.

    An external table elsewhere is only unregistered, its files stay.  A
    managed table would lose its data, so it is refused.
    """
    if not spark.catalog.tableExists(table):
        return
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if facts.get("Type") != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    plain = lambda path: "/" + re.sub(r"^file:/*", "", path).strip("/")
    if plain(facts.get("Location", "")) != plain(location):
        spark.sql(f"DROP TABLE {table}")


def insert_select(spark: SparkSession, df: DataFrame, table: str, ddl: str, location: str) -> None:
    """Create a typed Parquet table at ``location`` (if absent) and fill it
    from ``df`` by column name, replacing its previous content."""
    release_name(spark, table, location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
    target_cols = [f.name for f in spark.table(table).schema.fields]
    types = {f.name: f.dataType for f in spark.table(table).schema.fields}
    df.select(*[F.col(c).cast(types[c]) for c in target_cols]).write.insertInto(table, overwrite=True)


def register_external_table(
    spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet", partitioned: bool = False
) -> DataFrame:
    """Create the database and an external table over existing files; for a
    partitioned folder the partitions are recovered from the layout."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    release_name(spark, f"{database}.{name}", path)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)
    if partitioned:
        try:
            spark.catalog.recoverPartitions(f"{database}.{name}")
        except Exception as exc:  # the in-memory catalog infers partitions from the folder layout
            if "not supported" not in str(exc).lower() and "NOT_SUPPORTED" not in str(exc):
                raise
    return spark.table(f"{database}.{name}")
