"""Connected components of a link table, computed by joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has the columns ``a`` and ``b`` (any order, repeats and loops
    allowed; rows with a null are ignored).  Returns ``node, root`` for each
    node that has a link to another node.

    Alternates two rewrites until nothing changes: every node hands its
    larger neighbours over to the smallest node it sees, then every node hands
    over its smaller neighbours and itself.  Both keep the components and the
    number of links never grows, so a few passes end with one star a component.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(smaller.unionByName(least.withColumnRenamed("m", "b")).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    """Count and order-free checksum of the link table."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
