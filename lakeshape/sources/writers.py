"""Sinks of the lake: Parquet, JSON, CSV exports and text reports.

Every writer is idempotent for the same input: it replaces what it owns
(a whole table, or only the partitions it writes) and never appends blindly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replace a Parquet table."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bring the rows of each output partition together, in as many tasks as
    their size needs: adaptive execution splits a large partition (one day
    holding a third of the rows) and joins small ones."""
    return df.hint("rebalance", *[F.col(c) for c in by])


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], compression: str = "snappy") -> None:
    """Parquet partitioned by ``by``; only the partitions present in ``df``
    are replaced (dynamic partition overwrite), other days are kept."""
    (
        clustered(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*by)
        .parquet(path)
    )


def write_json_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """JSON lines partitioned by ``by`` (for example sex, then year)."""
    (
        clustered(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .json(path)
    )


def stamp_name(prefix: str, at: _dt.datetime | None = None, ext: str = "") -> str:
    """``<prefix>_<yyyyMMdd_HHmmss><ext>``; the time is an argument so reruns
    can be made reproducible."""
    at = at or _dt.datetime.now()
    return f"{prefix}_{at.strftime('%Y%m%d_%H%M%S')}{ext}"


def export_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    order: Sequence[Column] | None = None,
    single_file: bool = False,
    skip_empty: bool = True,
) -> bool:
    """Delimited export with a header.  Returns False (and writes nothing)
    for an empty result when ``skip_empty``.

    ``single_file`` is meant for bounded results such as top-k lists; large
    exports are written as ordered range-partitioned parts.  The writer's
    default trimming of values is switched off so text is exported exactly.
    """
    if skip_empty and df.isEmpty():
        return False
    out = df
    if order:
        out = out.orderBy(*order)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True


def write_text_report(df: DataFrame, path: str, line: Column, order: Sequence[Column]) -> None:
    """One formatted line per row, in ``order`` (range-partitioned parts,
    read in file-name order)."""
    df.orderBy(*order).select(line.alias("value")).write.mode("overwrite").text(path)


def write_json_arrays(
    df: DataFrame, path: str, chunk_cols: Sequence[str], folder: Column, helper_cols: Sequence[str] = ()
) -> DataFrame:
    """One JSON-array text file per chunk under ``path/<folder>/``.

    Each chunk is folded into one text row (``to_json(collect_list(struct))``),
    a group bounded by the chunk size, and written as one file by
    partitioning the text output on the chunk columns.  Records keep every
    column except ``helper_cols`` (numbering helpers).  Returns the chunk
    manifest (chunk columns, record count, bytes).
    """
    record_cols = [c for c in df.columns if c not in helper_cols]
    chunks = (
        df.withColumn("__folder", folder)
        .groupBy("__folder", *chunk_cols)
        .agg(
            F.to_json(F.collect_list(F.struct(*record_cols)), {"ignoreNullFields": "false"}).alias("value"),
            F.count(F.lit(1)).cast("int").alias("record_count"),
        )
    )
    (
        chunks.select("__folder", *chunk_cols, "value")
        .repartition("__folder", *chunk_cols)
        .write.mode("overwrite")
        .partitionBy("__folder", *chunk_cols)
        .text(path)
    )
    return chunks.select(*chunk_cols, "record_count", F.octet_length("value").alias("bytes"))
