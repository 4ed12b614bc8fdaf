"""Compressing vectors to a few code numbers each (product quantisation).

Components become integers and vectors are cut into equal parts.  Each part
position has a codebook, and a part is stored as the number of its nearest entry.

Integers repeat a lot, so distances aren't worked out part by part.  For each
dimension, a dictionary holds the distinct integers of a batch, and a table
their squared differences to all codebook entries.  The distances of a part are
then looked up by dictionary code and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.session import materialize
from lakeshape.sources.tables import read_table

#: Rows whose distances are looked up at once.
ROWS_AT_ONCE = 4_096
LARGEST_LONG = 2**63 - 1


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector isn't null and holds only finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def integer_vectors(vectors: DataFrame, scale: int, dims: int, vector_col: str) -> DataFrame:
    """Replace each component x by ``floor(scale * x)``, held within the range whose squared distances fit in a long."""
    bound = float(isqrt(LARGEST_LONG // max(dims, 1)) // 2)
    return vectors.withColumn(
        vector_col,
        F.transform(vector_col, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(bound)), F.lit(-bound)))),
    )


def nearest_entries(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance of every part, ties to the lower number.

    ``rows`` is (rows, dimensions); ``codebooks`` is (parts, entries, part length).
    """
    parts, entries, length = codebooks.shape
    codes, errors = np.empty((len(rows), parts), np.int64), np.empty((len(rows), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(rows), entries), np.int64)
        for at in range(length):
            values, places = np.unique(rows[:, part * length + at], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, at]) ** 2
            distance += table[places]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = np.take_along_axis(distance, codes[:, part, None], axis=1)[:, 0]
    return codes, errors


def _blocks(batches: Iterator[pa.RecordBatch], column: int, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def refine_codebooks(whole: DataFrame, codebooks: np.ndarray, vector_col: str) -> np.ndarray:
    """Move each entry to the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, length = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, length), np.int64)
        for _, rows in _blocks(batches, 0, parts * length):
            codes = (nearest_entries(rows, codebooks)[0] + np.arange(parts) * entries).ravel()
            counts += np.bincount(codes, minlength=len(counts))
            np.add.at(sums, codes, rows.reshape(-1, length))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    found = whole.select(vector_col).mapInArrow(totals, "entry bigint, n bigint, sums array<bigint>")
    wide = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(length)]
    moved = codebooks.reshape(-1, length).copy()
    # one row for each codebook entry at most
    for entry, n, *sums in found.groupBy("entry").agg(F.sum("n"), *wide).collect():
        moved[entry] = [int(s) // n for s in sums]
    return moved.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that read them.

    Returns the rows of ``vectors`` with the columns ``codes`` (array<int>, one
    entry number a part) and ``error`` (squared distance to the entries, in
    integers) in place of the vector, and the codebooks as an array of (parts,
    entries, part length).  ``vectors`` keeps its other columns.

    Codebooks start as the parts of the vectors with the smallest ids (null ids
    last, ties by the vector) and are refined over all vectors ``rounds`` times.
    Vectors that are null or hold null or non-finite components are left out, and
    so are those whose length differs from the first one's.  Repeated rows count
    and return each time.  Without any vector there are no rows and no entries.
    """
    usable = usable_vectors(vectors, vector_col)
    first = usable.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector_col)).first()
    dims = first[0] if first else 0
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    whole = materialize(integer_vectors(usable.where(F.size(vector_col) == dims), scale, dims, vector_col))
    start = whole.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    codebooks = np.array([row[1] for row in start], np.int64).reshape(len(start), parts, dims // parts).transpose(1, 0, 2)
    others = [c for c in whole.columns if c != vector_col]
    rest = whole.select(*others, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error"))
    if not dims:
        return rest, codebooks
    for _ in range(rounds):
        codebooks = refine_codebooks(whole, codebooks, vector_col)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _blocks(batches, len(others), dims):
            codes, errors = nearest_entries(rows, codebooks)
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts)
            coded = pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], coded, pa.array(errors.sum(axis=1))], [*others, "codes", "error"])

    return whole.select(*others, vector_col).mapInArrow(assign, rest.schema), codebooks


def restore_vectors(coded: DataFrame, codebooks: np.ndarray, scale: int = 256) -> DataFrame:
    """Replace ``codes`` by the ``embedding`` they stand for, within the rounding of ``scale``."""
    books = F.array(*(F.array(*(F.array(*(F.lit(float(x) / scale) for x in entry)) for entry in book)) for book in codebooks))
    return coded.withColumn("embedding", F.flatten(F.transform("codes", lambda code, part: books[part][code]))).drop("codes")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in hex, with their errors, those of their labels and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = materialize(coded)
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST_LONG)).cast("bigint")
    labels = coded.groupBy(F.col("label").alias("shared")).agg(total.alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("shared"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
