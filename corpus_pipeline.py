"""From raw documents to packed training sequences.

Each stage reads what the one before kept.  A stage takes
``(spark, docs, root)`` and returns documents with the columns it was given,
except for the last, which returns pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.packing import pack_documents
from lakeshape.llm.quality_grades import good_documents
from lakeshape.llm.repeated_passages import without_repeats
from lakeshape.llm.simhash_groups import one_of_each_group
from lakeshape.session import materialize, scratch_path
from lakeshape.sources.tables import read_table

#: Stand-in ids start here, beyond those of ordinary documents.
LATE = 1 << 62


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic and poor documents."""
    return good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id if any has one."""
    return one_of_each_group(docs, shingle=3, max_distance=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; lengths follow.

    Different documents with the same id or none count as later than all others.
    """
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    shared, rows = F.col("doc_id").isNull(), docs
    if not repeated.isEmpty():
        rows = docs.join(repeated.withColumn("is_shared", F.lit(True)), "doc_id", "left")
        shared = shared | F.col("is_shared").isNotNull()
    late = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(LATE - 1)).bitwiseOR(F.lit(LATE))
    rows = rows.select(F.when(shared, late).otherwise(F.col("doc_id")).alias("doc_id"), "text", F.struct(*docs.drop("text").columns).alias("given"))
    cleaned = without_repeats(rows).select("text", "given.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
