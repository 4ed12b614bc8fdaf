"""Document fingerprints by Order MinHash, which follows edit distance.

Plain MinHash compares sets of k-mers and misses moved text.  Here each k-mer
(k words in a row) carries the number of its occurrence, every pair of slots
selects the k-mers with the smallest hashes, and the pair is hashed in the order
in which the two stand in the text.  Fingerprints agree in a place only if both
texts share the selected k-mers in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.sources.tables import read_table

WORDS_PER_KMER = 2
TUPLES = 64
EMPTY = "-" * 8


def order_minhash(texts: DataFrame, keys: list[str], tuples: int = TUPLES) -> DataFrame:
    """``keys, fingerprint`` of each row of ``texts`` (``keys`` and ``text``).

    If ``texts`` is partitioned by some of ``keys``, no rows move.  The
    fingerprint has 8 hex digits a tuple.  In short texts, slots without k-mers
    borrow one from another slot, so that every tuple has two and keeps their
    order.  The last k - 1 words begin shorter k-mers;
    null texts and texts without words have none at all, and no row.
    """
    words = F.split(F.trim(F.regexp_replace("text", r"[ \t-\r]+", " ")), " ")
    rows = texts.select(*keys, words.alias("words")).where("words[0] <> ''")
    following = [F.slice("words", i + 1, F.size("words")) for i in range(1, WORDS_PER_KMER)]
    rows = rows.select(*keys, F.posexplode(F.arrays_zip("words", *(f.alias(f"next{i}") for i, f in enumerate(following)))).alias("place", "kmer"))
    # the mixed key sorts faster than its columns, which stay for partitioning
    rows = rows.select(*keys, "place", F.xxhash64("kmer").alias("kmer"))
    rows = rows.withColumn("mixed", F.xxhash64(*keys, "kmer"))
    occurrence = F.row_number().over(Window.partitionBy("mixed", *keys, "kmer").orderBy("place"))
    rows = rows.select(*keys, "place", F.xxhash64("kmer", occurrence).alias("hash"))
    slot = F.pmod("hash", F.lit(2 * tuples)).cast("int")
    least = rows.groupBy(*keys, slot.alias("slot")).agg(F.min("hash").alias("hash"), F.min_by("place", "hash").alias("place"))
    kept = least.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("slot", "place", "hash"))).alias("kept"))
    slots = kept.select(*keys, filled_slots(F.col("kept"), 2 * tuples).alias("slots"))
    codes = F.zip_with(F.slice("slots", 1, tuples), F.slice("slots", tuples + 1, tuples), tuple_code)
    return slots.select(*keys, F.concat_ws("", codes).alias("fingerprint"))


def filled_slots(kept: Column, slots: int) -> Column:
    """All slots in order, each with its ``own`` k-mer and the ``next`` other one; an empty slot borrows from the filled one after it."""
    other = lambda i: F.get(kept, (i + 1) % F.size(kept))
    since = lambda k, i: k["slot"] - F.coalesce(F.get(kept, i - 1)["slot"], F.lit(-1))
    runs = F.transform(kept, lambda k, i: F.array_repeat(F.struct(k.alias("own"), other(i).alias("next")), since(k, i)))
    # the slots after the last filled one go round to the first
    rest = slots - 1 - F.element_at(kept, -1)["slot"]
    first = F.struct(F.get(kept, F.lit(0)).alias("own"), other(F.lit(0)).alias("next"))
    return F.concat(F.flatten(runs), F.array_repeat(first, rest))


def tuple_code(a: Column, b: Column) -> Column:
    """8 hex digits for two k-mers in the order of the text; only a lone k-mer of a text is paired with itself."""
    one = a["own"]
    two = F.when(a["own"]["slot"] == b["own"]["slot"], a["next"]).otherwise(b["own"])
    code = F.when(one["place"] <= two["place"], F.xxhash64(one["hash"], two["hash"])).otherwise(F.xxhash64(two["hash"], one["hash"]))
    return F.lower(F.substring(F.lpad(F.hex(code), 16, "0"), 9, 8))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples among those that either fingerprint has; equal fingerprints have 1."""
    codes = lambda x: F.regexp_extract_all(x, F.lit("(.{8})"), F.lit(1))
    used = lambda x, y: ((x != EMPTY) | (y != EMPTY)).cast("int")
    pairs = F.zip_with(codes(a), codes(b), lambda x, y: F.struct(((x == y) & (x != EMPTY)).cast("int").alias("equal"), used(x, y).alias("used")))
    none = F.struct(F.lit(0).alias("equal"), F.lit(0).alias("used"))
    add = lambda at, p: F.struct((at["equal"] + p["equal"]).alias("equal"), (at["used"] + p["used"]).alias("used"))
    share = F.aggregate(pairs, none, add, lambda at: at["equal"] / F.greatest(at["used"], F.lit(1)))
    return F.when(a == b, 1.0).otherwise(share)


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` with a ``range`` of doc_ids each, plus the first row of the next range as ``guest``.

    So the row that follows any document stands in its own range, and no task
    has to see the whole table in order.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    place = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    dealt = docs.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(place))
    heads = dealt.groupBy("range").agg(F.min("doc_id").alias("doc_id")).dropna().orderBy("doc_id").collect()
    # the last range is followed by the first document
    follows = {heads[i]["doc_id"]: heads[i - 1]["range"] for i in range(len(heads))}
    if not follows:
        return dealt.withColumn("guest", F.lit(False))
    before = docs.sparkSession.createDataFrame([*follows.items()], "doc_id bigint not null, range int not null")
    guests = docs.join(F.broadcast(before), "doc_id").withColumn("guest", F.lit(True))
    return dealt.withColumn("guest", F.lit(False)).unionByName(guests)


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy keeps the first half of the text and takes the rest from
    the start of the next document by doc_id (after the last: the first).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts count as empty.  Rows with a null
    doc_id or a repeated one are ordered by text.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # by range, so that each task has one range; by hash some would have several
    rows = in_ranges(docs, parts).repartitionByRange(parts, "range")
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    rows = rows.withColumn("row", F.row_number().over(order)).withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next", F.lit(1), half))
    rows = rows.select("range", "row", "doc_id", "guest", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    version = lambda is_edited, text: F.struct(F.lit(is_edited).alias("is_edited"), text.alias("version"))
    both = F.array(version(False, F.col("text")), version(True, F.when(~F.col("guest"), F.col("edited"))))
    versions = rows.select("range", "row", F.inline(both)).withColumnRenamed("version", "text")
    prints = order_minhash(versions, ["range", "row", "is_edited"])
    of = lambda flag: F.coalesce(F.max(F.when(F.col("is_edited") == flag, F.col("fingerprint"))), F.lit(EMPTY * TUPLES))
    prints = prints.groupBy("range", "row").agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint"))
    facts = rows.select("range", "row", "doc_id", "guest", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    none = F.lit(EMPTY * TUPLES)
    whole = facts.join(prints, ["range", "row"], "left").fillna(EMPTY * TUPLES, ["fingerprint", "edited_fingerprint"])
    whole = whole.withColumn("next", F.coalesce(F.lead("fingerprint").over(Window.partitionBy("range").orderBy("row")), none))
    whole = whole.where("not guest")
    near = lambda other: likeness(F.col("fingerprint"), F.col(other)).alias("near_edited" if other == "edited_fingerprint" else "near_next")
    return whole.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("edited_fingerprint"), near("next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edit_report(read_table(spark, root, "documents"))
