"""Removal of passages that an earlier document already has, word for word.

Every document is cut into blocks of 25 words.  A passage of 50 words always
holds a whole block, wherever it starts, so a rolling window over the other
documents must meet that block.  Such anchors show where documents may share
text.  From there the match is extended: all 50-word windows around an anchor
are compared by 64-bit hashes, and runs of shared windows are the repeats.

Hashes travel in packed columns, one range of hashes per group, about six
bytes a word.  Of equal hashes in one batch only the smallest document's
travel; the others are settled on the spot.  So common passages don't pile up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape.llm.batches import map_rows
from lakeshape.sources.tables import read_table

WINDOW = 50
#: Windows hashed before they are sorted and sent.
BATCH_WINDOWS = 1_000_000
PACKED = "bucket int, keys binary, docs binary, spots binary, more binary"
#: Stands for a null doc_id, whose row neither gives nor loses passages.
NO_ID = -(1 << 63)
SPANS = "doc_id bigint, first int, last int"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def rolling(values: np.ndarray, size: int, join=_mixed) -> np.ndarray:
    """``join`` over every run of ``size`` values, by doubling."""
    whole, covered, power, span = None, 0, values, 1
    while True:
        if size & span:
            if whole is None:
                whole, covered = power, span
            else:
                n = min(len(whole), len(power) - covered)
                whole, covered = join(whole[:n], power[covered : covered + n]), covered + span
        if covered == size:
            return whole
        power = join(power[:-span], power[span:])
        span *= 2


def _word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().split()), np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """The bytes of all values by significance, which compresses better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _runs(docs: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of adjoining spots: document, first and last."""
    order = np.lexsort((spots, docs))
    docs, spots = docs[order], spots[order]
    new = np.r_[True, (docs[1:] != docs[:-1]) | (spots[1:] > spots[:-1] + 1)] if len(docs) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return docs[starts], spots[starts], spots[np.r_[starts[1:], len(docs)] - 1] if len(docs) else spots


def _compared(keys, docs, anchored, smaller: bool):
    """Sort order, and by sorted row: is it shared as asked for, has it the key's smallest document."""
    order = np.lexsort((docs, keys))
    k, d = keys[order], docs[order]
    starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    sizes = np.diff(np.r_[starts, len(k)])
    least = np.repeat(d[starts], sizes)
    if smaller:
        return order, d > least, d == least, None
    known = np.repeat(np.maximum.reduceat(anchored[order], starts), sizes)
    return order, np.repeat(d[starts + sizes - 1] != d[starts], sizes), d == least, known


def _send(windows: Iterator[tuple], groups: int, smaller: bool) -> Iterator[tuple]:
    """Pack windows (document, keys, spots, groups' hashes, anchors) for their groups."""

    def packed(held: list[tuple]) -> Iterator[tuple]:
        docs = np.repeat(np.array([h[0] for h in held], np.int64), [len(h[1]) for h in held])
        keys, spots, places, anchored = (np.concatenate([h[i] for h in held]) for i in range(1, 5))
        order, shared, least, known = _compared(keys, docs, anchored, smaller)
        found = order[shared]
        if found.size:
            run = _runs(docs[found], spots[found])
            yield -1 - int(run[0][0]) % groups, None, _planes(run[0]), _planes(run[1]), _planes(run[2])
        rows = order[least]
        bucket = ((places[rows] >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        by = np.lexsort((rows, bucket))
        rows, bucket = rows[by], bucket[by]
        flags = np.zeros(0, np.uint8) if smaller else np.asarray(known[least][by], np.uint8)
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            sent = keys[rows[a:b]] if smaller else keys[rows[a:b]].astype(np.uint32)
            yield int(bucket[a]), _planes(sent), _planes(docs[rows[a:b]]), _planes(spots[rows[a:b]]), np.packbits(flags[a:b]).tobytes()

    held, size = [], 0
    for window in windows:
        held.append(window)
        size += len(window[1])
        if size >= BATCH_WINDOWS:
            yield from packed(held)
            held, size = [], 0
    if held:
        yield from packed(held)


def _settle(frame: pd.DataFrame, smaller: bool) -> pd.DataFrame:
    """Runs of shared windows within one range of hashes."""
    if frame["bucket"].iloc[0] < 0:
        runs = [np.concatenate([_values(x, kind) for x in frame[name]]) for name, kind in (("docs", np.int64), ("spots", np.int32), ("more", np.int32))]
        return pd.DataFrame(dict(zip(("doc_id", "first", "last"), runs)))
    keys = [_values(x, np.uint64 if smaller else np.uint32) for x in frame["keys"]]
    docs = np.concatenate([_values(x, np.int64) for x in frame["docs"]])
    spots = np.concatenate([_values(x, np.int32) for x in frame["spots"]])
    anchored = np.zeros(0) if smaller else np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(frame["more"], keys)])
    order, shared, _, known = _compared(np.concatenate(keys), docs, anchored, smaller)
    found = order[shared if smaller else shared & (known > 0)]
    return pd.DataFrame(dict(zip(("doc_id", "first", "last"), _runs(docs[found], spots[found]))))


def _anchor_windows(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    """All half-size windows of each text; those at multiples of the size are the blocks."""
    block = window // 2
    for key, text, *_ in rows:
        words = _word_hashes(text) if key != NO_ID else ()
        if len(words) >= window:
            grams = rolling(words, block)
            spots = np.arange(len(grams), dtype=np.int32)
            yield key, grams, spots, grams, spots % block == 0


def _full_windows(rows: Iterator[tuple], window: int) -> Iterator[tuple]:
    """The full windows around each text's anchors, grouped by their smallest half-size window."""
    block = window // 2
    for key, text, spans, *_ in rows:
        words = _word_hashes(text)
        change = np.zeros(len(words) + 2, np.int64)
        for span in spans:
            change[max(0, span["first"] - (window - block))] += 1
            change[span["last"] + 1] -= 1
        wanted = np.flatnonzero(np.cumsum(change)[: len(words) - window + 1] > 0).astype(np.int32)
        if wanted.size:
            places = rolling(rolling(words, block), window - block + 1, np.minimum)
            # spread the smallest hashes over the whole range again
            yield key, rolling(words, window)[wanted], wanted, _mixed(places, places)[wanted], np.zeros(len(wanted), bool)


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, spans``: where windows start that a document with a smaller doc_id also has.

    ``texts`` holds ``doc_id bigint, text`` without nulls, partitioned by doc_id;
    rows with ``NO_ID`` take no part.  Further columns are read along, so that
    all uses of ``texts`` share one shuffle.
    """
    groups = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spans(packed: DataFrame, smaller: bool) -> DataFrame:
        found = packed.groupBy("bucket").applyInPandas(lambda frame: _settle(frame, smaller), SPANS)
        return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    anchors = map_rows(texts, lambda rows: _send(_anchor_windows(rows, window), groups, False), PACKED)
    near = texts.join(spans(anchors, False).hint("shuffle_hash"), "doc_id").select("doc_id", "text", "spans", *texts.columns[2:])
    return spans(map_rows(near, lambda rows: _send(_full_windows(rows, window), groups, True), PACKED), True)


def _kept(words: list[bytes], spans: list | None, window: int) -> list[bytes]:
    """The words outside all windows that start within the spans."""
    if not spans:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[min(span["last"] + window, len(words))] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def _with_spans(docs: DataFrame, window: int, others: list[str] | None = None) -> DataFrame:
    """``doc_id, text, spans``, and the columns ``others`` as the struct ``others``."""
    others = [F.struct(*others).alias("others")] if others else []
    # without nulls no use of the table needs a filter of its own, so all share one shuffle of the texts
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text"), *others)
    texts = texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    found = repeated_spans(texts, window)
    rows = texts.join(found.hint("shuffle_hash"), "doc_id", "left")
    return rows.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "text", "spans", *texts.columns[2:])


def removal_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document.

    A word is removed if a run of ``window`` words around it also starts in a
    document with a smaller doc_id.  Runs are judged on the input.  Words are
    split at ASCII white space; the digest is that of the kept words joined by
    single spaces.  Null texts have no words, and rows with a null doc_id keep
    all of theirs.  A doc_id must stand for one text; repeated rows are fine.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, spans in rows:
            words = text.encode().split()
            kept = _kept(words, spans, window)
            yield key, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

    return map_rows(_with_spans(docs, window), work, "doc_id bigint, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages removed; untouched texts keep their white space."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    schema = StructType().add("doc_id", "long").add("text", "string")
    if others:
        schema.add("others", StructType([docs.schema[name] for name in others]))

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, spans, *rest in rows:
            yield key, b" ".join(_kept(text.encode().split(), spans, window)).decode() if spans else text, *rest

    cleaned = map_rows(_with_spans(docs, window, others), work, schema)
    return cleaned.select(*(F.col("others")[name].alias(name) if name in others else name for name in docs.columns))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as repeats of 50 words or more."""
    return removal_report(read_table(spark, root, "documents"))
