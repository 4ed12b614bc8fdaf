"""Packing tokenized documents into sequences of one fixed length.

Documents are cut into full sequences and one rest.  The rests are packed by
shortest-pack-first over the histogram of their lengths: lengths go from the
longest down, each into the packs with the most room.  Packs with the same
contents are one pattern with a count, so the work depends on the sequence
length and not on the number of documents.  Documents then meet their place in
a pattern by their rank among the rests of equal length.
"""

from __future__ import annotations

import heapq
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.batches import map_rows
from lakeshape.llm.bpe_automaton import byte_characters
from lakeshape.session import materialize
from lakeshape.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_ID = 2
#: Encoded chunks kept per process; a full table starts anew.
CACHED = 600_000
CLOSING = ".,;:!?"
LAST_PLAIN_LETTER = "\u00ff"


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins text across it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # the model reads bytes as printable characters
        shown = {b: c for c, b in byte_characters().items()}
        self.as_bytes = {i: "".join(shown[b] for b in chr(i).encode()) for i in range(128, ord(LAST_PLAIN_LETTER) + 1)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        new = {c for c in chunks if c not in known}
        if new:
            if len(known) + len(new) > CACHED:
                known.clear()
                new = set(chunks)
            self._learn(new)
        return b"".join(map(known.__getitem__, chunks))

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks; those that differ in case or closing marks share the work."""
        known, others = self.known, []
        for chunk in chunks:
            word = chunk.rstrip(CLOSING)
            # for these letters, normalization is lower-casing and no split falls within the word
            if word.isalpha() and max(word) <= LAST_PLAIN_LETTER:
                known[chunk] = self._word(word.lower()) + self._marks(chunk[len(word) :])
            else:
                others.append(chunk)
        for chunk, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[chunk] = pack_ids(found.ids)

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = pack_ids([t.id for t in self.model.tokenize(word.translate(self.as_bytes))])
        return found

    def _marks(self, marks: str) -> bytes:
        found = self.known.get(marks)
        if found is None:
            found = self.known[marks] = pack_ids(self.tokenizer.encode(marks, add_special_tokens=False).ids)
        return found


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def load_encoder(path: str) -> ChunkEncoder:
    """One encoder per process and file."""
    return ChunkEncoder(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of each tokenized document: ``doc_id, start, length, ids_crc32, doc_tokens``.

    Every document ends with ``END_ID``, so null and empty texts have one
    token.  All pieces but the last have ``length`` tokens.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, end = load_encoder(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for key, text in rows:
            ids = encoder.encode(text or "") + end
            for start in range(0, len(ids), 4 * length):
                piece = ids[start : start + 4 * length]
                yield key, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), work, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns ``(packs, ((piece length, pieces), ...))`` that hold the whole histogram.

    Goes from the longest length to the shortest and fills the packs with the
    most room first, as many of one length as fit.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # minus the room, a tie-breaker, count, contents
    made = 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if packs and -packs[0][0] >= size:
                room, _, count, held = heapq.heappop(packs)
                room = -room
            else:
                room, count, held = length, -(-left // (length // size)), ()
            fit = min(room // size, -(-left // count))
            full = min(count, left // fit)
            if full < count:
                made += 1
                heapq.heappush(packs, (-room, made, count - full, held)) if held else None
            made += 1
            heapq.heappush(packs, (size * fit - room, made, full, (*held, (size, fit))))
            left -= full * fit
    return [(count, held) for _, _, count, held in sorted(packs, key=lambda p: p[1])]


def slots_by_length(patterns: list[tuple[int, tuple[tuple[int, int], ...]]]) -> dict[int, np.ndarray]:
    """For each piece length the slots in order of rank.

    Columns: first rank, first sequence, offset of the first piece, pieces per sequence.
    """
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for count, held in patterns:
        offset = 0
        for size, pieces in held:
            slots.setdefault(size, []).append((ranks.get(size, 0), sequence, offset, pieces))
            ranks[size] = ranks.get(size, 0) + count * pieces
            offset += size * pieces
        sequence += count
    return {size: np.array(rows, np.int64) for size, rows in slots.items()}


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    ``pieces`` needs ``doc_id, start, length``.  Offsets within a sequence
    run from 0 without gaps.
    """
    # ranks within a length are counted in strands, so a common length spreads over many tasks
    strands = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("strand", F.pmod(F.xxhash64("doc_id", "start"), F.lit(strands)))
    sizes = pieces.groupBy("length", "strand").count()
    counts = {size: n for size, n in sizes.groupBy("length").agg(F.sum("count")).collect()}
    slots = slots_by_length(pack_histogram(counts, length))
    before = Window.partitionBy("length").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "strand", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "strand").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "strand"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier", "strand")

    @F.pandas_udf("sequence_id long, offset long")
    def place(size, rank):
        import pandas as pd

        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        for value in np.unique(sizes):
            at, own = np.flatnonzero(sizes == value), slots[value]
            slot = own[np.searchsorted(own[:, 0], ranks[at], "right") - 1]
            step = ranks[at] - slot[:, 0]
            sequence[at] = slot[:, 1] + step // slot[:, 3]
            offset[at] = slot[:, 2] + step % slot[:, 3] * value
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("place", place("length", "rank")).select("*", "place.*").drop("place", "rank")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece.

    Null texts count as empty; repeated rows are packed as often as they
    occur.  Other columns of ``docs`` are ignored.
    """
    pieces = pack_pieces(materialize(cut_documents(docs, tokenizer_path, length)), length)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
