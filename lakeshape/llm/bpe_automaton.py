"""Byte-level BPE encoding and decoding with a tokenization automaton.

A state stands for the last token read and an arc for the token that follows.
The automaton starts with one state per byte and all arcs between them.  Each
merge ``u v -> uv``, in rank order, applies one gadget: the state of u loses
its arc v, every state with an arc u gains an arc uv, and that arc leads to a
copy of the state of v.  The paths that remain are exactly the BPE encodings,
so each word has one path.

The table of gadgets defines all arcs.  An arc is read off it when first needed
and then kept in the transition table.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakeshape.llm.batches import map_rows
from lakeshape.sources.tables import read_table

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
EDGE_SPACE = regex.compile(r"^\p{White_Space}|\p{White_Space}$|\p{White_Space} | \p{White_Space}")
#: Entries kept in each table of encoded words and of transitions; a full table starts anew.
CACHED = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizationAutomaton:
    """Encoder and decoder for the vocabulary file of a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte, vocab = byte_characters(), spec["model"]["vocab"]
        self.labels = {i: bytes(as_byte[c] for c in token) for token, i in vocab.items()}
        self.ids = {label: i for i, label in self.labels.items()}
        self.longest = max(map(len, self.ids))
        self.parts: dict[int, tuple[int, int]] = {}
        self.formed = dict.fromkeys(self.labels, -1)
        self.gadgets: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            u, v = pair.split(" ") if isinstance(pair, str) else pair
            joined = vocab[u + v]
            self.gadgets[vocab[u], vocab[v]] = rank
            if joined not in self.parts:
                self.parts[joined], self.formed[joined] = (vocab[u], vocab[v]), rank
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, str] = {}
        self.text_labels = {str(i): label for i, label in self.labels.items()}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``."""
        key = (state, token)
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= CACHED:
                self.arcs.clear()
            known = self.arcs[key] = self._resolve(state, token)
        return known

    def _resolve(self, state: int, token: int) -> bool:
        """Follow the gadgets back from the newest; only merges before rank ``until`` count."""
        formed, until = self.formed, len(self.gadgets)
        while True:
            if self.gadgets.get((state, token), until) < until:
                return False
            made_state, made_token = formed[state], formed[token]
            if made_state < 0 and made_token < 0:
                return True
            if made_token > made_state:
                token, until = self.parts[token][0], min(until, made_token + 1)
            else:
                state, until = self.parts[state][1], made_state

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``, longest tokens tried first."""
        ids, size, path, ends, dead = self.ids, len(word), [], [0], set()
        limit = self.longest
        while (start := ends[-1]) < size:
            stop = min(start + limit, size)
            while stop > start:
                token = ids.get(word[start:stop])
                if token is not None and stop not in dead and (not path or self.has_arc(path[-1], token)):
                    break
                stop -= 1
            if stop > start:
                path.append(token)
                ends.append(stop)
                limit = self.longest
            else:
                dead.add(start)
                ends.pop()
                limit = start - ends[-1] - 1
                path.pop()
        return path

    def _joined(self, piece: str) -> str:
        """Comma-joined ids of a piece of text whose words don't reach beyond it."""
        known = self.words.get(piece)
        if known is None:
            known = ",".join(str(i) for word in WORDS.findall(piece) for i in self.encode_word(word.encode()))
            if len(self.words) >= CACHED:
                self.words.clear()
            self.words[piece] = known
        return known

    def encode_joined(self, text: str) -> str:
        """Ids of a whole text in decimal, joined by commas."""
        out: list[str] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(str(self.special[part]))
            elif part and EDGE_SPACE.search(part):
                out += map(self._joined, WORDS.findall(part))
            elif part:
                # a single space between other characters opens a new word
                out += map(self._joined, part.replace(" ", "\0 ").split("\0") if "\0" not in part else WORDS.findall(part))
        return ",".join(out)

    def encode(self, text: str) -> list[int]:
        joined = self.encode_joined(text)
        return [int(i) for i in joined.split(",")] if joined else []

    def decode(self, ids: list[int]) -> str:
        """Emit the labels of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def decode_joined(self, joined: str) -> str:
        return b"".join(map(self.text_labels.__getitem__, joined.split(","))).decode("utf-8", "replace") if joined else ""


@cache
def load_automaton(path: str) -> TokenizationAutomaton:
    """One automaton per process and file."""
    return TokenizationAutomaton(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` (array<int>) for each row; a null text counts as empty."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = load_automaton(path)
        return ((key, automaton.encode(text or "")) for key, text in rows)

    key = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), work, f"`{id_col}` {key}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, text`` for each row of token ids; null ids count as none."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = load_automaton(path)
        return ((key, automaton.decode(ids or [])) for key, ids in rows)

    key = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded.select(id_col, ids_col), work, f"`{id_col}` {key}, text string")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode each text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    Digests are lowercase hex: of the decimal ids joined by commas, and of the
    decoded text in UTF-8.  A null text counts as empty.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = load_automaton(path)
        for key, text in rows:
            joined = automaton.encode_joined(text or "")
            decoded = automaton.decode_joined(joined)
            yield key, joined.count(",") + bool(joined), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", "long")
    for name in ("ids_sha256", "decoded_sha256"):
        schema.add(StructField(name, StringType()))
    return map_rows(docs.select("doc_id", "text"), work, schema)


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents' encodings and decodings."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(read_table(spark, root, "documents"), path)
