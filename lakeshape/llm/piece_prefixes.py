"""SentencePiece BPE encoding and decoding with a table of prefixes.

SentencePiece merges whichever neighbours form the best-scored piece, so a piece
is known by its text alone.  Every prefix of a text has exactly one last token:
the vocabulary entry that ends there and may follow the last token of the prefix
before it.  An Aho-Corasick automaton lists the entries that end at each place.
A pair may stand together if merging both tokens from their characters never
joins characters across their border.  The ids are then read from the table,
last token first.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from math import inf

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from lakeshape.llm.batches import map_rows
from lakeshape.sources.tables import read_table

SPACE = "▁"
#: A piece that goes on after a run of letters.
BEYOND_WORD = regex.compile(r"\p{L}\P{L}")
#: Entries kept in each table of encoded words and of compared pairs; a full table starts anew.
CACHED = 400_000

# one replacement character for each byte that isn't UTF-8
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PrefixEncoder:
    """Encoder and decoder for a SentencePiece BPE model file.

    The model must keep texts as they are but for a space put in front, and
    encode unknown characters as bytes; others are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        kinds, rules = model_format.ModelProto.SentencePiece, model.normalizer_spec
        ordinary = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (
            model.trainer_spec.model_type != model_format.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback
            or model.trainer_spec.treat_whitespace_as_suffix
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(p.type not in ordinary for p in model.pieces)
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback that leaves texts unchanged")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        #: Merges with a smaller rank go first.
        self.ranks = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.labels = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.labels |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.labels |= {i: b"" for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        self.labels |= {i: model.trainer_spec.unk_surface.encode() for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN}
        self.text_labels = {str(i): label for i, label in self.labels.items()}
        self.alphabet = set("".join(self.ids))
        self.automaton = ahocorasick.Automaton()
        for token in self.alphabet.union(self.ids):
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        # if no piece goes on after a run of letters, texts are encoded word by word
        words = r"[^\p{L}]*\p{L}+|[^\p{L}]+" if "\n" in self.alphabet else r"\n|[^\p{L}\n]*\p{L}+|[^\p{L}\n]+"
        self.chunks = regex.compile("(?s).+" if any(map(BEYOND_WORD.search, self.ids)) else words)
        self.merges: dict[str, list[tuple[float, str, str]] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, str] = {}
        self.older_words: dict[str, str] = {}

    def history(self, token: str) -> list[tuple[float, str, str]] | None:
        """The merges that build ``token`` alone: rank, then first and last symbol after it.

        None if its characters don't end up as one token.
        """
        if token not in self.merges:
            symbols, steps = list(token), []
            while len(symbols) > 1:
                rank, at = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if rank == inf:
                    break
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
                steps.append((rank, symbols[0], symbols[-1]))
            self.merges[token] = steps if len(symbols) == 1 else None
        return self.merges[token]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``; an empty ``left`` is the start of the text."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Merge both tokens side by side, best rank first and leftmost of equals."""
        first, second = self.history(left) if left else [], self.history(right)
        if first is None or second is None:
            return False
        if not left:
            return True
        a, b, i, j = left[-1], right[0], 0, 0
        while True:
            across = self.ranks.get(a + b, inf)
            in_left = first[i][0] if i < len(first) else inf
            in_right = second[j][0] if j < len(second) else inf
            if min(across, in_left, in_right) == inf:
                return True
            if in_left <= min(across, in_right):
                a, i = first[i][2], i + 1
            elif across <= in_right:
                return False
            else:
                b, j = second[j][1], j + 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text whose tokens don't reach beyond it."""
        # last[n] is the last token of the first n characters
        last = ["", *("" if c in self.alphabet else c for c in word)]
        for end, token in self.automaton.iter(word):
            if not last[end + 1] and self.compatible(last[end + 1 - len(token)], token):
                last[end + 1] = token
        ids, end = [], len(word)
        while end:
            token = last[end]
            known = self.ids.get(token)
            ids += [self.byte_ids[b] for b in reversed(token.encode())] if known is None else [known]
            end -= len(token)
        return ids[::-1]

    def _joined(self, word: str) -> str:
        known = self.words.get(word)
        if known is None:
            known = self.older_words.get(word) or ",".join(map(str, self.encode_word(word)))
            if len(self.words) >= CACHED:
                self.older_words, self.words = self.words, {}
            self.words[word] = known
        return known

    def encode_joined(self, text: str) -> str:
        """Ids of a whole text in decimal, joined by commas."""
        return ",".join(map(self._joined, self.chunks.findall(SPACE + text.replace(" ", SPACE)))) if text else ""

    def encode(self, text: str) -> list[int]:
        joined = self.encode_joined(text)
        return [int(i) for i in joined.split(",")] if joined else []

    def decode_joined(self, joined: str) -> str:
        """The text of comma-joined ids, without the space put in front when encoding."""
        if not joined:
            return ""
        labels = list(map(self.text_labels.__getitem__, joined.split(",")))
        if int(joined.partition(",")[0]) not in self.byte_ids.values():
            labels[0] = labels[0].removeprefix(b" ")
        return b"".join(labels).decode("utf-8", "each_byte")

    def decode(self, ids: list[int]) -> str:
        return self.decode_joined(",".join(map(str, ids)))


@cache
def load_encoder(path: str) -> PrefixEncoder:
    """One encoder per process and file."""
    return PrefixEncoder(path)


def encode_pieces(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` (array<int>) for each row, repeated ones included; a null text counts as empty."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(path)
        return ((key, encoder.encode(text or "")) for key, text in rows)

    schema = StructType([docs.schema[id_col]]).add("ids", ArrayType(IntegerType()))
    return map_rows(docs.select(id_col, text_col), work, schema)


def decode_pieces(encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, text`` for each row of token ids; null ids count as none."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(path)
        return ((key, encoder.decode(ids or [])) for key, ids in rows)

    schema = StructType([encoded.schema[id_col]]).add("text", "string")
    return map_rows(encoded.select(id_col, ids_col), work, schema)


def piece_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode each text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    Digests are lowercase hex: of the decimal ids joined by commas, and of the
    decoded text in UTF-8.  A null text counts as empty, a repeated row gives a
    repeated result, and other columns are ignored.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(path)
        for key, text in rows:
            joined = encoder.encode_joined(text or "")
            decoded = encoder.decode_joined(joined)
            yield key, joined.count(",") + bool(joined), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    schema = StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return map_rows(docs.select("doc_id", "text"), work, schema)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents' SentencePiece encodings and decodings."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read_table(spark, root, "documents"), path)
