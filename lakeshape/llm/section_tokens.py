"""Token counts by section, from one encoding of the whole document.

Encoding sections one by one would count other tokens than the document has.
Here the document is encoded once, each token's byte span is matched to the
sections' spans, and a token that crosses a boundary goes to the section that
holds its first byte (or its last, if so asked).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeshape.llm.batches import map_rows
from lakeshape.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CROSSING_RULES = ("first_byte", "last_byte")
#: White space too long for the split pattern, which needs stack for each character of a run.
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{1000,}+")


@cache
def load_encoding(path: str):
    """The encoding of a rank file, one that doesn't split texts, and the byte length of each token."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    split, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT_PATTERN, "(?s).+"))
    return split, whole, lengths


def encode_text(split, whole, text: str) -> list[int]:
    """Token ids of a text; long white space is split off where the pattern would.

    The pattern takes a run of white space at once, but leaves its last
    character to a text that follows.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += split.encode_ordinary(text[start : run.start()]) + whole.encode_ordinary(text[run.start() : end])
        start = end
    return ids + split.encode_ordinary(text[start:])


def count_by_span(token_lengths: np.ndarray, section_ends: np.ndarray, crossing: str = "first_byte") -> np.ndarray:
    """Tokens per section, for adjoining tokens and adjoining sections that start at byte 0."""
    ends = np.cumsum(token_lengths)
    byte = ends - token_lengths if crossing == "first_byte" else ends - 1
    return np.bincount(np.searchsorted(section_ends, byte, "right"), minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks_path: str, separator: str = "\n", crossing: str = "first_byte") -> DataFrame:
    """``doc_id, section, n_bytes, n_tokens`` for every section of every text.

    Sections end after each ``separator``, which counts as theirs, and are
    numbered from 0.  The counts of a document add up to its own token count.
    Null and empty texts have one empty section; so has a text that ends with
    the separator, after it.  Repeated rows return each time.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing is one of {CROSSING_RULES}")

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        split, whole, lengths = load_encoding(ranks_path)
        mark = separator.encode()
        for key, text in rows:
            sizes = np.array([len(s) + len(mark) for s in (text or "").encode().split(mark)])
            sizes[-1] -= len(mark)
            ids = np.array(encode_text(split, whole, text or ""), np.int64)
            # an empty last section ends where the text does and so gets no token
            counts = count_by_span(lengths[ids], np.cumsum(sizes), crossing)
            yield from ((key, i, size, n) for i, (size, n) in enumerate(zip(sizes.tolist(), counts.tolist())))

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), work, f"doc_id {key}, section int, n_bytes long, n_tokens long")


def paragraph_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every paragraph (line) of all documents."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return section_tokens(read_table(spark, root, "documents"), path)
