"""Tokenizer-based operators against the tokenizer libraries themselves."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshape.llm import bpe_automaton, packing, section_tokens
from lakeshape.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "  two  spaces ", "tab\t x\n\n y", "a <|endoftext|> b", "\0 nul\0", "don't we'll", "é e\u0301 日本 🙂", "\x1c \x85 \xa0x", "ab" * 3000, "Σας ΣΑΣ İ"]


def plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def odd_documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id bigint, text string, length string")


def random_texts(count):
    draw = random.Random(5)
    return ["".join(draw.choice("abcthe in'’é10!ß\n ") for _ in range(draw.randint(1, 50))) for _ in range(count)]


def test_automaton_encodes_and_decodes_as_the_library():
    automaton, tokenizer = bpe_automaton.load_automaton(BYTE_BPE), plain("byte_bpe_50k.json")
    for text in [t or "" for t in ODD] + random_texts(3000):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert automaton.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False) == text
    assert automaton.decode([automaton.ids["é".encode()[:1]]]) == "\ufffd"


def test_round_trip_of_all_documents(spark, root):
    tokenizer = plain("byte_bpe_50k.json")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    for r in bpe_automaton.document_round_trip(spark, root).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_encoded_table_decodes_to_the_texts(spark):
    docs = odd_documents(spark)
    encoded = bpe_automaton.encode_texts(docs, BYTE_BPE)
    back = bpe_automaton.decode_ids(encoded, BYTE_BPE)
    assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert bpe_automaton.round_trip_digests(docs.limit(0), BYTE_BPE).count() == 0


def check_packed(rows, texts, length):
    """Every id in one piece, no gaps within a sequence, digests as the library's ids."""
    tokenizer = plain("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
        assert 0 < at <= length
    return sum(r.length for r in rows) / length / len(sequences)


def test_all_documents_are_packed_with_little_padding(spark, root):
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    assert check_packed(packing.packed_documents(spark, root).collect(), texts, 4096) > 0.98


def test_odd_documents_are_packed(spark):
    docs = odd_documents(spark)
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, 16).collect()
    check_packed(rows, {i: t for i, t in enumerate(ODD)}, 16)
    twice = packing.pack_documents(docs, path, 16).collect()
    assert len({(r.sequence_id, r.offset) for r in twice}) == len(twice) > len(rows)
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_patterns_hold_the_whole_histogram():
    draw = random.Random(3)
    for _ in range(200):
        length = draw.choice([16, 100])
        counts = {draw.randint(1, length): draw.randint(1, 300) for _ in range(draw.randint(0, 40))}
        held = defaultdict(int)
        for packs, contents in packing.pack_histogram(counts, length):
            assert packs > 0 and sum(size * n for size, n in contents) <= length
            for size, n in contents:
                held[size] += packs * n
        assert held == counts


@pytest.mark.parametrize("crossing", section_tokens.CROSSING_RULES)
def test_section_counts_match_token_spans(spark, crossing):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    encoding, *_ = section_tokens.load_encoding(path)
    texts = dict(enumerate([*ODD, *random_texts(200)]))
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id bigint, text string, section int")
    found = defaultdict(dict)
    for r in section_tokens.section_tokens(docs, path, crossing=crossing).collect():
        found[r.doc_id][r.section] = r.n_tokens
    for key, text in texts.items():
        data, at, counts = (text or "").encode(), 0, defaultdict(int)
        for token in encoding.encode_ordinary(text or ""):
            size = len(encoding.decode_single_token_bytes(token))
            byte = at if crossing == "first_byte" else at + size - 1
            counts[data[:byte].count(b"\n")] += 1
            at += size
        assert found[key] == {i: counts[i] for i in range(data.count(b"\n") + 1)}
    assert section_tokens.section_tokens(docs.limit(0), path).count() == 0


def test_unknown_crossing_rule_is_refused(spark):
    with pytest.raises(ValueError):
        section_tokens.section_tokens(odd_documents(spark), "unused", crossing="middle")


def test_very_long_white_space():
    split, whole, lengths = section_tokens.load_encoding(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    for space in (" " * 1500, "\n" * 1500, " \n\u2003\t" * 400, "\n" * 1400 + " ", " " * 1400 + "\n"):
        for text in (space, f"a{space}", f"{space}b", f"a.{space}b {space}'s 1{space}"):
            assert section_tokens.encode_text(split, whole, text) == split.encode_ordinary(text)
    text = f"a{' ' * 2_000_000}b"
    ids = section_tokens.encode_text(split, whole, text)
    assert lengths[ids].sum() == len(text) and split.decode(ids) == text
