"""SentencePiece encoding against the library itself."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from lakeshape.llm import piece_prefixes
from lakeshape.sources.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "  two  spaces ", "tab\t x\n\n y", "▁a▁", "<s> </s> <0x41>", "\0 nul\0", "é é 日本 🙂", "\x1c \x85 \xa0x", "ab" * 3000, " " * 70_000 + "a"]


def test_encodes_and_decodes_as_the_library():
    library, encoder, draw = SentencePieceProcessor(model_file=MODEL), piece_prefixes.load_encoder(MODEL), random.Random(4)
    letters = ["".join(draw.choice("abcthe in'’é10!ß\n  ==--▁日ом🙂") for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    joined = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 8))) for _ in range(6000)]
    for text in [t or "" for t in ODD] + letters + joined:
        ids = library.encode(text)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids)


def test_bytes_that_are_not_text_decode_as_in_the_library():
    library, encoder = SentencePieceProcessor(model_file=MODEL), piece_prefixes.load_encoder(MODEL)
    for ids in ([3 + 0xE6, 3 + 0x97], [3 + 0xE6, 3 + 0x97, 5000], [5000, 3 + 0xFF, 3 + 0x41], [3 + 0x20, 5000], [1, 5000, 2]):
        assert encoder.decode(ids) == library.decode(ids)


def test_round_trip_of_all_documents(spark, root):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    found = piece_prefixes.document_pieces(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_tables_with_odd_rows(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(None, "no id", "extra")]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, ids string")
    back = piece_prefixes.decode_pieces(piece_prefixes.encode_pieces(docs, MODEL), MODEL)
    key = lambda row: (str(row[0]), row[1])
    plain = [(r.doc_id, (r.text or "").replace("▁", " ")) for r in docs.collect()]
    assert sorted(map(tuple, back.collect()), key=key) == sorted(plain, key=key)
    assert piece_prefixes.piece_digests(docs.limit(0), MODEL).collect() == []


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as model_format

    with open(MODEL, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    other = tmp_path / "other.model"
    other.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        piece_prefixes.PrefixEncoder(str(other))
