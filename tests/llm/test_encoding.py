"""Encodings equal the tokenizer's own, whatever is shared, cut or odd; token files give back what went in."""

from __future__ import annotations

import random
import struct
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trestle.llm.chunked_encoding import ChunkStore, digest_encodings, document_encodings, encode_documents
from trestle.llm.encoder import ColumnEncoder, TextEncoder, tokenizer_file
from trestle.llm.token_files import document_token_files, pack, read_token_files, unpack, write_token_files

# Texts made up for the test: white space, accents, added tokens and repeats.
ODD = [
    "", "   a  b   c ", "\n\n b\n  c", " <|endoftext|> x  <|endoftext|>y", "á ́b  İ Σ'S ' s", " ", "a  ", "\t a",
    "the same words again and again " * 400, "x" * 5000, None,
]
SCHEMA = "doc_id long, text string, n_chars int"


def reference(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_join_exactly(name):
    encoder = TextEncoder(tokenizer_file(name), remembered=200)
    store = ChunkStore(encoder, remembered=50)
    pick = random.Random(5)
    shared = ["".join(pick.choice("ab  \n'sé1,.T") for _ in range(900)) for _ in range(4)]
    texts = [pick.choice(["", "x", " y ", "é"]) + "".join(pick.choices(shared, k=3)) for _ in range(60)]
    texts += [t for t in ODD if t is not None]
    for _ in range(2):
        assert store.encode([t.encode() for t in texts]) == encoder.encode_whole(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_columns_encode_as_whole_texts(name):
    # Words made up for the test: letters of several scripts, marks, contractions and white space of every kind.
    encoder = ColumnEncoder(tokenizer_file(name), remembered=300, longest=12)
    pick = random.Random(3)
    letters = ["ab", "É", "straße", "×", "ª", "жук", "e\u0301", "\u00ad", "ქარ", "かな", "“", "12", *map(chr, range(0xC0, 0x500, 7))]
    marks = ["", ",", "'s", "'S", "'ll", ".\nAb", "3", "\t", "\xa0", "\x1c", "\u2003", "\u3000", "\x85", " ", "  ", " \n ", "\n\n"]
    words = [pick.choice(letters) + pick.choice(letters) + pick.choice(marks) for _ in range(9000)]
    texts = [pick.choice(["", " "]).join(words[i : i + 9]) for i in range(0, 3000, 9)]
    texts += [" ".join(words[i : i + 50]) + pick.choice(marks) for i in range(3000, 9000, 50)] + ODD + ["", None]
    want = [c.ids for c in reference(name).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for start, stop in [(0, 200), (100, len(texts)), (0, len(texts)), (5, 5), (len(texts) - 2, len(texts))]:
        assert encoder.encode(pa.array(texts)[start:stop]).to_pylist() == want[start:stop]
    assert len(encoder.pieces) == len(encoder.ids) == len(encoder.met_again)


def test_words_are_known_again_whatever_follows_them(monkeypatch):
    encoder = ColumnEncoder(tokenizer_file("byte_bpe_50k.json"))
    encoder.encode(pa.array(["so zyxwvut éàçñ, жук."]))
    seen = []
    monkeypatch.setattr(encoder.encoder, "encode_whole", lambda texts, old=encoder.encoder.encode_whole: seen.extend(texts) or old(texts))
    encoder.encode(pa.array(["so, zyxwvut. éàçñ жук, zyxwvut"]))
    assert seen == []


def test_digests_and_decoding(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD)] + [(0, "", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    tokenizer, definition = reference("word_bpe_49k.json"), tokenizer_file("word_bpe_49k.json")
    want = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, digest_encodings(docs, definition).collect()))) == sorted(map(str, want))
    got = encode_documents(docs, definition).collect()
    assert sorted(sha256(r.ids).hexdigest() for r in got) == sorted(w[2] for w in want)
    assert digest_encodings(docs.limit(0), definition).count() == 0


def test_stored_documents_encode_as_a_whole(spark, sf0001):
    tokenizer = reference("word_bpe_49k.json")
    want = {
        r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    }
    assert {r.doc_id: r.n_tokens for r in document_encodings(spark, sf0001).collect()} == want


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
def test_segments_round_trip(size):
    pick = np.random.default_rng(size)
    for top in (1, 2, 1000, 50_000, 2**32):
        values = pick.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
        values[pick.random(size) < 0.05] = 2**32 - 1
        assert np.array_equal(unpack(pack(values)), values)


def test_token_files_keep_order_and_ids(spark, scratch):
    rows = [(i * 7 % 31, t, 0) for i, t in enumerate(ODD)] + [(None, "no id", 0), (3, "", 0)]
    definition, tokenizer = tokenizer_file("byte_bpe_50k.json"), reference("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/tokens", definition, end_id=2)
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    coded = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in rows]
    assert sorted(r.ids for r in got) == sorted(struct.pack(f"<{len(c)}I", *c) for c in coded)


def test_token_files_of_stored_documents(spark, sf0001):
    tokenizer = reference("byte_bpe_50k.json")
    start = 0
    want = []
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, document_token_files(spark, sf0001).collect())) == want


def test_no_documents_no_tokens(spark, scratch):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
