"""Encoding, decoding and token files against the tokenizers library."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from effectlab.llm import bpe_stream, token_files

ODD = ["", "  ", "a\x1cb \x1d c", "İstanbul ΑΣ ΣΑΣ", "x<|endoftext|>y <|endo", "é ́a ½ ²3", "don't WE'LL 'Sx", "日本語 😀😀",
       "q" * 3000 + " " + "ab" * 2000, "a \x00 b\x00", "x\n \ny  z\r\n w", " a", "a ", "a<|endoftext|> b"]


@pytest.fixture(scope="module")
def words():
    return bpe_stream.vocabulary(bpe_stream.default_vocabulary())


def test_stream_equals_library(words):
    library = Tokenizer.from_file(bpe_stream.default_vocabulary())
    for text in ODD:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, text[:40]
        assert words.decode(words.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_suffices(words):
    rng = random.Random(0)
    tokens = [t.removesuffix(words.end) for t in words.ids]
    for _ in range(300):
        word = "".join(rng.choice(tokens) for _ in range(rng.randint(1, 80)))
        whole = words.merge([*(words.ids[c] for c in word[:-1]), words.ids[word[-1] + words.end]])
        assert list(words.stream(word, words.lookahead + 40)) == whole


def test_text_stream_decodes_piece_by_piece(words):
    ids = np.frombuffer(words.encode("der öl 😀 x"), "<u4").tolist()
    stream = bpe_stream.TextStream(words)
    assert "".join(stream.feed([i]) for i in ids) + stream.close() == "der öl 😀 x"


def test_pipeline_decodes_to_readable_text(spark):
    docs = spark.createDataFrame([(1, "s", "Der  Öl 😀\nx"), (2, "s", None), (3, "s", "wort " * 70_000)], "doc_id int, source string, text string")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.encoded_documents(spark, docs, "").collect()}
    assert got == {1: "der öl 😀 x", 2: "", 3: ("wort " * 70_000).strip()}


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for width in (1, 5, 8, 13, 16, 17, 32):
        ids = rng.integers(0, 2**width, 999, dtype=np.uint64)
        packed = token_files.pack(ids, width)
        assert len(packed) == -(-999 * width // 8)
        assert (token_files.unpack(packed, width, 0, 999) == ids).all()
        assert (token_files.unpack(packed, width, 123, 457) == ids[123:457]).all()


def test_files_hold_all_documents_in_order(spark):
    library = Tokenizer.from_file(token_files.default_vocabulary())
    rows = [(100 - i, t) for i, t in enumerate(ODD)] + [(None, None), (7, "same id"), (7, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-", dir="/tmp"), "files")
    token_files.write_token_files(docs, path, end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for (doc, text), row in zip(sorted(rows, key=lambda r: (r[0] or 0, r[1] or "")), got, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids int")
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-", dir="/tmp"), "files")
    token_files.write_token_files(docs, path, end_id=2)
    assert token_files.read_token_files(spark, path).count() == bpe_stream.with_round_trip(docs).count() == 0


def test_forgotten_parts_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_PARTS", 20)
    encoder = token_files.TextEncoder(token_files.default_vocabulary())
    pick = random.Random(0)
    # Made-up texts with all kinds of white space and a special token.
    words = ["a", "bird", "flies", "", " ", "\n", "é", "x\n", "\ty", "<|endoftext|>", "1234567", "ünder"]
    for _ in range(60):
        texts = [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(5)]
        want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want
    assert len(encoder.known.names) <= 20


def test_words_are_remembered_without_their_signs():
    encoder = token_files.TextEncoder(token_files.default_vocabulary())
    # Made-up texts: the same words before many signs, and characters around which texts must not be cut.
    texts = [f" bird{a} bird{b}\nbird 12{a}" for a in ",.;:!?" for b in ")]}>"]
    texts += ["it's 3rd, we'll", "a \n", "b\n ", "c\n\n d\t\te", "x\0y, z", "x<|endoftext|>, y", "é, ñ.  ñ!", "''s'st", ""]
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts[:24])] == want[:24]
    assert len(encoder.known.names) <= 15
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts[24:])] == want[24:]
