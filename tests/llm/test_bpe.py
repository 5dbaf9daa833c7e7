"""Token ids against the tokenizers library, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.bpe import Bpe, bpe_round_trip, decode, default_vocabulary, encode

# Invented texts: long runs without a split, added tokens, odd spaces, joined characters.
TEXTS = ["", " ", "don't we'll I'M", "x<|endoftext|>y  <|endoftext|>", "a" * 3000, " " * 900 + "x", "é" * 2000,
         "=-" * 3000, "日本語テキスト" * 500, "🙂👩‍👩‍👧 \n\n\t a　　b", "thing in the string " * 8000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_stream_equals_library(library):
    bpe = Bpe(default_vocabulary())
    for text in TEXTS:
        ids = [i for block in bpe.encode(text) for i in block]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode([i] for i in ids)) == text


def test_both_ways_to_merge_agree():
    rng, bpe = random.Random(4), Bpe(default_vocabulary())
    for _ in range(300):
        ids = [bpe.byte_id[b] for b in "".join(rng.choices("aehinrst- é", k=rng.randrange(1, 90))).encode()]
        assert bpe.merge_short(list(ids)) == bpe.merge_long(list(ids))


def test_columns_round_trip_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "two words", "x"), (1, "two words", "x"), (None, None, "y"), (3, "", None)], "doc_id long, text string, tokens string")
    coded = encode(docs, default_vocabulary())
    assert coded.columns == ["doc_id", "text", "tokens", "lossless"] and coded.where("lossless").count() == 4
    back = decode(coded, default_vocabulary(), to="again").orderBy("doc_id").collect()
    assert [(r.text, r.again) for r in back] == [(None, ""), ("two words", "two words"), ("two words", "two words"), ("", "")]
    assert encode(docs.limit(0), default_vocabulary()).count() == 0


def test_digests(spark, odd_dir, library):
    rows = {r.doc_id: r for r in bpe_round_trip(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = rows[doc.doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
