"""Merge-dropout tokens: the library's own tokens without dropout, exact round trips with it."""

import os
import pickle

import pytest
import sentencepiece as library

from civicmatch.llm import sentencepiece

ODD = [None, "", " ", "   a  b ", "▁ literal ▁▁mark", "tab\tline\n\r\n\x00", "日本語 😀 é é ß", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 30_000, "word " * 20_000]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_without_dropout_equals_the_library(folder, spark, sf001):
    codec = sentencepiece.load_codec(folder, dropout=0.0)
    model = library.SentencePieceProcessor(model_file=os.path.join(folder, sentencepiece.MODEL_FILE))
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    for text in [t for t in texts + ODD if t and "▁" not in t]:
        assert codec.encode(text) == model.encode(text)


def test_dropout_varies_but_decodes(folder):
    texts = ["a reasonable sentence about international cooperation"] + ODD
    found = [[sentencepiece.load_codec(folder, dropout=share, seed=seed) for seed in range(4)] for share in (0.1, 0.6, 1.0)]
    for codecs in found:
        assert all(c.decode(c.encode(t)) == (t or "") for c in codecs for t in texts)
    assert len({tuple(c.encode(texts[0])) for c in found[1]}) > 1
    again = pickle.loads(pickle.dumps(found[1][2]))
    assert again.encode(texts[0]) == found[1][2].encode(texts[0])
    skipped = found[2][0].encode("some plain words")
    assert len(skipped) == 1 + len("some plain words")


def test_a_word_varies_within_a_text(folder):
    codec = sentencepiece.load_codec(folder)
    one = "international"
    found = codec.encode(" ".join([one] * 2000))
    words, at = [], 0
    for i, token in enumerate(found):
        if i and codec.bytes[token].startswith(b" "):
            words.append(tuple(found[at:i]))
            at = i
    words.append(tuple(found[at:]))
    assert len(words) == 2000 and len(set(words)) > 10
    assert codec.encode(" ".join([one] * 2000)) == sentencepiece.load_codec(folder).encode(" ".join([one] * 2000)) == found


def test_columns(folder, spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(None, "a", 1)], "doc_id long, text string, tokens int")
    codec = sentencepiece.load_codec(folder)
    rows = sentencepiece.tokenised(docs, codec)
    assert [r.lossless for r in rows.collect()] == [True] * (len(ODD) + 1)
    assert all(r.n_tokens == len(r.tokens) for r in rows.collect())
    assert [r[0] for r in rows.select(sentencepiece.decoded(spark, rows.tokens, codec)).collect()] == [t or "" for t in ODD] + ["a"]
    assert sentencepiece.tokenised(docs.limit(0), codec).count() == 0
