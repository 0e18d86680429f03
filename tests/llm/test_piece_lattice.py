import os

import pytest
from sentencepiece import SentencePieceProcessor

from ridelake.llm import piece_lattice as pl


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_ids_equal_the_library(spark, odd_texts, small, model_file):
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in stored} | {10 ** 6 + i: t for i, t in enumerate(odd_texts)}
    documents = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, ids int")
    encoded = pl.encode_documents(documents, model_file)
    model = SentencePieceProcessor(model_file=model_file)
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == model.encode(text), text[:80]
        assert r.restored == (pl.SPACE not in text)
    decoded = {r.doc_id: r.text for r in pl.decode_documents(encoded, model_file).collect()}
    assert all(decoded[k] == (v or "").replace(pl.SPACE, " ") for k, v in texts.items())


@pytest.mark.parametrize("is_bpe", [True, False])
def test_lattice_equals_fold(spark, model_file, is_bpe):
    pieces = pl.load_pieces(model_file, is_bpe)
    words = [" hello", "   spaces", " internationalisation", "é", " 日本", "🏆", " ", "\n", " thestheringly", "aaaaaaaaaaaaaaaa"]
    found = pl.encoded_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()
    assert {r.word: r.ids for r in found} == {w: pl.fold_word(w, pieces) for w in words}


def test_table_stays_within_its_size(spark, model_file):
    pieces = pl.load_pieces(model_file)
    documents = spark.createDataFrame([(i, "common words " * 9 + f"rare{i}") for i in range(50)], "doc_id long, text string")
    words = {r.word for r in pl.frequent_words(documents, pieces, most=10).collect()}
    assert " common" in words and len(words) <= 10


def test_empty_table(spark, model_file):
    assert pl.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0


def test_more_frequent_words_than_the_table_takes(spark, model_file):
    pieces = pl.load_pieces(model_file)
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota"]
    documents = spark.createDataFrame([(1, " ".join(words * 500)), (2, "iota rare")], "doc_id long, text string")
    found = {r.word for r in pl.frequent_words(documents, pieces, most=5).collect()}
    assert len(found) == 5 and " iota" in found and found <= {f" {w}" for w in words}


def test_null_ids_repeated_rows_long_and_no_texts(spark, model_file):
    rows = [(None, "one text"), (3, "one text"), (3, "one text"), (4, "word " * 200_000)]
    encoded = pl.encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), model_file)
    model = SentencePieceProcessor(model_file=model_file)
    assert sorted([(r.doc_id, r.ids) for r in encoded.collect()], key=str) == sorted(
        [(i, model.encode(t)) for i, t in rows], key=str)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pl.encode_documents(empty, model_file).collect() == []
