import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from ridelake.llm import token_files as tf
from ridelake.session import new_work_dir


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
@pytest.mark.parametrize("count", [0, 1, 8, 1003])
def test_packing_round_trip(width, count):
    ids = np.random.default_rng(width).integers(0, 2 ** width, count, np.uint32, endpoint=False) \
        if width < 32 else np.random.default_rng(0).integers(0, 2 ** 32, count, np.uint64).astype(np.uint32)
    packed = tf.pack_ids(ids, width)
    assert len(packed) == -(-count // 8) * width
    assert np.array_equal(tf.unpack_ids(packed, width, count), ids)


def test_random_access_over_blocks():
    ids = np.arange(3 * tf.BLOCK_IDS + 17, dtype=np.uint32) % 50_000
    shard = tf.TokenShard(tf.shard_bytes(np.array([5]), np.array([len(ids)]), ids, 16, (0, 0)) + b"\n")
    for start, stop in [(0, 3), (tf.BLOCK_IDS - 1, tf.BLOCK_IDS + 1), (100, 3 * tf.BLOCK_IDS + 5), (9, 9)]:
        assert np.array_equal(shard.ids(start, stop), ids[start:stop])


def expected(texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows, start = {}, 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


def test_files_hold_what_the_tokenizer_gives(spark, odd_texts, small, tokenizer_dir):
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: r.text for r in stored} | {10 ** 6 + i: t for i, t in enumerate(odd_texts)}
    documents = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, n_tokens int")
    path = new_work_dir(spark, "tokens")
    tf.write_token_files(documents, path)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tf.read_token_index(spark, path).collect()}
    assert found == expected(texts, tokenizer_dir)


def test_blank_lines_between_paragraphs(tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(file), tf.WordEncoder(file)
    for gap in ["\n", "\n\n", "\n\n\n\n", " \n\n", "\n \n", "\n\n ", "\r\n\r\n", "\t\n\n", "\u00a0\n\n", "\n\n\u00a0"]:
        for text in [f"{a}{gap}{b}" for a in ["", "a", "end.", "7", "é", "£"] for b in ["", "b", "- b", "7", "é", "£", "'s"]]:
            ids, _ = encoder.encode(pa.array([text]), 2)
            assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_strings_of_added_tokens(tokenizer_dir, tmp_path):
    file = str(tmp_path / "tokenizer.json")
    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    whole.add_tokens([AddedToken("PAD", single_word=True), AddedToken("<mask>", lstrip=True)])
    whole.save(file)
    texts = ["a<|endoftext|>b", "<|endoftext|>", "one\n\n<|endoftext|>\n\ntwo words", None, "plain text", "PAD", "x PAD y PADDED",
             "to  <mask> be", "<|endoftext|><|endoftext|> ", "<|endoftext", ""]
    for path in [file, os.path.join(tokenizer_dir, "byte_bpe_50k.json")]:
        tokenizer = Tokenizer.from_file(path)
        ids, counts = tf.WordEncoder(path).encode(pa.array(texts), 2)
        each = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == each
        assert each[0] == [64, 50256, 65, 2]


def test_empty_table_and_null_or_repeated_ids(spark):
    path = new_work_dir(spark, "tokens")
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert tf.read_token_index(spark, path).count() == 0
    path = new_work_dir(spark, "tokens")
    tf.write_token_files(spark.createDataFrame([(None, "a"), (3, None), (3, "b c")], "doc_id long, text string"), path)
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in tf.read_token_index(spark, path).collect())
    assert rows == [(0, None, 2), (2, 3, 1), (3, 3, 3)]


def test_breaks_and_spaces_at_the_end_of_a_text(tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(file), tf.WordEncoder(file)
    texts = [t for end in ("\n", " ", " \n") for n in range(1, 5) for t in (f"a{end * n}", "b", f"{end * n}", "- c")]
    ids, counts = encoder.encode(pa.array(texts), 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [
        [*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]
