"""Token-id files: every id packed into the fewest bits that hold the vocabulary.

``write_token_files`` encodes documents with a byte-level BPE tokenizer and writes shards in
ascending ``doc_id`` order. A shard file is

    magic 'TOKBITS1' | uint32 header length | JSON header | document table | blocks

The header gives the bit width, the ids per block and the byte offset of each block, so a
reader unpacks only the blocks it needs, each in a few numpy operations. The document table
holds doc_id and token count of each document as int64.

Null texts count as empty; an empty document holds only the end id. Null or repeated doc_ids
are kept as they come (nulls first; a null is stored as the smallest int64 and read back as
null; among equal ids the smaller text comes first). Other columns are ignored. An empty
table gives no files and an empty result. The string of an added token, such as
``<|endoftext|>``, becomes that token's id, as the tokenizer does by default.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.binary_files import read_files, write_files
from ridelake.llm.texts import distinct_pieces, flat_bytes, gather_runs, sum_runs, text_blocks
from ridelake.session import new_work_dir

MAGIC = b"TOKBITS1"
NULL_ID = np.iinfo(np.int64).min
#: Ids in a block; a multiple of 8, so that blocks begin at whole bytes.
BLOCK_IDS = 1 << 16
#: Ids after which a shard is closed.
SHARD_IDS = 8 << 20
#: Encoded words kept by a Python worker, and their ids; the table starts anew beyond either.
CACHED_WORDS, CACHED_IDS = 300_000, 3_000_000


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, low bits first, padded to a multiple of 8 ids."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            packed[:, first + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed: bytes | memoryview, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block, as unsigned 32-bit integers."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, width)
    lanes = np.empty((len(rows), 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range((shift + width + 7) // 8):
            value |= rows[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        lanes[:, lane] = (value >> np.uint64(shift)) & mask
    return lanes.reshape(-1)[:count]


def shard_bytes(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, width: int,
                number: tuple[int, int]) -> bytes:
    """One shard file; ``number`` orders it among the others."""
    blocks = [pack_ids(ids[i:i + BLOCK_IDS], width) for i in range(0, len(ids), BLOCK_IDS)]
    header = json.dumps({
        "number": number, "width": width, "documents": len(doc_ids), "ids": len(ids),
        "block_ids": BLOCK_IDS,
        "block_offsets": np.cumsum([0, *map(len, blocks)])[:-1].tolist()}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header,
                     doc_ids.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), *blocks])


class TokenShard:
    """Reader of one shard file's bytes."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(content[8:12], "little")
        self.header = json.loads(content[12:12 + size])
        n, at = self.header["documents"], 12 + size
        self.doc_ids = np.frombuffer(content, "<i8", n, at)
        self.counts = np.frombuffer(content, "<i8", n, at + 8 * n)
        self._blocks = memoryview(content)[at + 16 * n:]

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, unpacking only the blocks that hold them."""
        h = self.header
        stop = h["ids"] if stop is None else min(stop, h["ids"])
        if start >= stop:
            return np.empty(0, np.uint32)
        size, found = h["block_ids"], []
        for block in range(start // size, -(-stop // size)):
            count = min(size, h["ids"] - block * size)
            at = h["block_offsets"][block]
            found.append(unpack_ids(self._blocks[at:at + -(-count // 8) * h["width"]],
                                    h["width"], count))
        first = start // size * size
        return np.concatenate(found)[start - first:stop - first]


def pretoken_starts(flat: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Places where a byte-level BPE pre-tokenizer is sure to begin a new pre-token.

    Those are text starts, a space before a visible character, punctuation or a line break
    after an ASCII letter, a line break after punctuation, and both a line break before a
    visible character and that character: the last of several spaces or breaks is a pre-token
    apart from the others. Bytes that may begin a non-ASCII space never count as visible, so a
    piece between two places is always a run of whole pre-tokens.
    """
    kind = np.zeros(256, np.uint8)  # 1 space, 2 letter, 4 punctuation, 8 break, 16 other visible
    kind[0x21:0x7F] = 4
    kind[ord("0"):ord("9") + 1] = 16
    kind[ord("A"):ord("Z") + 1] = kind[ord("a"):ord("z") + 1] = 2
    kind[0xC3:0xE0] = kind[0xE4:0xF5] = 16
    kind[0x20], kind[0x0A] = 1, 8
    now = kind[flat]
    begins = np.zeros(len(flat) + 1, bool)
    if len(flat) > 1:
        before, here = now[:-1], now[1:]
        begins[1:-1] = (((before == 2) & ((here == 4) | (here == 8)))
                        | ((before == 4) & (here == 8)) | ((before == 8) & (here & 22 > 0)))
        text_start = np.zeros(len(flat) + 1, bool)
        text_start[borders[:-1]] = True
        begins[:-2] |= (before & 9 > 0) & (here & 22 > 0) & ~text_start[1:-1]
    begins[borders[:-1]] = True
    return np.flatnonzero(begins[:-1])


class WordEncoder:
    """Encodes texts by looking up each distinct piece of pre-tokens, encoded once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = "|".join(added)
        self._holds_added = re.compile(self._added or r"(?!)").search
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self._letters = str.maketrans({chr(b): self._letter(b) for b in range(256)})
        self._clear()

    def _letter(self, byte: int) -> str:
        """The character that stands for a byte in a byte-level vocabulary."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        return chr(byte if byte in shown else 256 + sum(b not in shown for b in range(byte)))

    def _clear(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        model, letters, found, hard = self.tokenizer.model, self._letters, [], []
        for word in words:
            if (word[1:] if word[0] == " " else word).isalpha() and not self._holds_added(word):  # a single pre-token
                plain = word.encode().decode("latin-1").translate(letters)
                found.append([token.id for token in model.tokenize(plain)])
            else:
                hard.append(len(found))
                found.append([])
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in hard], add_special_tokens=False)
        for i, encoding in zip(hard, encoded):
            found[i] = encoding.ids
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))
        self._ids = np.concatenate([self._ids, np.array([x for y in found for x in y], np.uint32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in found])])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and each text's count of ids."""
        flat, borders = flat_bytes(column)
        filled = borders[:-1] < borders[1:]
        cuts = np.append(borders[:-1][filled], borders[-1])
        starts = pretoken_starts(flat, cuts)
        if self._added:  # texts with the string of an added token stay whole: the tokenizer cuts them itself
            whole = pc.fill_null(pc.match_substring_regex(column, self._added), False).to_numpy(zero_copy_only=False)
            if whole.any():
                starts = starts[~np.repeat(whole, np.diff(borders))[starts] | np.isin(starts, cuts)]
        codes, words = distinct_pieces(flat, starts)
        if len(self._places) > CACHED_WORDS or len(self._ids) > CACHED_IDS:
            self._clear()
        if new := [w for w in words if w not in self._places]:
            self._learn(new)
        places = np.fromiter((self._places[w] for w in words), np.int64, len(words))[codes]
        lengths = (self._ends[1:] - self._ends[:-1])[places]
        body = gather_runs(self._ids, self._ends[places], lengths)
        counts = np.zeros(len(column), np.int64)
        counts[filled] = sum_runs(lengths, np.searchsorted(starts, cuts))
        return np.insert(body, np.cumsum(counts), end_id), counts + 1


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The Python worker's own encoder of a tokenizer file, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def _shards(tokenizer_file: str | None, tokenizer_name: str, end_id: int) -> Callable:
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
        encoder, held, size, made = word_encoder(path), [], 0, 0

        def shard() -> pa.RecordBatch:
            content = shard_bytes(*map(np.concatenate, zip(*held)), encoder.width,
                                  (TaskContext.get().partitionId(), made))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for block in text_blocks(batches):
            ids, counts = encoder.encode(block.column("text"), end_id)
            doc_ids = block.column("doc_id").fill_null(NULL_ID).to_numpy()
            held.append((doc_ids, counts, ids))
            size += len(ids)
            if size >= SHARD_IDS:
                yield shard()
                held, size, made = [], 0, made + 1
        if held:
            yield shard()

    return shards


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None,
                      tokenizer_name: str = "byte_bpe_50k.json", end_id: int = 2) -> None:
    """Encode ``text`` of all documents and write it as shards in ascending ``doc_id`` order.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library that every executor
    can open; by default it is ``tokenizer_name`` in the folder that TOKENIZER_DIR names there.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(parts, F.col("doc_id"), F.xxhash64("text"))
               .sortWithinPartitions("doc_id", "text"))
    write_files(ordered.mapInArrow(_shards(tokenizer_file, tokenizer_name, end_id),
                                   "content binary"), path)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            shard = TokenShard(content.as_py())
            stops = np.cumsum(shard.counts)
            ids, starts = shard.ids().astype("<u4"), stops - shard.counts
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
            part, number = shard.header["number"]
            n = len(stops)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.doc_ids, mask=shard.doc_ids == NULL_ID), pa.array(starts),
                 pa.array(shard.counts), pa.array(crcs, pa.int64()),
                 pa.array(np.full(n, part, np.int64)), pa.array(np.full(n, number, np.int64))],
                ["doc_id", "start", "n_tokens", "ids_crc32", "part", "number"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with its place in the whole id stream.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    rows = read_files(spark, path).select("content").mapInArrow(
        _index, "doc_id long, start long, n_tokens long, ids_crc32 long, part long, number long"
    ).checkpoint()
    shards = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids")).collect()
    before, total = [], 0
    for shard in sorted(shards, key=lambda s: (s.part, s.number)):
        before.append((shard.part, shard.number, total))
        total += shard.ids
    offsets = spark.createDataFrame(before, "part long, number long, before long")
    return rows.join(F.broadcast(offsets), ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return their index, read from the files."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_index(spark, path)
